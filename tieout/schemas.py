"""Column types and the schemas of every table the library reads or writes."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(12, 2)
DIFFERENCE = DecimalType(13, 2)
TOTAL = DecimalType(22, 2)

DEBIT = "DEBIT"
CREDIT = "CREDIT"
SYSTEM = "system"
BANK = "bank"


def schema(*base: StructField, **columns: DataType) -> StructType:
    """Build a schema from the `base` fields followed by nullable `columns`."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def empty_dataframe(spark: SparkSession, df_schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in df_schema
    )
    return spark.range(1).selectExpr(*nulls).filter("false")


def single_row_dataframe(
    spark: SparkSession, df_schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Create a one-row DataFrame, looking up each field of `df_schema` in `values`."""
    columns = (
        F.lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in df_schema
    )
    return spark.range(1, numPartitions=1).select(*columns)


def string_dataframe(spark: SparkSession, **columns: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of string `columns`. Uses Arrow, so no Python worker is needed."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


SYSTEM_CSV = schema(trxid=TEXT, amount=MONEY, type=TEXT, transactiontime=TIME)
BANK_CSV = schema(uniqueidentifier=TEXT, amount=MONEY, date=DAY)

SYSTEM_TRX = schema(*SYSTEM_CSV, filename=TEXT)
BANK_TRX = schema(
    uniqueidentifier=TEXT,
    amount=MONEY,
    type=TEXT,
    bank=TEXT,
    date=DAY,
    reconcilefile=TEXT,
)
RECONCILIATION_MAP = schema(trxid=TEXT, uniqueidentifier=TEXT)

MATCH_GROUPS = schema(file=TEXT, day=DAY, type=TEXT, amount=MONEY)
ITEMS = schema(
    *schema(side=TEXT, id=TEXT), *MATCH_GROUPS, bank=TEXT, transactiontime=TIME
)

CSV_LINES = schema(filename=TEXT, line_no=COUNT, line=TEXT)
SYSTEM_FEED = schema(*SYSTEM_TRX, line_no=COUNT)
BANK_FEED = schema(
    uniqueidentifier=TEXT,
    amount=MONEY,
    date=DAY,
    filename=TEXT,
    reconcilefile=TEXT,
    line_no=COUNT,
)

PAIR_REVIEWS = schema(
    review_id=COUNT,
    trxid=TEXT,
    uniqueidentifier=TEXT,
    proposed_at=TIME,
    same_payment=BooleanType(),
)
RUN_REQUESTS = schema(request_id=COUNT, filename=TEXT, fromdate=TEXT, todate=TEXT)

BAD_LINES = schema(*schema(side=TEXT), *CSV_LINES, reason=TEXT)
REJECTED_FILES = schema(
    side=TEXT, filename=TEXT, bad_lines=COUNT, first_bad_line=COUNT, first_reason=TEXT
)
SUMMARY = schema(
    processed=COUNT,
    matched=COUNT,
    unmatched=COUNT,
    sum_all=TOTAL,
    sum_matched=TOTAL,
    total_discrepancies=TOTAL,
)
RUN_SUMMARIES = schema(
    *schema(filename=TEXT, system_added=COUNT, bank_added=COUNT), *SUMMARY
)
