"""Small test corpora. All texts, addresses and labels are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.batches import arrow_schema
from tieout.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_hash kept rows size target copies place score label node root key digest content "
    "bucket fingerprint ids n_tokens host site path rule template bad a.b"
).split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    """Materialize the rows as a Parquet-backed DataFrame, written from `parts` partitions."""
    pa_schema = arrow_schema(schema)
    pa_table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return materialize(spark.createDataFrame(pa_table).repartition(parts))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: object, num_words: int) -> str:
    """Generate random text from a vocabulary of a few thousand words, deterministic per `seed`."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi né ru sa te vo wü xa zi pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 450_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "a"),
    (4, "one", "b"),
    (5, generate_text(5, 40), "b"),
    (5, generate_text(5, 40), "b"),
    (6, generate_text(6, 40), "a"),
    (6, generate_text("other", 40), "a"),
    (None, generate_text(7, 40), None),
    (None, None, None),
    (-(2**63), "Ünï\u00a0cödé \U0001f600 İ \x00 ▁ end", "é"),
    (2**63 - 1, LONG_TEXT, "b"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
