"""A directory of input tables, each a Parquet file or directory named `<table>.parquet`.

The directory may also be the root of a `Books` store. In that case the ledger, statements and
reconciliation map are read from the store, and jobs write their changes back to it.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout import schemas
from tieout.sources.books import LEDGER, PAIR_MAP, STATEMENTS, Books
from tieout.sources.paths import Location, SharedPath
from tieout.sources.scratch import work_folder
from tieout.sources.table import TableSpec

FILES_PER_BATCH = 10_000
# By default, Spark's file source skips files over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class Dataset:
    """Reader for the input tables. Schemas are explicit, so opening one triggers no Spark job."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._holds_books = Books(spark, folder).exist()

    @cached_property
    def books(self) -> Books:
        """The directory's `Books` store, or a new one using its tables as read-only base data."""
        if self._holds_books:
            return Books(self.spark, self.folder)
        return Books(self.spark, work_folder(self.spark, "books"), self.folder)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self.folder.glob(f"{name}.parquet")
        )

    def _stored(self, spec: TableSpec) -> DataFrame:
        if self._holds_books:
            return self.books.table(spec).read()
        return self._read(spec.name, spec.schema)

    @property
    def system(self) -> DataFrame:
        return self._stored(LEDGER)

    @property
    def bank(self) -> DataFrame:
        return self._stored(STATEMENTS)

    @property
    def pair_map(self) -> DataFrame:
        return self._stored(PAIR_MAP).select(schemas.RECONCILIATION_MAP.names)

    @property
    def system_lines(self) -> DataFrame:
        return self._read("system_csv_lines", schemas.CSV_LINES)

    @property
    def bank_lines(self) -> DataFrame:
        return self._read("bank_csv_lines", schemas.CSV_LINES)

    @property
    def system_feed(self) -> DataFrame:
        return self._read("system_feed", schemas.SYSTEM_FEED)

    @property
    def bank_feed(self) -> DataFrame:
        return self._read("bank_feed", schemas.BANK_FEED)

    @property
    def reviews(self) -> DataFrame:
        return self._read("pair_reviews", schemas.PAIR_REVIEWS)

    @property
    def requests(self) -> DataFrame:
        return self._read("run_requests", schemas.RUN_REQUESTS)

    @property
    def system_stream(self) -> DataFrame:
        return self._stream("system_feed", schemas.SYSTEM_FEED)

    @property
    def bank_stream(self) -> DataFrame:
        return self._stream("bank_feed", schemas.BANK_FEED)

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        """Read a table as a stream, using a glob so that the path can be a file or a directory."""
        return _parquet_stream(
            self.spark, self.folder.glob(f"{{{name}.parquet}}"), schema
        )


def feed_stream(spark: SparkSession, folder: Location, schema: StructType) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `folder`."""
    return _parquet_stream(spark, SharedPath(spark, folder).escaped, schema)


def _parquet_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(path)
