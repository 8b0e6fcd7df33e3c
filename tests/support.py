"""Test helpers for building DataFrames and tables from plain rows and comparing results."""

import csv
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout import schemas
from tieout.sources.books import Books, Step
from tieout.sources.table import Table

SIMULATED_FAILURE_MESSAGE = "stopped for the test"
TABLE_SCHEMAS = {
    "system_trx": schemas.SYSTEM_TRX,
    "bank_trx": schemas.BANK_TRX,
    "reconciliation_map": schemas.RECONCILIATION_MAP,
    "system_csv_lines": schemas.CSV_LINES,
    "bank_csv_lines": schemas.CSV_LINES,
    "system_feed": schemas.SYSTEM_FEED,
    "bank_feed": schemas.BANK_FEED,
    "pair_reviews": schemas.PAIR_REVIEWS,
    "run_requests": schemas.RUN_REQUESTS,
}


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_files(folder: Path, lines_by_file: Mapping[str, Sequence[str]]) -> str:
    """Write each file as a placeholder header followed by its lines, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in ["header", *lines]), "utf-8"
        )
    return str(folder)


def read_csv(*paths: Path) -> list[dict]:
    """Read rows from CSV files or directories of part files."""
    rows = []
    for path in paths:
        for part in sorted(path.glob("part-*")) if path.is_dir() else [path]:
            with part.open(newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
    return rows


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset. Floats are rounded because division differs between engines."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        actual_rows = to_multiset(actual)
        expected_rows = to_multiset(expected)
        assert (
            list(actual_rows - expected_rows),
            list(expected_rows - actual_rows),
        ) == ([], [])


class FailingCommitBooks(Books):
    """`Books` that simulates a crash by failing a table's commits after its rows are written."""

    def __init__(self, books: Books, table_name: str):
        super().__init__(books.spark, books.folder, books.start_from)
        self.table_name = table_name

    def commit(self, *tables: Table, step: Step | None = None) -> None:
        if any(table.spec.name == self.table_name for table in tables):
            raise RuntimeError(SIMULATED_FAILURE_MESSAGE)
        super().commit(*tables, step=step)


def versions(books: Books) -> dict[str, int]:
    return {name: table.version for name, table in books.tables().items()}


@dataclass
class Work:
    jobs: int = 0
    rows_scanned: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Work]:
    """Collect Spark's job and row metrics for the block. No other jobs may run concurrently."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    metrics = Work()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    metrics.jobs, tracker = len(job_ids), spark.sparkContext.statusTracker()
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_scanned += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()


def run_concurrently(
    action: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `action` for each name in a thread pool, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action, name) for name in names}


@dataclass(frozen=True)
class Case:
    spark: SparkSession
    folder: str

    def run(self, jobs: Iterable[Callable[..., DataFrame]]) -> dict[str, Future]:
        """Run the jobs concurrently and return futures of their Arrow tables, keyed by job name."""
        jobs_by_name = {job.__name__: job for job in jobs}
        return run_concurrently(
            lambda name: jobs_by_name[name](self.spark, self.folder).toArrow(),
            jobs_by_name,
        )
