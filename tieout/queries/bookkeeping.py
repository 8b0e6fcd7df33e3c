"""Jobs that initialize the `Books` store and modify its existing rows."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import corrections, history, withdrawal
from tieout.sources.books import Books
from tieout.sources.dataset import Dataset
from tieout.sources.scratch import work_folder


def store_tables_by_run(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write both sides to a `Books` store partitioned by run, verified by control totals."""
    dataset = Dataset(spark, sf_dir)
    books = Books(spark, work_folder(spark, "books", folder))
    return history.store_runs(books, dataset.system, dataset.bank)


def restate_with_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply resent corrections, archive the superseded rows, and report the impact per file."""
    dataset = Dataset(spark, sf_dir)
    return corrections.restate(dataset.books, dataset.system_feed, dataset.bank_feed)


def withdraw_run(
    spark: SparkSession, sf_dir: str, file: str | None = None
) -> DataFrame:
    """Roll back a system file's run (default: the latest); list all rows as kept or withdrawn."""
    books = Dataset(spark, sf_dir).books
    file = books.latest_file() if file is None else file
    if file is not None:
        withdrawal.withdraw_run(books, file)
    return withdrawal.row_statuses(books)
