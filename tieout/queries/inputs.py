"""Input loaders shared by most jobs: all items, or only those of the latest run."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.items import all_items
from tieout.scope import Period, Scope
from tieout.sources.dataset import Dataset


def load_all_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the items for all files and dates."""
    dataset = Dataset(spark, sf_dir)
    return all_items(dataset.system, dataset.bank)


def latest_scope(dataset: Dataset, from_date: str, to_date: str) -> Scope:
    return Scope(dataset.books.latest_file(), Period.parse(from_date, to_date))


def load_latest_run_items(dataset: Dataset, from_date: str, to_date: str) -> DataFrame:
    """Load the items of the latest system file within an inclusive date range."""
    return all_items(*dataset.books.rows_in(latest_scope(dataset, from_date, to_date)))
