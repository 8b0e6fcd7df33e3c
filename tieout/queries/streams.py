"""Streaming jobs that process all available data in the folder's feeds and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tieout.queries.defaults import POSTING_DAYS
from tieout.sources.dataset import Dataset
from tieout.streaming.imports import BankFeedImport
from tieout.streaming.matching import LivePairs, OpenItemClearing, OverdueAlerts
from tieout.streaming.totals import DailySummary, HourlyTotals


def stream_import_bank_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert incoming statement rows with new ids into the bank table, and return that table."""
    dataset = Dataset(spark, sf_dir)
    return BankFeedImport(dataset.books, dataset.bank_stream).catch_up()


def stream_match_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the matched pairs from the transaction and statement streams."""
    dataset = Dataset(spark, sf_dir)
    return LivePairs(
        dataset.books, dataset.system_stream, dataset.bank_stream
    ).catch_up()


def stream_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the summary metrics per system file and day from both streams."""
    dataset = Dataset(spark, sf_dir)
    return DailySummary(
        dataset.books, dataset.system_stream, dataset.bank_stream
    ).catch_up()


def stream_hourly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly control totals of incoming transactions, deduplicating resent ones."""
    dataset = Dataset(spark, sf_dir)
    return HourlyTotals(dataset.books, dataset.system_stream).catch_up()


def stream_clear_open_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clear the ledger's open transactions as late statement rows arrive."""
    dataset = Dataset(spark, sf_dir)
    return OpenItemClearing(dataset.books, dataset.bank_stream).catch_up()


def stream_overdue_alerts(
    spark: SparkSession, sf_dir: str, grace_days: int = POSTING_DAYS
) -> DataFrame:
    """Alert on transactions unmatched after the grace period; retract the alert on a late match."""
    dataset = Dataset(spark, sf_dir)
    job = OverdueAlerts(
        dataset.books, dataset.system_stream, dataset.bank_stream, grace_days
    )
    return job.catch_up()
