"""Data quality checks and approximate metrics for monitoring stored tables and incoming feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import controls, estimates, matching
from tieout.plans.importing import normalize_bank_feed
from tieout.plans.items import all_items
from tieout.queries.defaults import WEEK_END, WEEK_START
from tieout.queries.inputs import load_all_items
from tieout.sources.dataset import Dataset


def ledger_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per side and file, rows that violate the data model and are unlikely to match."""
    return controls.quality_checks(load_all_items(spark, sf_dir))


def late_system_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days covered by earlier files that received late-arriving rows in a later file."""
    return controls.late_rows(Dataset(spark, sf_dir).system)


def daily_balance_proof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the daily net flow of the ledger and the statements, with running totals."""
    return controls.reconcile_daily_balances(load_all_items(spark, sf_dir))


def activity_per_second(
    spark: SparkSession,
    sf_dir: str,
    first: datetime = WEEK_START,
    last: datetime = WEEK_END,
) -> DataFrame:
    """Resample the ledger to a gap-filled one-second series to show bursts and idle periods."""
    return controls.activity_per_second(Dataset(spark, sf_dir).system, first, last)


def statement_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges with ledger activity but no statement rows from a bank."""
    dataset = Dataset(spark, sf_dir)
    return controls.statement_gaps(dataset.system, dataset.bank)


def double_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions posted again under a new id, and whether each copy has a bank match."""
    return controls.double_postings(load_all_items(spark, sf_dir))


def bank_match_rate_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily and seven-day match rates of each bank's statement rows."""
    return matching.match_rate_trend(load_all_items(spark, sf_dir))


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each bank's matched and open amounts."""
    return estimates.amount_quantiles(load_all_items(spark, sf_dir))


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct ids per staged run and to date; far more rows than ids implies resends."""
    dataset = Dataset(spark, sf_dir)
    return estimates.distinct_keys(
        all_items(dataset.system_feed, normalize_bank_feed(dataset.bank_feed))
    )


def approx_frequent_amounts(
    spark: SparkSession, sf_dir: str, least_share: float = 0.0015
) -> DataFrame:
    """Find ledger amounts so frequent that an equal amount is weak evidence of a match."""
    return estimates.frequent_amounts(Dataset(spark, sf_dir).system, least_share)


def approx_match_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each system file's match rate without reading or sorting ids."""
    return estimates.match_rates(load_all_items(spark, sf_dir))
