"""Jobs that analyze and clear open items, the rows left unmatched by exact matching."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import discrepancies, open_items, second_chance, settlements
from tieout.queries.defaults import (
    AMOUNT_TOLERANCE,
    CLOSING_DAY,
    FROM_DATE,
    POSTING_DAYS,
    TO_DATE,
)
from tieout.queries.inputs import load_all_items, load_latest_run_items
from tieout.sources.dataset import Dataset


def open_item_aging(
    spark: SparkSession, sf_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Group open items into aging buckets for the ledger and for each bank."""
    return open_items.aging_report(load_all_items(spark, sf_dir), as_of)


def open_item_reasons(
    spark: SparkSession, sf_dir: str, near_days: int = POSTING_DAYS
) -> DataFrame:
    """Label each open item with its most likely cause, for routing to the right reviewer."""
    return open_items.with_reasons(load_all_items(spark, sf_dir), near_days).select(
        "side", "id", "reason"
    )


def reconciliation_statement(
    spark: SparkSession, sf_dir: str, near_days: int = POSTING_DAYS
) -> DataFrame:
    """Build the sign-off statement that reconciles each file's ledger total to its bank total."""
    return open_items.reconciliation_statement(load_all_items(spark, sf_dir), near_days)


def largest_open_items(spark: SparkSession, sf_dir: str, count: int = 100) -> DataFrame:
    """Return the largest open items by amount for the ledger and for each bank."""
    return open_items.largest(load_all_items(spark, sf_dir), count)


def reversal_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find open ledger debits and credits that offset each other and so never reach a bank."""
    return open_items.find_reversals(load_all_items(spark, sf_dir))


def discrepancy_pairs(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Pair the latest run's open items, assuming only amounts differ, and report the difference."""
    return discrepancies.pairs_by_rank(
        load_latest_run_items(Dataset(spark, sf_dir), from_date, to_date)
    )


def discrepancy_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the absolute differences between paired rows, per system file and bank."""
    return discrepancies.totals(load_all_items(spark, sf_dir))


def discrepancy_nearest_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each open transaction, find the same-day open statement row with the nearest amount."""
    return discrepancies.nearest_amounts(load_all_items(spark, sf_dir))


def discrepancy_least_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum total difference of a one-to-one matching of each day's open items."""
    return discrepancies.min_total_differences(load_all_items(spark, sf_dir))


def match_within_tolerance(
    spark: SparkSession, sf_dir: str, tolerance: Decimal = AMOUNT_TOLERANCE
) -> DataFrame:
    """Match as many open items as possible within a relative amount tolerance."""
    return discrepancies.pairs_within_tolerance(
        load_all_items(spark, sf_dir), tolerance
    )


def match_across_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find matches missed only because the statement row was imported with another system file."""
    return second_chance.pairs_across_files(load_all_items(spark, sf_dir))


def match_posting_lag(
    spark: SparkSession, sf_dir: str, most_days: int = POSTING_DAYS
) -> DataFrame:
    """Match open transactions in FIFO order to statement rows posted up to `most_days` later."""
    return second_chance.pairs_posted_later(load_all_items(spark, sf_dir), most_days)


def match_waterfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match the full history with progressively looser rules and record each transaction's rule."""
    return second_chance.waterfall_match(load_all_items(spark, sf_dir))


def match_batch_settlements(
    spark: SparkSession, sf_dir: str, reach: int = 16, max_chance: float = 0.25
) -> DataFrame:
    """Find open statement rows that equal the exact sum of several same-day open transactions."""
    return settlements.batch_settlements(
        load_all_items(spark, sf_dir), reach, max_chance
    )
