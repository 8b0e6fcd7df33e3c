"""Audit views of exact matching: matched pairs, per-row status, and match quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.money import sum_or_zero
from tieout.functions.names import seeded_hash
from tieout.operators.pairing import all_not_null
from tieout.operators.sampling import exact_sample_per_group
from tieout.plans.items import (
    MATCH_KEYS,
    flag_matches,
    flag_matches_for_side,
    is_system,
    build_pairs,
    attach_partners,
)
from tieout.schemas import BANK, DEBIT
from tieout.sources.scratch import materialize

TREND_DAYS = 7


def pair_details(items: DataFrame) -> DataFrame:
    """Return one row per exact pair with both ids and the transaction and statement details."""
    return build_pairs(items, ["bank"]).select(
        "trxid",
        "uniqueidentifier",
        "amount",
        "type",
        F.col("partner_bank").alias("bank"),
        F.col("day").alias("date"),
        "transactiontime",
    )


def candidate_ranks(items: DataFrame) -> DataFrame:
    """Return each item's `rank` by id in its match group and its opposite-side `candidates` count.

    An item is matched if `rank <= candidates`. Items with a null match key have no group or rank.
    """
    return flag_matches(items).select(
        "side",
        "id",
        *MATCH_KEYS,
        F.when(all_not_null(MATCH_KEYS), F.col("rank")).alias("rank"),
        F.col("opposite_rows").alias("candidates"),
        "matched",
    )


def status_ledger(items: DataFrame) -> DataFrame:
    """Return every item with its status ('matched' or 'open'), partner id and associated bank."""
    return attach_partners(items, ["id", "bank"]).select(
        "side",
        "id",
        *MATCH_KEYS,
        F.when(F.col("partner_id").isNull(), "open")
        .otherwise("matched")
        .alias("status"),
        "partner_id",
        F.coalesce("bank", "partner_bank").alias("bank"),
    )


def ambiguous_match_groups(items: DataFrame) -> DataFrame:
    """Return the match groups that could be paired in more than one way.

    Candidate pairs are counted without being generated; the count is null on 64-bit overflow.
    """
    source_counts = (
        items.filter(all_not_null(MATCH_KEYS))
        .groupBy(*MATCH_KEYS, "side", "bank")
        .count()
    )
    match_groups = source_counts.groupBy(*MATCH_KEYS).agg(
        F.sum(F.when(is_system(), F.col("count"))).alias("system_rows"),
        F.sum(F.when(~is_system(), F.col("count"))).alias("bank_rows"),
        F.count("bank").alias("banks"),
    )
    system_rows = F.col("system_rows")
    bank_rows = F.col("bank_rows")
    return match_groups.withColumns(
        {
            "candidates": F.try_multiply(system_rows, bank_rows),
            "pairs": F.least(system_rows, bank_rows),
            "surplus": system_rows - bank_rows,
        }
    ).filter(system_rows + bank_rows > 2)


def bank_totals(items: DataFrame) -> DataFrame:
    """Count matched and unmatched statement rows per bank, and sum the unmatched amounts."""
    unmatched_amount = F.when(~F.col("matched"), F.col("amount"))
    is_debit = F.col("type").eqNullSafe(DEBIT)
    return (
        flag_matches_for_side(items, BANK)
        .groupBy("bank")
        .agg(
            F.count("*").alias("bank_rows"),
            F.count_if("matched").alias("matched"),
            F.count_if(~F.col("matched")).alias("missing"),
            sum_or_zero(F.when(is_debit, unmatched_amount)).alias("missing_debit"),
            sum_or_zero(F.when(~is_debit, unmatched_amount)).alias("missing_credit"),
        )
    )


def match_rate_trend(items: DataFrame) -> DataFrame:
    """Compute each bank's daily match rate and its rolling rate over seven calendar days."""
    daily_counts = (
        flag_matches_for_side(items.filter(F.col("day").isNotNull()), BANK)
        .groupBy("bank", F.col("day").alias("date"))
        .agg(F.count("*").alias("bank_rows"), F.count_if("matched").alias("matched"))
    )
    rolling_window = (
        Window.partitionBy("bank")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    return daily_counts.withColumns(
        {
            "match_rate": F.col("matched") / F.col("bank_rows"),
            "match_rate_7d": F.sum("matched").over(rolling_window)
            / F.sum("bank_rows").over(rolling_window),
        }
    )


def audit_sample(items: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample `sample_size` pairs per bank, with the bank's pair count. Deterministic per seed."""
    columns = ["trxid", "uniqueidentifier", "bank", "date", "amount"]
    pairs = materialize(pair_details(items).select(columns))
    sampled = exact_sample_per_group(
        pairs, ["bank"], sample_size, seeded_hash(seed, "audit", F.col("trxid"))
    )
    return sampled.withColumnRenamed("population", "bank_pairs")
