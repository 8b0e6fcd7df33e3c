"""Match open items on the assumption that only their amounts can be wrong.

Matching runs within groups of the same file, day and type, sorted by amount.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import sum_or_zero
from tieout.operators.assignment import min_total_distance
from tieout.operators.joins import lookup_join
from tieout.operators.nearest import nearest_join
from tieout.operators.pairing import all_not_null
from tieout.operators.reach import pair_within_range
from tieout.operators.sizes import materialize_if_needed
from tieout.plans.items import (
    MATCH_KEYS,
    match_group_sizes,
    is_system,
    matchable_open_items,
    open_items,
    attach_partners,
)
from tieout.schemas import DEBIT, DIFFERENCE, TOTAL
from tieout.sources.scratch import materialize

GROUP_KEYS = ["file", "day", "type"]
AMOUNT_ORDER = ["amount", "id"]


def pairs_by_rank(items: DataFrame) -> DataFrame:
    """Pair open transactions and open statement rows by amount rank within each group."""
    return with_differences(with_partners_by_rank(matchable_open_items(items)))


def with_partners_by_rank(open_df: DataFrame) -> DataFrame:
    """Attach each open item's partner by amount rank. Items with a null amount stay unmatched."""
    flagged_df = open_df.withColumn("has_amount", F.when(F.isnotnull("amount"), True))
    return attach_partners(
        flagged_df, ["id", "bank", "amount"], [*GROUP_KEYS, "has_amount"], AMOUNT_ORDER
    )


def with_differences(items_with_partners: DataFrame) -> DataFrame:
    """Return one row per `with_partners_by_rank` pair, with both amounts and their difference."""
    return items_with_partners.filter(is_system() & F.isnotnull("partner_id")).select(
        F.col("id").alias("trxid"),
        F.col("partner_id").alias("uniqueidentifier"),
        F.col("partner_bank").alias("bank"),
        "day",
        "type",
        F.col("amount").alias("system_amount"),
        F.col("partner_amount").alias("bank_amount"),
        F.abs(F.col("amount") - F.col("partner_amount"))
        .cast(DIFFERENCE)
        .alias("difference"),
    )


def totals(items: DataFrame) -> DataFrame:
    """Return exact and rank-based pair counts and discrepancy totals per file and bank.

    A bank's exact pair count is its matchable rows minus its open rows, so the exact pairs are
    never materialized.
    """
    matchable_df = items.filter(~is_system() & all_not_null(MATCH_KEYS)).select(
        "file",
        "bank",
        F.lit(1).alias("exact"),
        F.lit(None).cast(DIFFERENCE).alias("excess"),
    )
    second_pass_df = attach_partners(
        matchable_open_items(items), ["amount"], GROUP_KEYS, AMOUNT_ORDER
    ).filter(~is_system())
    discrepancy = F.col("partner_amount") - F.col("amount")
    open_df = second_pass_df.select(
        "file", "bank", F.lit(-1).alias("exact"), discrepancy.alias("excess")
    )
    max_discrepancy = F.coalesce(F.max(F.abs("excess")), F.lit(0)).cast(DIFFERENCE)
    return (
        matchable_df.unionByName(open_df)
        .groupBy("file", "bank")
        .agg(
            F.sum("exact").alias("exact_pairs"),
            F.count("excess").alias("inexact_pairs"),
            sum_or_zero(F.abs("excess")).alias("total_discrepancy"),
            sum_or_zero(F.col("excess")).alias("net_discrepancy"),
            max_discrepancy.alias("largest_discrepancy"),
        )
        .filter(F.col("exact_pairs") + F.col("inexact_pairs") > 0)
    )


def nearest_amounts(items: DataFrame) -> DataFrame:
    """Join each open transaction to the open statement row in its group with the nearest amount."""
    open_df = materialize(open_items(items.select("side", "id", *MATCH_KEYS)))
    nearest_df = nearest_join(
        open_df, GROUP_KEYS, is_seeker=is_system(), value="amount", tiebreak="id"
    )
    return nearest_df.select(
        F.col("id").alias("trxid"),
        F.col("amount").alias("system_amount"),
        F.col("nearest.id").alias("uniqueidentifier"),
        F.col("nearest.amount").alias("bank_amount"),
        F.abs(F.col("amount") - F.col("nearest.amount"))
        .cast(DIFFERENCE)
        .alias("difference"),
    )


def min_total_differences(items: DataFrame) -> DataFrame:
    """Return each group's minimum total difference when its smaller open side is fully matched.

    Only the number of open rows in each match group matters, so ids are not read.
    """
    count_diff = F.col("system_rows") - F.col("bank_rows")
    unbalanced_groups = materialize_if_needed(
        match_group_sizes(items.filter(all_not_null(MATCH_KEYS))).filter(
            count_diff != 0
        )
    )
    min_costs = min_total_distance(
        unbalanced_groups,
        GROUP_KEYS,
        is_left=count_diff > 0,
        value="amount",
        copies=F.abs(count_diff),
    )
    return min_costs.select(
        *GROUP_KEYS,
        F.col("left_rows").alias("system_rows"),
        F.col("right_rows").alias("bank_rows"),
        F.least("left_rows", "right_rows").alias("pairs"),
        F.col("least_total").cast(TOTAL),
    )


def pairs_within_tolerance(items: DataFrame, tolerance: Decimal) -> DataFrame:
    """Match as many open items as possible within `tolerance`, a fraction of the system amount."""
    if not 0 <= tolerance < 1:
        raise ValueError(
            f"the tolerance must be at least 0 and below 1, not {tolerance}"
        )
    amount = F.col("amount")
    max_difference = F.abs(amount) * F.lit(tolerance)
    pairs = pair_within_range(
        matchable_open_items(items.select("side", "id", *MATCH_KEYS)),
        GROUP_KEYS,
        is_seeker=is_system(),
        low=amount - max_difference,
        high=amount + max_difference,
        point=amount,
        tiebreak="id",
        take=["id", "amount"],
    )
    return pairs.select(
        F.col("id").alias("trxid"),
        F.col("partner_id").alias("uniqueidentifier"),
        *GROUP_KEYS,
        amount.alias("system_amount"),
        F.col("partner_amount").alias("bank_amount"),
    )


def pairs_net_of_fees(
    items: DataFrame, fee_schedule: DataFrame, abs_tolerance: Decimal
) -> DataFrame:
    """Match as many open items as possible whose amounts differ by the bank's fee.

    `fee_schedule` has a `fixed` fee and a `rate` per `bank`. Banks deduct fees from credits and
    add them to debits. Each open statement row is converted back to its pre-fee amount, then
    matched to an open transaction within `abs_tolerance` of that amount.
    """
    sign = F.when(F.col("type") == DEBIT, 1).otherwise(-1)
    gross = F.try_divide(
        F.col("amount") - sign * F.col("fixed"), 1 + sign * F.col("rate")
    )
    open_df = matchable_open_items(items.select("side", "id", "bank", *MATCH_KEYS))
    gross_df = lookup_join(open_df, fee_schedule, ["bank"]).select(
        *open_df.columns, gross.try_cast(DIFFERENCE).alias("gross")
    )
    pairs = pair_within_range(
        gross_df.filter(is_system() | (F.col("gross") > 0)),
        GROUP_KEYS,
        is_seeker=~is_system(),
        low=F.col("gross") - abs_tolerance,
        high=F.col("gross") + abs_tolerance,
        point=F.col("amount"),
        tiebreak="id",
        take=["id", "amount"],
    )
    return pairs.select(
        F.col("partner_id").alias("trxid"),
        F.col("id").alias("uniqueidentifier"),
        "bank",
        *GROUP_KEYS,
        F.col("partner_amount").alias("system_amount"),
        F.col("amount").alias("bank_amount"),
        F.abs(F.col("amount") - F.col("partner_amount")).cast(DIFFERENCE).alias("fee"),
    )
