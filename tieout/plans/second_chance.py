"""Fallback matching for open items with equal amounts but a different file, day or sign."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.pairing import all_not_null
from tieout.operators.reach import pair_within_range
from tieout.operators.windows import with_window_aggregates, overall, running
from tieout.plans.items import (
    MATCH_KEYS,
    CROSS_FILE_KEYS,
    is_system,
    matchable_open_items,
    build_pairs,
    pairs_and_open_items,
)
from tieout.schemas import COUNT, CREDIT, DEBIT
from tieout.sources.scratch import materialize


@dataclass(frozen=True)
class MatchRule:
    """How a statement row from any file may differ from its transaction in one matching pass."""

    name: str
    days_later: int = 0
    opposite_type: bool = False

    def meeting_point(self) -> Column:
        """Build the (day, type) match key: as is for transactions, rule-adjusted for statements."""
        item_type = F.col("type")
        flipped_type = F.when(item_type == DEBIT, CREDIT).when(
            item_type == CREDIT, DEBIT
        )
        adjusted_key = F.struct(
            F.date_sub("day", self.days_later).alias("day"),
            (flipped_type if self.opposite_type else item_type).alias("type"),
        )
        return F.when(is_system(), F.struct("day", "type")).otherwise(adjusted_key)


FALLBACK_RULES = (
    MatchRule("other_file"),
    MatchRule("lag_1", days_later=1),
    MatchRule("lag_2", days_later=2),
    MatchRule("lag_3", days_later=3),
    MatchRule("flipped", opposite_type=True),
)


def waterfall_match(
    items: DataFrame, rules: tuple[MatchRule, ...] = FALLBACK_RULES
) -> DataFrame:
    """Return each transaction's partner and `rule`: 'exact', the first matching rule, or 'open'.

    Every fallback pass consumes a group's lowest unmatched ids, so the passes can be computed from
    group counts alone. Each open row is ranked once and paired once, regardless of the number of
    rules.
    """
    exact_results = materialize(
        pairs_and_open_items(items).select("side", "id", *CROSS_FILE_KEYS, "partner_id")
    )
    needs_fallback = F.isnull("partner_id") & all_not_null(CROSS_FILE_KEYS)
    finalized = exact_results.filter(is_system() & ~needs_fallback).select(
        "id", "partner_id", F.when(F.isnull("partner_id"), "open").otherwise("exact")
    )

    pair_window = Window.partitionBy("seat", "amount", "rule", "point")
    fallback_results = (
        _assign_match_slots(exact_results.filter(needs_fallback), rules)
        .filter(is_system() | F.isnotnull("rule"))
        .withColumn(
            "partner_id", F.max(F.when(~is_system(), F.col("id"))).over(pair_window)
        )
        .filter(is_system())
        .select("id", "partner_id", F.coalesce("rule", F.lit("open")))
    )
    return finalized.union(fallback_results).toDF("trxid", "uniqueidentifier", "rule")


def _assign_match_slots(
    open_rows: DataFrame, rules: tuple[MatchRule, ...]
) -> DataFrame:
    """Assign each row a `rule` (null if none), match key (`point`) and id rank in both (`seat`)."""
    group_keys = ["side", *CROSS_FILE_KEYS]
    is_item_row = F.isnotnull("id")
    ranked = with_window_aggregates(
        open_rows.unionByName(
            _rank_ranges_per_rule(open_rows.groupBy(*group_keys).count(), rules),
            allowMissingColumns=True,
        ),
        group_keys,
        ["id"],
        bulk=open_rows,
        rank=running(F.sum, is_item_row.cast("int")),
        lot_quotas=overall(F.max, F.col("quotas")),
    )
    rank_range = F.get(
        F.filter("lot_quotas", lambda bounds: F.col("rank") <= bounds["through"]), 0
    )
    slot = F.col("rank") - F.coalesce("quota.after", F.lit(0))
    assigned = ranked.filter(is_item_row).withColumn("quota", rank_range)
    return assigned.select(
        "side", "id", "amount", "quota.rule", "quota.point", slot.alias("seat")
    )


def _rank_ranges_per_rule(
    group_counts: DataFrame, rules: tuple[MatchRule, ...]
) -> DataFrame:
    """Compute the rank range (`after`, `through`] that each rule matches, per side and group."""
    # Partition by amount: each has only a few groups per day, and no pass matches across amounts.
    allocated = group_counts.repartition("amount")
    rank_ranges = []
    lower_bound = F.lit(0).cast(COUNT)
    match_window = Window.partitionBy("amount", "_day", "_type")
    for index, rule in enumerate(rules):
        match_key = rule.meeting_point()
        upper_bound = F.col(f"_through_{index}")
        unmatched_count = F.col("count") - lower_bound
        pair_count = F.least(
            unmatched_count, F.sum(unmatched_count).over(match_window) - unmatched_count
        )
        allocated = allocated.withColumns(
            {"_day": match_key["day"], "_type": match_key["type"]}
        )
        allocated = allocated.withColumn(f"_through_{index}", lower_bound + pair_count)
        fields = {
            "rule": F.lit(rule.name),
            "point": match_key,
            "after": lower_bound,
            "through": upper_bound,
        }
        rank_ranges.append(
            F.struct(*(value.alias(name) for name, value in fields.items()))
        )
        lower_bound = upper_bound
    return allocated.filter(lower_bound > 0).select(
        "side", *CROSS_FILE_KEYS, F.array(*rank_ranges).alias("quotas")
    )


def pairs_across_files(items: DataFrame) -> DataFrame:
    """Return pairs missed only because the statement row was imported with another system file."""
    return build_pairs(matchable_open_items(items), ["file"], CROSS_FILE_KEYS).select(
        "trxid",
        "uniqueidentifier",
        *CROSS_FILE_KEYS,
        F.col("file").alias("filename"),
        F.col("partner_file").alias("reconcilefile"),
    )


def pairs_posted_later(items: DataFrame, max_lag_days: int) -> DataFrame:
    """Match each open transaction to the first unused statement row posted within `max_lag_days`.

    Transactions are matched oldest first.
    """
    epoch_day = F.unix_date("day")
    pairs = pair_within_range(
        matchable_open_items(items.select("side", "id", *MATCH_KEYS)).drop("file"),
        ["amount", "type"],
        is_seeker=is_system(),
        low=epoch_day,
        high=epoch_day + max_lag_days,
        point=epoch_day,
        tiebreak="id",
        take=["id", "day"],
    )
    return pairs.select(
        F.col("id").alias("trxid"),
        F.col("partner_id").alias("uniqueidentifier"),
        "amount",
        "day",
        F.datediff("partner_day", "day").alias("lag_days"),
    )
