"""Analyze the items left open by exact matching: their age, amount and likely cause."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tieout.functions.money import signed_amount, sum_or_zero
from tieout.functions.times import microseconds_between
from tieout.operators.firsts import top_n_per_group
from tieout.operators.joins import lookup_join
from tieout.operators.pairing import all_not_null, with_partner
from tieout.operators.sizes import materialize_if_needed
from tieout.plans.items import (
    MATCH_KEYS,
    CROSS_FILE_KEYS,
    match_group_sizes,
    flag_matches,
    flag_matches_for_side,
    is_system,
    open_items,
    open_transactions,
    match_group_pair_count,
)
from tieout.schemas import BANK, CREDIT, DEBIT, SYSTEM, TOTAL
from tieout.sources.scratch import materialize

# Inclusive upper bound, in days, of each age band except the last.
AGE_BANDS = {"future": -1, "0-7": 7, "8-30": 30, "31-60": 60}
OLDEST_BAND = "61+"


def aging_report(items: DataFrame, as_of: date) -> DataFrame:
    """Return the count, total amount and oldest day of open items per side, bank and age band.

    Open transactions only need counting. Statement rows are ranked, because the rank determines
    which bank's rows stay open.
    """
    open_count = (F.col("system_rows") - match_group_pair_count()).alias("rows")
    open_system = (
        match_group_sizes(items)
        .select(F.lit(SYSTEM).alias("side"), *MATCH_KEYS, open_count)
        .filter("rows > 0")
    )
    open_bank = (
        flag_matches_for_side(items, BANK)
        .filter(~F.col("matched"))
        .withColumn("rows", F.lit(1))
    )

    age = F.datediff(F.lit(as_of), "day")
    band = F.when(age.isNull(), "undated")
    for name, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, name)
    return (
        open_bank.unionByName(open_system, allowMissingColumns=True)
        .groupBy("side", "bank", band.otherwise(OLDEST_BAND).alias("band"))
        .agg(
            F.sum("rows").alias("open_rows"),
            F.sum(F.col("amount") * F.col("rows")).cast(TOTAL).alias("open_amount"),
            F.min("day").alias("oldest_day"),
        )
    )


def largest(items: DataFrame, n: int) -> DataFrame:
    """Return the top `n` open items by absolute amount, for the ledger and for each bank."""
    open_with_amount = open_items(items.filter(F.col("amount").isNotNull()))
    ranked = top_n_per_group(
        open_with_amount.withColumn("smallness", -F.abs("amount")),
        ["side", "bank"],
        ["smallness", "id"],
        n,
    )
    position = F.col("position").cast("int")
    return ranked.select("side", "id", "bank", position, "amount", "type", "day")


def with_reasons(items: DataFrame, tolerance_days: int) -> DataFrame:
    """Label each open item with the most likely `reason` it is unmatched.

    Reasons are checked in order of certainty. 'incomplete' means a null day, type or amount, and
    'surplus' means lower ids in the match group took all candidates. Otherwise, an open item with
    the same amount may exist on the other side: in a different file ('other_file'), on a different
    day within `tolerance_days` ('other_day'), or on the same day with a different type
    ('other_type'). Anything else is 'unexplained'.
    """
    group_keys = ["side", *CROSS_FILE_KEYS]
    unmatched = flag_matches(items).filter(~F.col("matched"))
    open_rows = materialize(
        unmatched.select("id", "file", "opposite_rows", *group_keys)
    )

    # Window partitions stay small: after deduplication, an amount has only a few rows per day.
    amount_window = Window.partitionBy("amount", "type").orderBy(F.unix_date("day"))
    hint = (
        F.when(_has_both_sides(amount_window.rangeBetween(0, 0)), "other_file")
        .when(
            _has_both_sides(
                amount_window.rangeBetween(-tolerance_days, tolerance_days)
            ),
            "other_day",
        )
        .when(_has_both_sides(Window.partitionBy("amount", "day")), "other_type")
    )
    hints = (
        open_rows.filter(all_not_null(group_keys))
        .select(group_keys)
        .distinct()
        .withColumn("hint", hint)
        .dropna()
    )
    reason = (
        F.when(~all_not_null(group_keys), "incomplete")
        .when(F.col("opposite_rows") > 0, "surplus")
        .otherwise(F.coalesce("hint", F.lit("unexplained")))
    )
    return lookup_join(open_rows, materialize_if_needed(hints), group_keys).select(
        "side", "id", *MATCH_KEYS, reason.alias("reason")
    )


def _has_both_sides(window: WindowSpec) -> Column:
    return F.min(is_system()).over(window) != F.max(is_system()).over(window)


def reconciliation_statement(items: DataFrame, tolerance_days: int) -> DataFrame:
    """Reconcile the ledger's net flow to the banks' for each file, with adjustments by reason.

    The `net_amount` of section 'system' plus the adjustment sections 'system_only' and 'bank_only'
    (one row per reason) equals that of section 'bank'.
    """
    net_amount = signed_amount(F.col("amount"), F.col("type"))
    flows = items.select(
        "file", F.col("side").alias("section"), net_amount.alias("net")
    )
    adjustments = with_reasons(items, tolerance_days).select(
        "file",
        F.concat("side", F.lit("_only")).alias("section"),
        "reason",
        F.when(is_system(), -net_amount).otherwise(net_amount).alias("net"),
    )
    return (
        adjustments.unionByName(flows, allowMissingColumns=True)
        .groupBy("file", "section", "reason")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero(F.col("net")).alias("net_amount"),
        )
    )


def find_reversals(items: DataFrame) -> DataFrame:
    """Pair open ledger debits and credits that have the same day and amount, in time order."""
    eligible = items.filter(
        all_not_null(MATCH_KEYS) & F.col("type").isin(DEBIT, CREDIT)
    )
    is_debit = F.col("type") == DEBIT
    paired = with_partner(
        materialize_if_needed(open_transactions(eligible)),
        ["day", "amount"],
        ["transactiontime", "id"],
        is_debit,
        take=["id", "transactiontime"],
    )
    time_gap = microseconds_between(
        F.col("transactiontime"), F.col("partner_transactiontime")
    )
    return paired.filter(is_debit & F.col("partner_id").isNotNull()).select(
        F.col("id").alias("debit_trxid"),
        F.col("partner_id").alias("credit_trxid"),
        "day",
        "amount",
        time_gap.alias("gap_microseconds"),
    )
