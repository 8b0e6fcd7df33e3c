"""Completeness, timeliness and balance checks on the stored tables.

Most checks first aggregate to one row per day, file or bank, so the size of the standard windows
that follow is bounded by the date range rather than the number of transactions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.money import signed_amount, sum_or_zero
from tieout.functions.times import add_seconds, time_literal, whole_seconds_between
from tieout.operators.joins import lookup_join
from tieout.operators.pairing import all_not_null
from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, overall, preceding
from tieout.plans.items import (
    MATCH_KEYS,
    CROSS_FILE_KEYS,
    flag_matches_for_side,
    is_system,
    system_items,
)
from tieout.schemas import CREDIT, DEBIT, SYSTEM, TOTAL
from tieout.sources.scratch import materialize


def quality_checks(items: DataFrame) -> DataFrame:
    """Count the rows failing each data quality check, and any check, per side and file."""
    violations = {
        "null_amount": F.col("amount").isNull(),
        "nonpositive_amount": F.col("amount") <= 0,
        "bad_type": F.col("type").isNull() | ~F.col("type").isin(DEBIT, CREDIT),
        "null_day": F.col("day").isNull(),
    }
    return items.groupBy("side", "file").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        F.count_if(F.greatest(*violations.values())).alias("faulty"),
    )


def late_rows(system_df: DataFrame) -> DataFrame:
    """Summarize late-arriving transactions per file and day.

    A transaction is late if it is dated on or before the latest day in any earlier file. Each
    file's days are sorted ascending, so a preceding row with the same or a later day must come
    from another file.
    """
    daily_totals = (
        system_items(system_df)
        .filter(F.col("day").isNotNull())
        .groupBy(F.col("file").alias("filename"), "day")
        .agg(
            F.count("*").alias("late_rows"),
            F.sum("amount").cast(TOTAL).alias("late_amount"),
        )
    )
    max_prior_day = preceding(F.max, F.col("day"))
    coverage_df = with_window_aggregates(
        materialize_if_needed(daily_totals),
        [],
        ["filename", "day"],
        covered_through=max_prior_day,
    )
    days_behind = F.datediff("covered_through", "day").alias("days_behind")
    late_df = coverage_df.filter(F.col("day") <= F.col("covered_through"))
    return late_df.select(
        "filename", "day", "covered_through", days_behind, "late_rows", "late_amount"
    )


def reconcile_daily_balances(items: DataFrame) -> DataFrame:
    """Return each side's daily net flow, with the daily and running difference between them."""
    signed = signed_amount(F.col("amount"), F.col("type"))
    daily_totals = (
        items.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(is_system()).alias("system_rows"),
            F.count_if(~is_system()).alias("bank_rows"),
            sum_or_zero(F.when(is_system(), signed)).alias("system_net"),
            sum_or_zero(F.when(~is_system(), signed)).alias("bank_net"),
        )
    )
    difference = (F.col("system_net") - F.col("bank_net")).cast(TOTAL)
    running_difference = F.sum(difference).over(Window.orderBy("day")).cast(TOTAL)
    return daily_totals.withColumns(
        {"difference": difference, "running_difference": running_difference}
    )


def activity_per_second(
    system_df: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the transaction count and total amount per second, zero-filling idle seconds.

    Both `start_time` and `end_time` are inclusive.
    """
    num_seconds = int((end_time - start_time).total_seconds()) + 1
    start = time_literal(start_time)
    event_time = F.col("transactiontime")
    activity_df = (
        system_df.filter(
            (event_time >= start)
            & (event_time < add_seconds(start, F.lit(num_seconds)))
        )
        .groupBy(whole_seconds_between(start, event_time).alias("id"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    return (
        system_df.sparkSession.range(num_seconds)
        .join(activity_df, "id", "left")
        .select(
            add_seconds(start, F.col("id")).alias("second_start"),
            F.coalesce("transactions", F.lit(0)).alias("transactions"),
            F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("amount"),
        )
    )


def statement_gaps(system_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """Find each bank's ranges of consecutive trading days with no statement rows.

    Trading days are numbered, and gaps are derived from the day numbers of a bank's successive
    deliveries, so the missing days never have to be enumerated.
    """
    running_window = Window.orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_counts = (
        system_items(system_df).filter(F.col("day").isNotNull()).groupBy("day").count()
    )
    trading_days = daily_counts.select(
        "day",
        F.row_number().over(running_window).alias("number"),
        F.count("*").over(full_window).alias("final"),
        F.sum("count").over(running_window).alias("rows_through"),
        (F.sum("count").over(running_window) - F.col("count")).alias("rows_before"),
    )
    # Day number 0 is a sentinel delivery before the first trading day, used to detect leading gaps.
    deliveries = (
        bank_df.select("bank", F.col("date").alias("day"))
        .distinct()
        .join(trading_days, "day", "left")
        .select(
            "bank",
            F.explode(F.array_compact(F.array(F.lit(0), "number"))).alias("number"),
        )
    )
    next_delivery = F.lead("number").over(Window.partitionBy("bank").orderBy("number"))
    candidate_gaps = deliveries.select("bank", F.col("number") + 1, next_delivery - 1)
    gap_starts = trading_days.select(
        "number", F.col("day").alias("first_day"), "rows_before", "final"
    )
    gap_ends = trading_days.select("number", "day", "rows_through").toDF(
        "until", "last_day", "rows_through"
    )
    return (
        candidate_gaps.toDF("bank", "number", "until")
        .join(gap_starts, "number")
        .withColumn("until", F.coalesce("until", "final"))
        .filter(F.col("number") <= F.col("until"))
        .join(gap_ends, "until")
        .select(
            "bank",
            "first_day",
            "last_day",
            (F.col("until") - F.col("number") + 1).alias("silent_days"),
            (F.col("rows_through") - F.col("rows_before")).alias("system_rows"),
        )
    )


def double_postings(items: DataFrame) -> DataFrame:
    """Return transactions with the same amount, type and exact timestamp, and their match status.

    Duplicates are detected by counting, without reading ids. Matching then runs only on the match
    groups that contain a duplicate.
    """
    posting_keys = [*CROSS_FILE_KEYS, "transactiontime"]
    matchable_df = items.filter(all_not_null(MATCH_KEYS))
    posting_counts = matchable_df.filter(is_system()).groupBy(*posting_keys).count()
    duplicate_keys_df = materialize(
        posting_counts.filter(F.col("count") > 1).select(CROSS_FILE_KEYS).distinct()
    )
    candidates = materialize_if_needed(
        lookup_join(matchable_df, duplicate_keys_df, CROSS_FILE_KEYS, "left_semi")
    )
    postings = with_window_aggregates(
        materialize_if_needed(
            flag_matches_for_side(candidates, SYSTEM).select(
                "id", *posting_keys, "matched"
            )
        ),
        posting_keys,
        ["id"],
        first_trxid=overall(F.min, F.col("id")),
        copies=overall(F.sum, F.lit(1)),
        matched_copies=overall(F.sum, F.col("matched").cast("int")),
    )
    return postings.filter(F.col("copies") > 1).select(
        F.col("id").alias("trxid"),
        "first_trxid",
        "copies",
        "matched_copies",
        "amount",
        "matched",
    )
