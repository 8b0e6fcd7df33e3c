"""Forecast daily statement row counts per bank for one week.

The forecast is the weekly total, extrapolated from its trend, times the typical share of each bank
and weekday. Both are medians over past weeks, making them robust to outages and volume spikes.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.sources.scratch import materialize

DAYS_PER_WEEK = 7


def forecast_week(bank_df: DataFrame, start_date: date) -> DataFrame:
    """Return `expected_rows` and `actual_rows` for seven days, for each bank with history.

    The first aggregation reduces the data to one row per bank and week, with a count for each day.
    """
    offset = F.datediff("date", F.lit(start_date))
    counts = F.array(
        *(
            F.count_if(F.pmod(offset, DAYS_PER_WEEK) == day)
            for day in range(DAYS_PER_WEEK)
        )
    )
    weekly_counts = materialize(
        bank_df.filter(offset < DAYS_PER_WEEK)
        .groupBy("bank", F.floor(offset / DAYS_PER_WEEK).alias("week"))
        .agg(counts.alias("days"), F.count("*").alias("rows"))
    )
    history = weekly_counts.filter(F.col("week") < 0)
    totals = history.groupBy("week").agg(F.sum("rows").alias("total"))
    actual = weekly_counts.filter(F.col("week") == 0).select("bank", "days")
    return (
        _estimate_weekday_shares(history, totals)
        .join(actual, "bank", "left")
        .select(
            "bank",
            F.date_add(F.lit(start_date), "day").alias("date"),
            F.coalesce(F.get("days", "day"), F.lit(0)).alias("actual_rows"),
            (F.col("share") * _forecast_next_total(totals)).alias("expected_rows"),
        )
    )


def _estimate_weekday_shares(history: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the median share per bank and `day`, zero-filling missing weeks after a bank's first."""
    bank_weeks = history.groupBy("bank").agg(
        F.explode(F.sequence(F.min("week"), F.lit(-1))).alias("week")
    )
    daily_counts = F.coalesce("days", F.lit([0] * DAYS_PER_WEEK))
    return (
        bank_weeks.join(totals, "week")
        .join(history, ["bank", "week"], "left")
        .select("bank", "total", F.posexplode(daily_counts).alias("day", "rows"))
        .groupBy("bank", "day")
        .agg(F.median(F.col("rows") / F.col("total")).alias("share"))
    )


def _forecast_next_total(totals: DataFrame) -> float:
    """Extrapolate each weekly total to the forecast week and return the median, floored at 0.

    The trend is the median slope between weeks at a lag of half the history length.
    """
    week_window = Window.orderBy("week")
    lag_offset = max(totals.count() // 2, 1)
    total_delta = F.col("total") - F.lag("total", lag_offset).over(week_window)
    week_delta = F.col("week") - F.lag("week", lag_offset).over(week_window)
    median_slope = F.coalesce(F.median("slope").over(Window.partitionBy()), F.lit(0.0))
    extrapolated = totals.withColumn("slope", total_delta / week_delta).select(
        (F.col("total") - median_slope * F.col("week")).alias("total")
    )
    return extrapolated.agg(F.greatest(F.median("total"), F.lit(0.0))).first()[0]
