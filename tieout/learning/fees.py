"""Estimate each bank's fees from confirmed pairs whose amounts differ.

A fee schedule is a fixed fee plus a rate on the amount. Many differences are not fees, so the fit
uses a robust Theil-Sen-style estimator: the rate is the median slope between adjacent cases in a
random order, and the fixed fee is the median residual.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.times import time_literal
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, preceding
from tieout.schemas import DIFFERENCE
from tieout.sources.scratch import materialize


def predict_fees(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on cases proposed before `cutoff` and predict `expected_fee` from `cutoff` onward."""
    cases = select_fee_cases(reviews)
    is_train = F.col("proposed_at") < time_literal(cutoff)
    scoring_df = cases.filter(~is_train).drop("proposed_at")
    return with_expected_fee(scoring_df, fit_fee_schedules(cases.filter(is_train)))


def select_fee_cases(reviews: DataFrame) -> DataFrame:
    """Select confirmed reviews whose amounts differ, with the absolute difference as `fee`.

    `reviews` must come from `with_referenced_rows`.
    """
    return reviews.filter(F.col("same_payment") & (abs_amount_difference() > 0)).select(
        "review_id",
        "proposed_at",
        "statement.bank",
        F.col("system.amount").alias("system_amount"),
        abs_amount_difference().alias("fee"),
    )


def abs_amount_difference() -> Column:
    return F.abs(F.col("system.amount") - F.col("statement.amount")).cast(DIFFERENCE)


def fit_fee_schedules(cases: DataFrame) -> DataFrame:
    """Fit a `rate` and `fixed` fee per `bank`, reporting the sample size as `cases`."""
    points = cases.select(
        "bank",
        F.xxhash64("review_id").alias("lot"),
        F.abs("system_amount").cast("double").alias("size"),
        F.col("fee").cast("double"),
    )
    previous_point = preceding(F.max, F.struct("lot", "size", "fee"))
    slope = F.try_divide(
        F.col("fee") - F.col("other.fee"), F.col("size") - F.col("other.size")
    )
    rates = (
        with_window_aggregates(points, ["bank"], ["lot"], other=previous_point)
        .groupBy("bank")
        .agg(F.coalesce(F.percentile_approx(slope, 0.5), F.lit(0.0)).alias("rate"))
    )
    residual = F.col("fee") - F.col("rate") * F.col("size")
    return materialize(
        lookup_join(points, materialize_if_needed(rates), ["bank"])
        .groupBy("bank", "rate")
        .agg(
            F.percentile_approx(residual, 0.5).alias("fixed"),
            F.count("*").alias("cases"),
        )
    )


def with_expected_fee(df: DataFrame, fee_schedules: DataFrame) -> DataFrame:
    """Add `expected_fee` for each row's `bank` and `system_amount`.

    Unknown banks fall back to the median fixed fee and median rate of the known schedules.
    """
    medians = fee_schedules.agg(
        *(F.percentile_approx(c, 0.5) for c in ("fixed", "rate"))
    ).first()
    fixed = F.coalesce("fixed", F.lit(medians[0] or 0.0))
    rate = F.coalesce("rate", F.lit(medians[1] or 0.0))
    expected = F.greatest(fixed + rate * F.abs("system_amount"), F.lit(0.0))
    return lookup_join(df, fee_schedules, ["bank"]).select(
        *df.columns, expected.alias("expected_fee")
    )
