"""Score how likely a proposed inexact match is the same payment, using manual review labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import magnitude_bucket
from tieout.functions.times import time_literal
from tieout.learning import logistic
from tieout.learning.fees import (
    abs_amount_difference,
    select_fee_cases,
    fit_fee_schedules,
    with_expected_fee,
)

# Relative tolerance for treating an amount difference as the bank's expected fee.
FEE_TOLERANCE = 0.05
# Posting lag, in days, is clipped to this range.
EARLIEST_LAG, LATEST_LAG = -2, 8


def score_proposals(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labeled pairs proposed before `cutoff` and score proposals from `cutoff` onward.

    `reviews` must come from `with_referenced_rows`. Labels of the scored pairs are never read.
    """
    is_train = F.col("proposed_at") < time_literal(cutoff)
    fee_schedules = fit_fee_schedules(select_fee_cases(reviews.filter(is_train)))
    fee_input_df = reviews.select(
        "*", "statement.bank", F.col("system.amount").alias("system_amount")
    )
    enriched_df = with_expected_fee(fee_input_df, fee_schedules)

    features = build_pair_features()
    train_df = enriched_df.filter(is_train & F.col("same_payment").isNotNull())
    model = logistic.fit(train_df, features, F.col("same_payment"))
    return enriched_df.filter(~is_train).select(
        "review_id",
        "trxid",
        "uniqueidentifier",
        model.probability(features).alias("score"),
    )


def build_pair_features() -> dict[str, Column]:
    """Build the categorical features for a candidate pair.

    True matches tend to differ in only one field, so the agreement pattern is a single feature.
    """
    field_matches = {
        name: F.col("system")[name] == F.col("statement")[name]
        for name in ("amount", "type", "day", "file")
    }
    lag = F.datediff("statement.day", "system.day")
    amount_diff = F.nullif(abs_amount_difference().cast("double"), F.lit(0.0))
    return {
        "agreement": F.array(
            field_matches["amount"], field_matches["type"], field_matches["day"]
        ),
        "same_file": field_matches["file"],
        "lag": F.when(lag < EARLIEST_LAG, EARLIEST_LAG)
        .when(lag > LATEST_LAG, LATEST_LAG)
        .otherwise(lag),
        "gap_share": magnitude_bucket(
            F.try_divide(amount_diff, F.col("system_amount"))
        ),
        "gap_is_fee": F.abs(amount_diff - F.col("expected_fee"))
        <= FEE_TOLERANCE * amount_diff,
    }
