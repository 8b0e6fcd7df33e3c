"""Predict which transactions will stay unmatched from ledger data, before statements arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import roundness, magnitude_bucket
from tieout.learning import logistic
from tieout.plans.items import CROSS_FILE_KEYS, flag_matches_for_side
from tieout.schemas import CREDIT, DEBIT, SYSTEM
from tieout.sources.scratch import materialize

# The count of later rows with the same match key is capped at this value.
COUNT_CAP = 3


def predict_open_risk(items: DataFrame, cutoff: date) -> DataFrame:
    """Train on transactions dated before `cutoff` and predict `risk` from `cutoff` onward.

    `unmatched` holds the actual outcome. A match group never spans days, so later statement rows
    cannot leak into the training labels.
    """
    flagged_df = flag_matches_for_side(items.filter(F.col("day").isNotNull()), SYSTEM)
    unmatched = (~F.col("matched")).alias("unmatched")
    ledger = materialize(
        flagged_df.select(
            "id", *CROSS_FILE_KEYS, "transactiontime", "rank", "own_rows", unmatched
        )
    )
    features = _build_features()
    is_train = F.col("day") < cutoff
    model = logistic.fit(ledger.filter(is_train), features, F.col("unmatched"))
    return ledger.filter(~is_train).select(
        F.col("id").alias("trxid"),
        "unmatched",
        model.probability(features).alias("risk"),
    )


def _build_features() -> dict[str, Column]:
    """Build the categorical features for the risk model.

    Late and weekend transactions post on a different day. Among rows with the same match key,
    the last ones stay unmatched when there are too few statement rows.
    """
    amount = F.col("amount")
    later_row_count = F.col("own_rows") - F.col("rank")
    return {
        "hour": F.hour("transactiontime"),
        "weekend": F.weekday("day") >= 5,
        "size": magnitude_bucket(amount),
        "round": roundness(amount) == "thousands",
        "sound": (F.col("type").isin(DEBIT, CREDIT) & (amount >= 0)).eqNullSafe(True),
        "queue": F.when(
            F.col("own_rows") > 1, F.least(later_row_count, F.lit(COUNT_CAP))
        ),
    }
