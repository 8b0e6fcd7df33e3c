"""Jobs that train models on stored data up to a cutoff and score the data after it."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.learning import fees, open_risk, pair_scores, unusual, volume
from tieout.plans.discrepancies import pairs_net_of_fees
from tieout.plans.pair_map import with_referenced_rows
from tieout.queries.defaults import (
    FEE_SLACK,
    FORECAST_CUTOFF,
    REVIEW_CUTOFF,
    RISK_CUTOFF,
)
from tieout.queries.inputs import load_all_items
from tieout.sources.dataset import Dataset
from tieout.sources.scratch import materialize


def learn_pair_scores(
    spark: SparkSession, sf_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Train on reviews before `cutoff` and predict each later proposed pair's match probability."""
    return pair_scores.score_proposals(_reviews(Dataset(spark, sf_dir)), cutoff)


def learn_bank_fees(
    spark: SparkSession, sf_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Predict the fee on each confirmed pair after `cutoff`, to help spot unusual differences."""
    return fees.predict_fees(_reviews(Dataset(spark, sf_dir)), cutoff)


def match_net_of_fees(
    spark: SparkSession, sf_dir: str, slack: Decimal = FEE_SLACK
) -> DataFrame:
    """Match open items that differ only by their bank's fee, as fitted from reviewed pairs."""
    fee_schedules = fees.fit_fee_schedules(
        fees.select_fee_cases(_reviews(Dataset(spark, sf_dir)))
    )
    return pairs_net_of_fees(load_all_items(spark, sf_dir), fee_schedules, slack)


def learn_open_risk(
    spark: SparkSession, sf_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff transaction's risk of staying open, before its statements arrive."""
    return open_risk.predict_open_risk(load_all_items(spark, sf_dir), cutoff)


def learn_statement_volume(
    spark: SparkSession, sf_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast a week of daily row counts per bank, to help detect incomplete deliveries."""
    return volume.forecast_week(Dataset(spark, sf_dir).bank, cutoff)


def learn_unusual_open_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all open items by how anomalous their amount and time are for their source."""
    return unusual.rank_open_items(load_all_items(spark, sf_dir))


def _reviews(dataset: Dataset) -> DataFrame:
    return materialize(
        with_referenced_rows(dataset.reviews, dataset.system, dataset.bank)
    )
