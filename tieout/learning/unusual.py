"""Rank open items by how anomalous they are for their source.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012). The matched items of the ledger
and of each bank form that source's baseline. An open item's score is -log2 of its feature value's
frequency in the baseline, relative to the most frequent value, summed over all features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.money import roundness, magnitude_bucket
from tieout.learning.logistic import encode_feature
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, position
from tieout.plans.items import open_items
from tieout.schemas import CREDIT, DEBIT
from tieout.sources.scratch import materialize

SOURCE_COLUMNS = ["side", "bank"]


def rank_open_items(items: DataFrame) -> DataFrame:
    """Return open items with `score` in bits, top feature (`oddest`) and 1-based rank (`position`).

    The score is 0 for an item that has its source's most frequent value for every feature.
    """
    open_df = materialize(open_items(items))
    bits = {
        name: F.col("bits")[encode_feature(name, value)]
        for name, value in _build_features().items()
    }
    feature_scores = (
        F.struct(b.alias("bits"), F.lit(name).alias("name")) for name, b in bits.items()
    )
    scored = lookup_join(
        open_df, _compute_surprisals(items, open_df), SOURCE_COLUMNS
    ).select(
        "side",
        "id",
        "bank",
        "day",
        "type",
        "amount",
        F.round(sum(bits.values()), 6).alias("score"),
        F.greatest(*feature_scores)["name"].alias("oddest"),
    )
    sortable = materialize_if_needed(scored.withColumn("ordinariness", -F.col("score")))
    ranked = with_window_aggregates(
        sortable, [], ["ordinariness", "side", "id"], position=position()
    )
    return ranked.drop("ordinariness")


def _compute_surprisals(items: DataFrame, open_df: DataFrame) -> DataFrame:
    """Map feature values to surprisal (`bits`) per source. Low cardinality keeps the maps small."""
    features = _build_features()
    values = F.array(*(encode_feature(name, F.col(name)) for name in features))
    weighted = items.withColumn("rows", F.lit(1)).unionByName(
        open_df.withColumn("rows", F.lit(-1))
    )
    histograms = (
        weighted.groupBy(
            *SOURCE_COLUMNS, *(value.alias(name) for name, value in features.items())
        )
        .agg(F.sum("rows").alias("rows"))
        .select(*SOURCE_COLUMNS, "rows", F.posexplode(values).alias("trait", "value"))
        .groupBy(*SOURCE_COLUMNS, "trait", "value")
        .agg((F.sum("rows") + 1).alias("rows"))
    )
    max_count = F.max("rows").over(Window.partitionBy(*SOURCE_COLUMNS, "trait"))
    entries = histograms.withColumn(
        "entry", F.struct("value", F.log2(max_count / F.col("rows")))
    )
    return materialize(
        entries.groupBy(*SOURCE_COLUMNS).agg(
            F.map_from_entries(F.collect_list("entry")).alias("bits")
        )
    )


def _build_features() -> dict[str, Column]:
    return {
        "size": magnitude_bucket(F.col("amount")),
        "roundness": roundness(F.col("amount")),
        "sign": F.signum("amount"),
        "type": F.when(F.col("type").isin(DEBIT, CREDIT), F.col("type")),
        "weekday": F.weekday("day"),
        "hour": F.hour("transactiontime"),
    }
