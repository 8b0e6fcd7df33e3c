"""Fast data profiling that uses sketches or counts instead of sorting and joining on ids."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.plans.items import flag_matches_for_side
from tieout.plans.summary import summarize_items
from tieout.schemas import BANK

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8% in about 8 KB.
SKETCH_BITS = 14
# Amounts are hash-partitioned across this many sketches, so that no single task merges them all.
NUM_SKETCHES = 64
MIN_FREQUENT_SHARE = 0.0001


def amount_quantiles(items: DataFrame) -> DataFrame:
    """Return approximate amount quantiles for each bank's matched and open statement rows."""
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flag_matches_for_side(items.filter(F.col("amount").isNotNull()), BANK)
        .groupBy("bank", "matched")
        .agg(
            F.count("*").alias("bank_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def distinct_keys(items: DataFrame) -> DataFrame:
    """Estimate each side's distinct id count, per file and cumulatively across files.

    Each task emits one mergeable HyperLogLog sketch per file, so no ids are shuffled.
    """
    file_sketches = items.groupBy("side", "file").agg(
        F.count("*").alias("feed_rows"),
        F.hll_sketch_agg(F.xxhash64("id"), SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("side").orderBy("file")
    )
    return file_sketches.select(
        "side",
        "file",
        "feed_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def frequent_amounts(system_df: DataFrame, min_share: float) -> DataFrame:
    """Return the (type, amount) combinations that make up at least `min_share` of ledger rows.

    Frequent-item sketches identify the candidates. A second scan counts only those, so the long
    tail of rare amounts is never shuffled. There are at most 2 / `min_share` candidates, which
    bounds the broadcast size.
    """
    if not MIN_FREQUENT_SHARE <= min_share <= 1:
        raise ValueError(
            f"the share must lie from {MIN_FREQUENT_SHARE} to 1, not {min_share}"
        )
    key_hash = F.xxhash64("type", "amount").alias("mark")
    hashed_df = system_df.select("type", "amount", key_hash).dropna()
    num_counters = F.lit(ceil(8 / min_share))
    sketches = hashed_df.groupBy(F.pmod("mark", F.lit(NUM_SKETCHES))).agg(
        F.call_function(
            "approx_top_k", F.col("mark"), num_counters, num_counters
        ).alias("top"),
        F.count("*").alias("rows"),
    )
    candidates = (
        sketches.withColumn("total", F.sum("rows").over(Window.partitionBy()))
        .select("total", F.inline("top"))
        .filter(F.col("count") / F.col("total") >= min_share / 2)
        .select(F.col("item").alias("mark"), "total")
    )
    return (
        hashed_df.join(F.broadcast(candidates), "mark")
        .groupBy("type", "amount", "total")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") / F.col("total") >= min_share)
        .drop("total")
    )


def match_rates(items: DataFrame) -> DataFrame:
    """Return the exact match rate of each system file, computed from match group counts."""
    return summarize_items(items, ["filename"]).select(
        "filename",
        "processed",
        (F.col("matched") / F.col("processed")).alias("match_rate"),
    )
