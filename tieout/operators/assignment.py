"""Minimum total distance for assigning the smaller of two sets of numbers to the larger.

Based on Karp and Li, "Two special cases of the assignment problem" (1975). Scan each group in
ascending order, stepping up one level for each value on the larger side and down for each on the
smaller. An optimal assignment only pairs values whose steps cross the same level, within which the
sides alternate. A balanced level pairs adjacent values; a level with one extra up step skips the
value that minimizes the cost. Levels are independent, so two running sums and a minimum give the
exact result without building a cost matrix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, overall, position, running

# Explode the levels of a heavily duplicated value in batches to spread the work across tasks.
LEVELS_PER_BATCH = 100_000


def min_total_distance(
    df: DataFrame, keys: Sequence[str], *, is_left: Column, value: str, copies: Column
) -> DataFrame:
    """Return `left_rows`, `right_rows` and `least_total` for each group with rows on both sides.

    `df` must have one row per group, side and non-null `value`, with its count in `copies`.
    """
    count = F.col("_copies")
    on_left = F.col("_on_left")
    left_count = count * on_left.cast("int")
    right_count = count * (~on_left).cast("int")
    with_counts = with_window_aggregates(
        df.select(*keys, value, is_left.alias("_on_left"), copies.alias("_copies")),
        keys,
        [value, "_on_left"],
        _step=position(),
        _left_lead=running(F.sum, left_count - right_count),
        left_rows=overall(F.sum, left_count),
        right_rows=overall(F.sum, right_count),
    )
    left_is_larger = F.col("left_rows") >= F.col("right_rows")
    is_up_step = on_left == left_is_larger
    current_level = F.when(left_is_larger, F.col("_left_lead")).otherwise(
        -F.col("_left_lead")
    )
    max_level = F.when(is_up_step, current_level).otherwise(current_level + count)
    size_cols = ["left_rows", "right_rows"]
    level_batches = with_counts.filter(F.least(*size_cols) > 0).select(
        *keys,
        *size_cols,
        "_step",
        is_up_step.alias("_up"),
        F.when(is_up_step, -F.col(value)).otherwise(F.col(value)).alias("_signed"),
        max_level.alias("_top"),
        F.explode(
            F.sequence(max_level - count + 1, max_level, F.lit(LEVELS_PER_BATCH))
        ).alias("_from"),
    )
    levels = F.sequence(
        "_from", F.least("_top", F.col("_from") + (LEVELS_PER_BATCH - 1))
    )
    # An explicit count stops AQE from coalescing these partitions, which are small until exploded.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = level_batches.repartition(n_partitions, *keys, "_step", "_from")
    steps = repartitioned.withColumn("_level", F.explode(levels)).drop("_from", "_top")

    running_sum = running(F.sum, F.col("_signed"))
    with_sums = with_window_aggregates(
        materialize_if_needed(steps), [*keys, "_level"], ["_step"], _so_far=running_sum
    )
    # When a value is skipped, the pairs before it cost the sum of their signed values and the
    # pairs after it cost the negated sum of theirs.
    level_sum = F.sum("_signed")
    min_skip_cost = (
        F.min(F.when(F.col("_up"), 2 * F.col("_so_far") - F.col("_signed"))) - level_sum
    )
    cost = F.when(F.count("*") % 2 == 1, min_skip_cost).otherwise(F.abs(level_sum))
    level_costs = with_sums.groupBy(*keys, *size_cols, "_level").agg(
        cost.alias("_cost")
    )
    return level_costs.groupBy(*keys, *size_cols).agg(
        F.sum("_cost").alias("least_total")
    )
