"""Window functions that stay exact and parallel under data skew.

A standard window processes each group in one task. Here a hot (skewed) group is split into range
buckets along its sort order. Each bucket is aggregated independently and then combined with the
totals of the other buckets. Without hot groups, the plan is a standard window.

A large input is read up to three times, so pass scans or results of `materialize_if_needed`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tieout.operators.hot_groups import KEY_HASH, BUCKET_ID, HotGroups, key_hash
from tieout.operators.joins import join_null_safe


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate (`F.sum`, `F.min` or `F.max`) of a value over a window frame."""

    fold: Callable[[Column], Column]
    value: Column
    frame: Literal["running", "preceding", "remaining", "overall"]

    def over(
        self, window: WindowSpec, order: Sequence[str], include_current: bool = True
    ) -> WindowSpec:
        if self.frame == "overall":
            return window.orderBy(*order).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        # A frame from the current row to the last takes quadratic time in Spark; reverse the sort.
        ordered = window.orderBy(
            *(map(F.desc, order) if self.frame == "remaining" else order)
        )
        frame_end = 0 if include_current and self.frame != "preceding" else -1
        return ordered.rowsBetween(Window.unboundedPreceding, frame_end)

    def combine(self, other_buckets: Column, current_bucket: Column) -> Column:
        """Merge a bucket's partial aggregate with `other_buckets`, which is null if not split."""
        if self.frame == "overall":
            return F.coalesce(other_buckets, current_bucket)
        if self.fold is F.sum:
            return F.coalesce(
                other_buckets + current_bucket, other_buckets, current_bucket
            )
        return {F.min: F.least, F.max: F.greatest}[self.fold](
            other_buckets, current_bucket
        )


def running(fold: Callable[[Column], Column], value: Column) -> WindowAggregate:
    """Aggregate from the group's first row through the current row."""
    return WindowAggregate(fold, value, "running")


def preceding(fold: Callable[[Column], Column], value: Column) -> WindowAggregate:
    """Aggregate over the group's rows before the current row."""
    return WindowAggregate(fold, value, "preceding")


def remaining(fold: Callable[[Column], Column], value: Column) -> WindowAggregate:
    """Aggregate from the current row through the group's last row."""
    return WindowAggregate(fold, value, "remaining")


def overall(fold: Callable[[Column], Column], value: Column) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(fold, value, "overall")


def position() -> WindowAggregate:
    """Number the rows within each group, starting at 1."""
    return running(F.sum, F.lit(1))


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bulk: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, over a window partitioned by `keys` and sorted by `order`.

    `order` is ascending with nulls first and should be unique within a group. Null keys are
    grouped like any other value. The rows are shuffled once. If only a subset of them can cause
    skew, pass it as `bulk` to avoid sampling the rest.
    """
    hot = HotGroups.find(df if bulk is None else bulk, keys, order)
    return window_with_hot_groups(df, hot, keys, order, **aggregates)


def window_with_hot_groups(
    df: DataFrame,
    hot: HotGroups | None,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Like `with_window_aggregates`, with precomputed `hot` groups bucketed by the same `order`."""
    if hot is None:
        return window_over_groups(df, keys, order, aggregates).drop(KEY_HASH)
    return window_over_buckets(
        hot.all_rows(df), hot.hot_rows(df), keys, order, aggregates
    )


def window_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Apply a standard window. The result keeps KEY_HASH and stays partitioned by it and `keys`."""
    window = Window.partitionBy(KEY_HASH, *keys)
    return df.withColumn(KEY_HASH, key_hash(keys)).withColumns(
        {
            name: agg.fold(agg.value).over(agg.over(window, order))
            for name, agg in aggregates.items()
        }
    )


def window_over_buckets(
    df: DataFrame,
    hot_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Apply the window to `df`, which has BUCKET_ID; `hot_df` holds rows of multi-bucket groups.

    The totals have one row per bucket of a hot group, so the broadcast size is bounded.
    """
    bucket_keys = [*keys, BUCKET_ID]
    window = Window.partitionBy(*keys)
    bucket_totals = hot_df.groupBy(*bucket_keys).agg(
        *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_bucket_cols = [
        agg.fold(name).over(agg.over(window, [BUCKET_ID], False)).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_bucket_totals = bucket_totals.select(
        *bucket_keys, F.struct(*cross_bucket_cols).alias("_others")
    )

    partials = window_over_groups(df, bucket_keys, order, aggregates)
    merged_cols = {
        name: agg.combine(F.col("_others")[name], F.col(name)).cast(
            partials.schema[name].dataType
        )
        for name, agg in aggregates.items()
    }
    joined = join_null_safe(
        partials, F.broadcast(cross_bucket_totals), bucket_keys, "left"
    )
    return joined.withColumns(merged_cols).drop(KEY_HASH, BUCKET_ID, "_others")
