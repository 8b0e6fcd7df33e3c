"""One-to-one pairing by rank within groups: the i-th left row matches the i-th right row.

Both sides share one DataFrame and are ranked in one window, so a group with S left and B right rows
costs S + B rather than S x B. Rows with a null key never match.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.hot_groups import KEY_HASH, HotGroups, key_hash
from tieout.operators.windows import (
    WindowAggregate,
    with_window_aggregates,
    window_over_buckets,
    window_over_groups,
    overall,
    running,
)
from tieout.sources.scratch import materialize


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (F.col(column).isNotNull() for column in columns), F.lit(True))


def with_match_flag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], is_left: Column
) -> DataFrame:
    """Add `rank` within the group and side, the other side's count `opposite_rows`, and `matched`.

    A row is matched if `rank` <= `opposite_rows`. Requires one shuffle and one sort.
    """
    with_counts = with_window_aggregates(
        df,
        keys,
        order,
        **_running_side_counts(is_left),
        _lefts=overall(F.sum, is_left.cast("int")),
        _rights=overall(F.sum, (~is_left).cast("int")),
    )
    other_side_count = F.when(is_left, F.col("_rights")).otherwise(F.col("_lefts"))
    matchable_count = F.when(all_not_null(keys), other_side_count).otherwise(0)
    return with_counts.select(
        *df.columns,
        _rank(is_left).alias("rank"),
        matchable_count.alias("opposite_rows"),
    ).withColumn("matched", F.col("rank") <= F.col("opposite_rows"))


def with_match_flag_against(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flag matches like `with_match_flag` for one side, also adding its group size as `own_rows`.

    Only the keys of `other_df` are read, and they are aggregated to counts before the shuffle.
    """
    counts = (
        other_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_counted"))
    )
    is_own_side = F.isnull("_counted")
    with_counts = with_window_aggregates(
        df.unionByName(counts, allowMissingColumns=True),
        keys,
        order,
        bulk=df,
        rank=running(F.sum, is_own_side.cast("int")),
        own_rows=overall(F.sum, is_own_side.cast("int")),
        opposite_rows=overall(F.sum, F.coalesce("_counted", F.lit(0))),
    )
    is_matched = F.col("rank") <= F.col("opposite_rows")
    return (
        with_counts.filter(is_own_side)
        .drop("_counted")
        .withColumn("matched", is_matched)
    )


def with_partner(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_left: Column,
    take: Sequence[str],
) -> DataFrame:
    """Add the matching row's `take` columns as `partner_<name>`; they are null for unmatched rows.

    Non-skewed groups are shuffled once. Hot groups are ranked bucket by bucket and need a second
    shuffle to co-locate each pair. Their rows are materialized first, so the input is read once for
    them and once for the rest.
    """
    return pair_with_hot_groups(
        df, HotGroups.find(df, keys, order), keys, order, is_left, take
    )


def pair_with_hot_groups(
    df: DataFrame,
    hot_groups: HotGroups | None,
    keys: Sequence[str],
    order: Sequence[str],
    is_left: Column,
    take: Sequence[str],
) -> DataFrame:
    """Pair rows like `with_partner`, using precomputed `hot_groups` bucketed by the same `order`."""
    pair_window = Window.partitionBy(KEY_HASH, *keys, "_rank").orderBy("_is_left")
    partner_values = F.coalesce(
        F.lag("_own").over(pair_window), F.lead("_own").over(pair_window)
    )
    own_values = F.when(all_not_null(keys), F.struct(*take))
    rank_aggs = _running_side_counts(is_left)

    def add_partner_columns(ranked: DataFrame) -> DataFrame:
        return (
            ranked.withColumns(
                {"_rank": _rank(is_left), "_is_left": is_left, "_own": own_values}
            )
            .withColumn("_other", partner_values)
            .select(
                *df.columns,
                *(F.col("_other")[name].alias(f"partner_{name}") for name in take),
            )
        )

    if hot_groups is None:
        return add_partner_columns(window_over_groups(df, keys, order, rank_aggs))
    ranked_ordinary = window_over_groups(
        hot_groups.ordinary_rows(df), keys, order, rank_aggs
    )
    hot_rows = materialize(hot_groups.hot_rows(df))
    ranked_hot = window_over_buckets(
        hot_rows, hot_rows, keys, order, rank_aggs
    ).withColumn(KEY_HASH, F.xxhash64(key_hash(keys), _rank(is_left)))
    return add_partner_columns(ranked_ordinary).unionByName(
        add_partner_columns(ranked_hot)
    )


def _running_side_counts(is_left: Column) -> dict[str, WindowAggregate]:
    left = is_left.cast("int")
    right = (~is_left).cast("int")
    return {"_left": running(F.sum, left), "_right": running(F.sum, right)}


def _rank(is_left: Column) -> Column:
    return F.when(is_left, F.col("_left")).otherwise(F.col("_right"))
