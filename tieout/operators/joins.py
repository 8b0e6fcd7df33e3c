"""Lookup joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.hot_groups import BUCKET_ID, HotGroups, key_hash
from tieout.operators.sizes import (
    can_broadcast,
    estimated_rows,
    is_small,
    rows_per_task,
)
from tieout.sources.scratch import materialize

# Bloom filter size in 64-bit words. The false positive rate is about 20% at capacity.
FILTER_WORDS = 1 << 20
MAX_FILTERED_KEYS = 20 * FILTER_WORDS
# The filter is only worth building if the table is this many times larger than the other side.
MIN_SIZE_RATIO = 8


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` with at most one row per key, handling key skew in `df`.

    `how` is left, inner, left_semi or left_anti. The join is null-safe. A table known to be small
    is broadcast. Otherwise the rows of each hot key are salted by their other columns, which should
    distinguish them, and the matching table row is replicated for every salt. The join keys must
    have the same types on both sides.
    """
    if not is_small(df) and can_broadcast(table):
        return join_null_safe(df, F.broadcast(table), keys, how)
    table = prefilter_by_keys(table, df, keys)
    hot_groups = HotGroups.find(df, keys, order=keys)
    if hot_groups is None:
        return join_null_safe(df, table, keys, how)
    return join_null_safe(
        hot_groups.scattered(df), hot_groups.repeated(table), [*keys, BUCKET_ID], how
    ).drop(BUCKET_ID)


def join_null_safe(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `df.join(table, keys, how)`, but with null-safe key equality."""
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `table`, keeping at least every row whose `keys` occur in `keys_df`.

    Spark can't broadcast the preserved side of an outer or anti join, so joining a daily batch
    would shuffle the full history. Instead, a Bloom filter of the batch's keys (at most
    FILTER_WORDS rows) is broadcast, so most of the table is scanned but not shuffled.
    """
    n_table_rows = estimated_rows(table)
    if n_table_rows <= rows_per_task(table.sparkSession):
        return table
    if estimated_rows(keys_df) > min(MAX_FILTERED_KEYS, n_table_rows // MIN_SIZE_RATIO):
        return table
    digest = key_hash(keys)
    word_idx = digest.bitwiseAND(FILTER_WORDS - 1)
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, F.shiftright(digest, shift))
        for shift in (32, 40, 48)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_idx) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


class AffectedKeys:
    """The distinct combinations of `keys` in a DataFrame. The first key must not be null.

    The `finer` keys are included only if the DataFrame is small enough to broadcast. Otherwise the
    shuffle needed to filter on them would cost more than processing all of their groups.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], finer: Sequence[str] = ()):
        self.keys = [*keys, *finer] if finer and can_broadcast(df) else keys
        distinct_keys = df.select(*self.keys).distinct()
        # Materializing gives the distinct keys their own size estimate instead of the input's.
        self.combinations = (
            distinct_keys
            if can_broadcast(distinct_keys)
            else materialize(distinct_keys)
        )
        # Collect as strings: a round trip through Python would add a time zone to naive timestamps.
        min_max = df.agg(
            *(agg_fn(keys[0]).cast("string") for agg_fn in (F.min, F.max))
        ).first()
        self.bounds = [
            F.lit(bound).cast(df.schema[keys[0]].dataType) for bound in min_max
        ]

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Filter `table` to the affected keys. Clustering by the first key enables data skipping."""
        in_range = table.filter(F.col(self.keys[0]).between(*self.bounds))
        return lookup_join(in_range, self.combinations, self.keys, "left_semi")
