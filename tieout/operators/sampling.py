"""Exact-size uniform sampling that is deterministic given the seed and the keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.firsts import top_n_per_group
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import materialize_if_needed

_HASH_RANGE = 2.0**64


def exact_sample(df: DataFrame, size: int, row_hash: Column) -> DataFrame:
    """Return the `size` rows (all, if fewer) with the lowest `row_hash`, a uniform 64-bit value."""
    return (
        df.filter(_is_sample_candidate(row_hash, size, F.lit(df.count())))
        .orderBy(row_hash)
        .limit(size)
    )


def exact_sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, row_hash: Column
) -> DataFrame:
    """Sample each group as `exact_sample` does, adding the group's row count as `population`."""
    group_counts = materialize_if_needed(
        df.groupBy(*keys).agg(F.count("*").alias("population"))
    )
    candidates = lookup_join(df, group_counts, keys).filter(
        _is_sample_candidate(row_hash, size, F.col("population"))
    )
    sampled = top_n_per_group(
        candidates.withColumn("_lot", row_hash), keys, ["_lot"], size
    )
    return sampled.select(*df.columns, "population")


def _is_sample_candidate(row_hash: Column, size: int, population: Column) -> Column:
    """Build a filter that keeps about the 2 * size + 200 lowest hashes, for any population size.

    Only these candidates are sorted. The probability of getting fewer than `size` is below 1e-60.
    """
    return (row_hash / _HASH_RANGE + 0.5) * population <= 2 * size + 200
