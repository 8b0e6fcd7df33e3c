"""One-dimensional nearest-neighbour join using window aggregates instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.pairing import all_not_null
from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, preceding, remaining


def nearest_join(
    df: DataFrame, keys: Sequence[str], *, is_seeker: Column, value: str, tiebreak: str
) -> DataFrame:
    """Match each query row (`is_seeker`) to the nearest candidate row with the same `keys`.

    `nearest` holds the candidate's `value` and `tiebreak`. Ties go to the lower value, then the
    lowest `tiebreak`. A candidate can match any number of query rows. `nearest` is null if there is
    no candidate or the query row has a null key or value.
    """
    point_cols = [*keys, value]
    queries = df.filter(is_seeker).select(*point_cols, tiebreak)
    candidates = (
        df.filter(~is_seeker & all_not_null(point_cols))
        .groupBy(*point_cols)
        .agg(F.min(tiebreak).alias(tiebreak))
        .withColumn("_offer", F.struct(value, tiebreak))
    )
    with_neighbours = with_window_aggregates(
        materialize_if_needed(
            queries.unionByName(candidates, allowMissingColumns=True)
        ),
        keys,
        [value, tiebreak],
        _below=preceding(F.max, F.col("_offer")),
        _above=remaining(F.min, F.col("_offer")),
    )
    below = F.col("_below")
    above = F.col("_above")
    query_value = F.col(value)
    nearest = F.when(
        query_value - below[value] <= above[value] - query_value, below
    ).otherwise(F.coalesce(above, below))
    return with_neighbours.filter(F.col("_offer").isNull()).select(
        *point_cols, tiebreak, F.when(query_value.isNotNull(), nearest).alias("nearest")
    )
