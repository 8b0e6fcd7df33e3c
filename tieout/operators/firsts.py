"""Select the first row or the top N rows of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, position

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate on `key`, keeping the entire first row by `order`, including its nulls.

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    """
    value_cols = [column for column in df.columns if column != key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order))
    return (
        df.groupBy(key)
        .agg(first_row.alias("_first"))
        .select(key, "_first.*")
        .select(df.columns)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `position`.

    For small `n`, Spark's window group limit keeps only `n` rows per group and task before the
    shuffle.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = df.withColumn("position", row_number)
    else:
        ranked = with_window_aggregates(
            materialize_if_needed(df), keys, order, position=position()
        )
    return ranked.filter(F.col("position") <= n)
