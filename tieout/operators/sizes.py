"""DataFrame size estimates, used to skip overhead that only large inputs need.

Estimates only choose between equivalent plans. Computing them does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.tieout.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 8_000_000

# Approximate size of a row in Parquet, including its identifier.
STORED_BYTES_PER_ROW = 32


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of `df` before filtering; very large if unknown.

    Uses Spark's own file listing, as `inputFiles` would fetch every file name into Python.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def estimated_rows(df: DataFrame) -> int:
    return source_bytes(df) // STORED_BYTES_PER_ROW


def is_small(df: DataFrame) -> bool:
    """Return whether the source files of `df` fit in a single task (32 MB by default)."""
    return estimated_rows(df) <= rows_per_task(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the source files of `df` are small enough to broadcast."""
    return source_bytes(df) <= MAX_BROADCAST_BYTES and is_small(df)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small `df` to one partition so that grouped aggregations avoid a shuffle."""
    return df.coalesce(1) if is_small(df) else df
