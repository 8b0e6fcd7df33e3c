"""Detect skewed (hot) groups that are too large for one task and split them into range buckets.

A fixed price on a busy day can put a third of all rows into one group. A bounded sample identifies
such groups and their bucket boundaries. Sampling only affects partitioning: every row is processed,
and results do not depend on the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.sizes import is_small, rows_per_task, source_bytes

# Buckets are much smaller than a task's capacity so that hash partitioning distributes them evenly.
BUCKETS_PER_TASK = 16
SAMPLES_PER_BUCKET = 16
# Bucket size grows to stay within this count, which bounds the sample and everything derived from it.
MAX_BUCKETS = 100_000

# Hash of a row's keys, used to look up hot groups. It is also the leading sort column, since Spark
# sorts fastest when the first column has high cardinality. Groups whose hashes collide stay separate.
KEY_HASH = "_key_hash"
BUCKET_ID = "_piece"


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class HotGroups:
    """Hot groups for `keys`, stored as sorted bucket boundaries (`_cuts`) per KEY_HASH.

    There are at most about MAX_BUCKETS boundaries. They are embedded in the query plan, so a task
    retried after executor loss assigns every row to the same bucket.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "HotGroups | None":
        """Find groups with at least half a task's row limit. Return None if there are none."""
        if is_small(df):
            return None
        task_row_limit = rows_per_task(df.sparkSession)
        rows_per_bucket = max(task_row_limit // BUCKETS_PER_TASK, 1)
        # Rows with distinct ids take more than a byte each, so smaller inputs can skip the count.
        if source_bytes(df) > rows_per_bucket * MAX_BUCKETS:
            rows_per_bucket = max(rows_per_bucket, df.count() // MAX_BUCKETS)
        samples_per_bucket = min(SAMPLES_PER_BUCKET, rows_per_bucket)
        row_number = F.row_number().over(Window.partitionBy(KEY_HASH).orderBy("_cut"))
        boundaries = (
            df.select(*dict.fromkeys([*keys, *order]))
            .sample(fraction=samples_per_bucket / rows_per_bucket, seed=0)
            .select(
                _group_hash(keys, order).alias(KEY_HASH), F.struct(*order).alias("_cut")
            )
            .withColumn("_place", row_number)
            .filter(F.col("_place") % samples_per_bucket == 0)
            .groupBy(KEY_HASH)
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
            .filter(F.size("_cuts") >= task_row_limit // 2 // rows_per_bucket)
        )
        collected = boundaries.toArrow()
        if not collected.num_rows:
            return None
        max_boundaries = pc.max(pc.list_value_length(collected["_cuts"])).as_py()
        return cls(
            keys,
            order,
            df.sparkSession.createDataFrame(collected, boundaries.schema),
            max_boundaries,
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return self._with_cuts(df, "left_anti").select(df.columns)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of hot groups with a 0-based BUCKET_ID that follows the sort order."""
        return self._with_piece(self._with_cuts(df, "inner")).select(
            *df.columns, BUCKET_ID
        )

    def all_rows(self, df: DataFrame) -> DataFrame:
        """Return all rows with their BUCKET_ID. A non-skewed group is a single bucket."""
        return self._with_piece(self._with_cuts(df, "left")).select(
            *df.columns, BUCKET_ID
        )

    def scattered(self, df: DataFrame) -> DataFrame:
        """Salt each row with one of its group's BUCKET_IDs, by row hash rather than sort order."""
        salt = F.pmod(F.hash(*df.columns), _last_bucket_id() + 1)
        return self._with_cuts(df, "left").select(*df.columns, salt.alias(BUCKET_ID))

    def repeated(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every BUCKET_ID of its group."""
        bucket_ids = F.explode(F.sequence(F.lit(0), _last_bucket_id()))
        return self._with_cuts(df, "left").select(
            *df.columns, bucket_ids.alias(BUCKET_ID)
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn(KEY_HASH, _group_hash(self.keys, self.order))
        return hashed.join(F.broadcast(self.cuts), KEY_HASH, how)

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Assign BUCKET_ID by binary search over the group's boundaries, one projection per bit."""
        # Compare a single sort column directly to avoid building a struct for every row.
        single_col = self.order[0] if len(self.order) == 1 else None
        sort_key = F.col(single_col) if single_col else F.struct(*self.order)
        df = df.withColumns({BUCKET_ID: F.lit(0), "_sought": sort_key})
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            boundary = F.get("_cuts", F.col(BUCKET_ID) + (step - 1))
            is_above = (boundary[single_col] if single_col else boundary) < F.col(
                "_sought"
            )
            df = df.withColumn(
                BUCKET_ID, F.col(BUCKET_ID) + F.when(is_above, step).otherwise(0)
            )
        return df


def _group_hash(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Hash `keys`. If empty, return a computed 0, as a literal would cause a nested loop join."""
    return key_hash(keys) if keys else key_hash(order) % 1


def _last_bucket_id() -> Column:
    return F.coalesce(F.array_size("_cuts"), F.lit(0))
