"""A copy-on-write Parquet table made of parts: directories that each hold rows of one partition.

Parts are immutable. Appends write new parts, and deletes rewrite only the affected partitions.
Both return a new `Table` snapshot, which becomes visible once committed through `Books`.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout import schemas
from tieout.operators.joins import join_null_safe, lookup_join, prefilter_by_keys
from tieout.operators.sizes import source_bytes
from tieout.sources.paths import SharedPath
from tieout.sources.scratch import materialize_with_metrics

WEIGHT = "weight"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and physical layout.

    `partition_by` is an SQL expression with one value per run, day or month. Files are sorted by
    `cluster_by` to enable data skipping on those columns.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    partition_by: str = "null"
    cluster_by: Sequence[str] = ()


class Part(NamedTuple):
    """A data directory, with its partition value, writer and compaction count."""

    path: str
    partition: str | None
    writer: str
    merges: int


@dataclass(frozen=True)
class Table:
    """A table snapshot. `base` is the path of its initial external Parquet data, read in place."""

    folder: SharedPath
    spec: TableSpec
    base: str | None = None
    parts: tuple[Part, ...] = ()
    note: str | None = None
    version: int = 0

    @property
    def partitions(self) -> set[str | None]:
        """The values of the non-empty partitions, as strings, ignoring the base data."""
        return {part.partition for part in self.parts}

    @property
    def partition(self) -> Column:
        return F.expr(self.spec.partition_by).cast("string")

    def read(self) -> DataFrame:
        paths = [
            *filter(None, [self.base]),
            *self.folder.exactly(part.path for part in self.parts),
        ]
        if not paths:
            return schemas.empty_dataframe(self.folder.spark, self.spec.schema)
        return self.folder.spark.read.schema(self.spec.schema).parquet(*paths)

    def holding(self, partitions: Collection[str | None]) -> "Table":
        """Prune to `partitions`. The base data is retained, as it may contain any partition."""
        return replace(
            self, parts=tuple(p for p in self.parts if p.partition in partitions)
        )

    def written_by(self, writer: str) -> "Table":
        return replace(
            self, base=None, parts=tuple(p for p in self.parts if p.writer == writer)
        )

    def apart_from(self, other: "Table") -> "Table":
        """Exclude the parts and base data of `other`, a subset or other snapshot of this table."""
        excluded = set(other.parts)
        base = None if other.base else self.base
        return replace(
            self, base=base, parts=tuple(p for p in self.parts if p not in excluded)
        )

    def rows_like(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`. The keys in `df` must be unique."""
        key = self.spec.key
        return join_null_safe(
            prefilter_by_keys(self.read(), df, key), df.select(key), key, "left_semi"
        )

    def appended(self, df: DataFrame, writer: str = "", merges: int = 0) -> "Table":
        """Return a snapshot with `df` appended. Its keys must not already exist in the table."""
        target = self.folder.unique_child("data")
        metrics = Observation()
        # Hash the partition value so that it is always a valid directory name.
        partition_hash = F.concat_ws("", F.md5(self.partition)).alias("part")
        (
            self._typed(df)
            .withColumn("part", partition_hash)
            .observe(
                metrics, F.collect_set(F.struct("part", self.partition)).alias("labels")
            )
            .sortWithinPartitions("part", *self.spec.cluster_by)
            .write.partitionBy("part")
            .parquet(str(target))
        )
        dirs = target.folder_names()
        values = (
            {f"part={digest}": value for digest, value in metrics.get["labels"]}
            if dirs
            else {}
        )
        added = (
            Part(f"{target.name}/{name}", values.get(name), writer, merges)
            for name in dirs
        )
        return replace(self, parts=(*self.parts, *added))

    def swapped(
        self, subset: "Table", transform: Callable[[DataFrame], DataFrame]
    ) -> "Table":
        """Return a snapshot with `subset` of this table rewritten by `transform`."""
        table = self.apart_from(subset)
        for writer in sorted({part.writer for part in subset.parts}):
            table = table.appended(transform(subset.written_by(writer).read()), writer)
        return (
            table.appended(transform(replace(subset, parts=()).read()))
            if subset.base
            else table
        )

    def without(
        self,
        deletes_df: DataFrame,
        partitions: Collection[str | None],
        writer: str | None = None,
    ) -> "Table":
        """Return a snapshot with the rows of `deletes_df` deleted by key.

        The rows must be in `partitions` and, if `writer` is given, must have been written by it.
        """
        if not partitions:
            return self
        key = self.spec.key
        affected = (self.written_by(writer) if writer else self).holding(partitions)
        if (
            affected.base
            and affected.parts
            and self.holding([]).rows_like(deletes_df).isEmpty()
        ):
            affected = replace(affected, base=None)
        return self.swapped(
            affected,
            lambda df: lookup_join(df, deletes_df.select(key), key, "left_anti"),
        )

    def located(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, set]:
        """Materialize `df` and collect partition values from all rows or those matching `where`."""
        value = F.struct(self.partition)
        partitions = F.collect_set(
            value if where is None else F.when(where, value)
        ).alias("found")
        materialized_df, metrics = materialize_with_metrics(df, partitions)
        return materialized_df, {partition for (partition,) in metrics["found"]}

    def restated(
        self, before: DataFrame, after: DataFrame, writer: str = ""
    ) -> "Table":
        """Return a snapshot with the `before` rows replaced by `after`, applying only the diff."""
        if not source_bytes(before):
            return self.appended(after, writer)
        after_df = self._typed(after).withColumn(WEIGHT, F.lit(1))
        combined_df = after_df.union(self._typed(before).withColumn(WEIGHT, F.lit(-1)))
        net_df = combined_df.groupBy(self.spec.schema.names).agg(
            F.sum(WEIGHT).alias(WEIGHT)
        )
        is_delete = F.col(WEIGHT) < 0
        diff_df, partitions = self.located(
            net_df.filter(F.col(WEIGHT) != 0), where=is_delete
        )
        return self.without(diff_df.filter(is_delete), partitions).appended(
            diff_df.filter(~is_delete), writer
        )

    def upserted(self, df: DataFrame) -> "Table":
        """Return a snapshot with `df` upserted by key."""
        return self.restated(self.rows_like(df), df)

    def compacted(self, at_least: int, writer: str | None = None) -> "Table":
        """Compact groups of `at_least` or more parts sharing a partition, writer and merge count.

        A row is thus rewritten once each time its partition grows by that factor. The base data
        is never compacted.
        """
        parts_by_tier, table = defaultdict(list), self
        for part in self.parts if writer is None else self.written_by(writer).parts:
            parts_by_tier[part._replace(path="")].append(part)
        for tier, parts in parts_by_tier.items():
            if len(parts) >= at_least:
                subset = replace(self, base=None, parts=tuple(parts))
                df = subset.read().hint("rebalance")
                table = table.apart_from(subset).appended(
                    df, tier.writer, tier.merges + 1
                )
        return table

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.spec.schema)
        )
