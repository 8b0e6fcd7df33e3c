"""Exact deduplication using a cuckoo filter index of text digests.

Texts are duplicates if their content (the text with ASCII whitespace removed) is identical. Digests
are partitioned into buckets, each with its own filter. A text that misses the filter is guaranteed to
be new and is not shuffled. Only hits are shuffled, to be verified against their bucket's content.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.llm.batches import Columns, map_slices
from tieout.llm.cuckoo import CuckooFilter, FilterFullError
from tieout.llm.documents import (
    WHITE_SPACE,
    doc_id,
    filter_kept_documents,
    text_hash,
    sanitize_text,
)
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import rows_per_task
from tieout.schemas import empty_dataframe
from tieout.shipping import ship_library
from tieout.sources.paths import Location, SharedPath
from tieout.sources.scratch import materialize

MIN_BUCKETS = 256

_FILTERS_SCHEMA = "bucket int, slots binary"
_ENTRIES_SCHEMA = "bucket int, key long, digest binary, doc_id long, content string"


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the texts in a corpus. `insert` and `delete` return a new index.

    `entries` has the `digest`, `content` and `doc_id` of each indexed text. `filters` has at most one
    row per bucket. Choose `buckets` so that each will hold about a million texts or fewer.
    """

    buckets: int
    filters: DataFrame
    entries: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int = MIN_BUCKETS) -> "DigestIndex":
        schemas = map(StructType.fromDDL, (_FILTERS_SCHEMA, _ENTRIES_SCHEMA))
        return cls(buckets, *(empty_dataframe(spark, schema) for schema in schemas))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> "DigestIndex":
        index_path = SharedPath(spark, folder)
        return cls(
            int((index_path / "buckets").read_text()),
            spark.read.schema(_FILTERS_SCHEMA).parquet(index_path.glob("filters")),
            spark.read.schema(_ENTRIES_SCHEMA).parquet(index_path.glob("entries")),
        )

    def save(self, folder: Location) -> None:
        """Write the index to a new folder. A partially written index cannot be loaded."""
        index_path = SharedPath(self.filters.sparkSession, folder)
        self.filters.write.parquet(str(index_path / "filters"))
        _partition_by_bucket(self.entries).write.parquet(str(index_path / "entries"))
        (index_path / "buckets").write_text(str(self.buckets))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return decisions as in `exact_duplicates`; indexed texts take precedence over `docs`."""
        # Once materialized, these IDs distinguish even rows that are identical in every column.
        with_ids = self._located(docs).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        incoming = _with_rank(materialize(with_ids.drop("content")), is_new=True)
        hits = materialize(self._probe(incoming))
        candidates = lookup_join(incoming, hits, ["key"], "left_semi")
        candidate_hashes = materialize(candidates.select("text_hash").distinct())
        texts = docs.select(doc_id(), sanitize_text(), text_hash())
        candidate_texts = self._located(
            lookup_join(texts, candidate_hashes, ["text_hash"], "left_semi")
        )
        existing = _with_rank(
            lookup_join(self.entries, hits, ["key"], "left_semi"), is_new=False
        )
        groups = materialize(
            _verify_candidate_groups(candidates, candidate_texts, existing)
        )
        return _build_dedup_decisions(lookup_join(incoming, groups, ["digest"]))

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index with the texts of `docs` added, skipping those already indexed."""
        inserts = self._located(filter_kept_documents(docs, self.judge(docs))).select(
            self.entries.columns
        )
        inserts = materialize(_partition_by_bucket(inserts))
        return self._changed(inserts, added=True, entries=self.entries.union(inserts))

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index with the texts of `docs` removed, ignoring those not indexed."""
        digests = materialize(self._located(docs).select("digest").distinct())
        deletes = lookup_join(self.entries, digests, ["digest"], "left_semi")
        remaining = lookup_join(self.entries, digests, ["digest"], "left_anti")
        return self._changed(deletes, added=False, entries=remaining)

    def _located(self, docs: DataFrame) -> DataFrame:
        content = reduce(F.replace, map(F.lit, WHITE_SPACE), sanitize_text())

        def parse_digest_slice(start: int, num_digits: int) -> Column:
            return F.conv(F.substring("digest", start, num_digits), 16, -10).cast(
                "long"
            )

        length = F.length(sanitize_text()).alias("n_chars")
        return (
            docs.select(doc_id(), text_hash(), length, content.alias("content"))
            .withColumn("digest", F.sha2("content", 256))
            .withColumn("bucket", (parse_digest_slice(1, 8) % self.buckets).cast("int"))
            .withColumns(
                {"key": parse_digest_slice(9, 16), "digest": F.unhex("digest")}
            )
        )

    def _probe(self, incoming: DataFrame) -> DataFrame:
        """Return keys that hit a filter, deduplicating before the shuffle to avoid bucket skew."""
        keys = incoming.select("bucket", "key").sortWithinPartitions("key")
        probe_keys = map_slices(
            keys, _deduplicate_keys, "bucket int, key long, repeated boolean"
        )
        return self._with_filters(probe_keys).applyInArrow(_probe_bucket, "key long")

    def _changed(
        self, keys: DataFrame, added: bool, entries: DataFrame
    ) -> "DigestIndex":
        """Update the filters incrementally, rebuilding from stored keys only those that overflow."""

        def update_filter(
            bucket: tuple[pa.Scalar], updates: pa.Table, stored: pa.Table
        ) -> pa.Table:
            index_filter = _deserialize_filter(stored)
            try:
                for key in sorted(updates["key"].to_pylist()):
                    (index_filter.add if added else index_filter.remove)(key)
            except FilterFullError:
                return _make_filter_row(bucket, None)
            return _make_filter_row(bucket, bytes(index_filter))

        def rebuild_filter(bucket: tuple[pa.Scalar, ...], stored: pa.Table) -> pa.Table:
            return _make_filter_row(
                bucket, bytes(CuckooFilter.of(sorted(stored["key"].to_pylist())))
            )

        cogrouped = self._with_filters(keys.select("bucket", "key"))
        updated = materialize(cogrouped.applyInArrow(update_filter, _FILTERS_SCHEMA))
        overflowed = materialize(updated.filter("slots is null").select("bucket"))
        filters = updated.filter("slots is not null")
        if not overflowed.isEmpty():
            stored = lookup_join(
                entries.select("bucket", "key"), overflowed, ["bucket"], "left_semi"
            )
            rebuilt = stored.groupBy("bucket").applyInArrow(
                rebuild_filter, _FILTERS_SCHEMA
            )
            filters = filters.union(materialize(rebuilt))
        return replace(self, filters=filters, entries=entries)

    def _with_filters(self, keys: DataFrame):
        ship_library(keys.sparkSession)
        return keys.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each row of `docs` to the canonical row of its duplicate group.

    The text with the most code points is kept, with ties broken by smallest `doc_id`, nulls last.
    Returns `doc_id`, `keep_id`, `group_size`, `kept`, the content's `text_sha256` and `text_hash`.

    Null, empty and blank texts form one group. Identical rows are each counted and returned, but at
    most one is kept. Long texts are compared in full. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    buckets = max(MIN_BUCKETS, docs.count() // rows_per_task(spark) + 1)
    return DigestIndex.empty(spark, buckets).judge(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def _deduplicate_keys(batch: pa.RecordBatch) -> Columns:
    grouped = pa.table(batch).group_by(["bucket", "key"], use_threads=False)
    bucket, key, counts = grouped.aggregate([([], "count_all")]).columns
    return bucket.to_numpy(), key.to_numpy(), counts.to_numpy() > 1


def _probe_bucket(offered: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the keys that may already be indexed or may be duplicated within the input."""
    index_filter = _deserialize_filter(stored)
    seen_filter = CuckooFilter()
    new_keys, hits = [], set()
    for key, is_duplicate in zip(
        offered["key"].to_pylist(), offered["repeated"].to_pylist()
    ):
        if is_duplicate or key in seen_filter or key in index_filter:
            hits.add(key)
            continue
        new_keys.append(key)
        try:
            seen_filter.add(key)
        except FilterFullError:
            seen_filter = CuckooFilter.of(new_keys)
    return pa.table({"key": np.fromiter(hits, np.int64)})


def _deserialize_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(*stored["slots"].to_pylist())


def _make_filter_row(bucket: tuple[pa.Scalar], slots: bytes | None) -> pa.Table:
    return pa.table(
        {"bucket": pa.array(bucket), "slots": pa.array([slots], pa.binary())}
    )


def _partition_by_bucket(entries: DataFrame) -> DataFrame:
    return entries.repartition("bucket").sortWithinPartitions("bucket", "key")


def _with_rank(df: DataFrame, is_new: bool) -> DataFrame:
    """Add a `rank` sort key, unique among incoming rows. The minimum in each group is kept."""
    length, hash_col, row_id = (
        F.col(name) if is_new else F.lit(0)
        for name in ("n_chars", "text_hash", "serial")
    )
    rank = F.struct(
        F.lit(is_new).alias("is_new"),
        (-length).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        hash_col.alias("text_hash"),
        row_id.alias("serial"),
    )
    return df.withColumn("rank", rank)


def _verify_candidate_groups(
    candidates: DataFrame, texts: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return one row per candidate digest, comparing full content and failing on a hash collision."""
    content_cols = ["digest", "bucket", "content"]
    contents = (
        texts.select(content_cols)
        .union(existing.select(content_cols))
        .distinct()
        .select("digest")
    )
    members = candidates.select("digest", "rank").union(
        existing.select("digest", "rank")
    )
    is_collision_free = F.count_if(F.isnull("rank")) == 1
    collision = F.raise_error(
        F.concat(F.lit("different texts share the digest "), F.hex("digest"))
    )
    group_size = F.when(is_collision_free, F.count("rank")).otherwise(collision)
    return (
        members.unionByName(contents, allowMissingColumns=True)
        .groupBy("digest")
        .agg(group_size.alias("group_size"), F.min("rank").alias("winner"))
        .filter(F.isnotnull("winner"))
    )


def _build_dedup_decisions(df: DataFrame) -> DataFrame:
    """Build per-row decisions. A row that missed the filter has no `winner` and forms its own group."""
    canonical = F.coalesce("winner", "rank")
    return df.select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("rank") == canonical).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )
