"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a binary vector of length radius + 1. Every non-zero vector of that
length defines a mask of the positions that are not orthogonal to it. Any `radius` positions are all
orthogonal to some vector, so two fingerprints that differ only there collide under its mask. There
are no false negatives, and every candidate pair is verified by its exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tieout.llm.batches import Columns, map_partitions, map_slices, find_run_starts
from tieout.llm.components import EDGES_SCHEMA, find_component_roots, build_star_edges
from tieout.llm.documents import (
    ROW_KEY,
    doc_id,
    filter_kept_documents,
    text_hash,
    sanitize_text,
)
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import materialize_if_needed
from tieout.sources.scratch import materialize, stores_only_result

HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15
ALL_BITS = -1
MAX_RADIUS = 8
MAX_BUCKET_SIZE = 16_384
# Sample count above which a bucket is considered oversized. This only affects load balancing.
SAMPLES_PER_BUCKET = 32
# Buckets up to this size are searched together; larger buckets are searched individually.
SMALL_BUCKET_SIZE = 16
COMPARISONS_PER_STEP = 1 << 20


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group `docs` into connected components, linking fingerprints at most `radius` bits apart.

    Returns `doc_id`, the hexadecimal `fingerprint`, `component_id` (the group's smallest id),
    `kept` (true for the group's representative) and `text_hash`. Buckets with more than roughly
    `max_bucket` fingerprints are split using additional masks, which does not affect the result.

    Null, empty and blank texts have a zero fingerprint and are linked like any other text.
    Duplicate rows produce identical output rows. Null ids sort last, and ties on id are broken by
    text hash. Long texts are not truncated. Empty input returns an empty DataFrame.
    """
    if not 0 <= radius <= MAX_RADIUS or shingle_words < 1:
        raise ValueError(
            f"the radius must be 0 to {MAX_RADIUS}, and a shingle needs a word"
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return (
            batch["doc_id"],
            batch["text_hash"],
            [simhash(text, shingle_words) for text in texts],
        )

    texts_df = docs.select(doc_id(), text_hash(), sanitize_text())
    fingerprints_df = map_slices(
        texts_df, fingerprint_batch, "doc_id long, text_hash long, node long"
    )
    fingerprints_df = materialize(fingerprints_df)
    return lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, radius, max_bucket),
        ["node"],
        "inner",
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        _rank_key().eqNullSafe(F.col("first")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row per `near_duplicates` group, preserving all columns."""
    return filter_kept_documents(docs, near_duplicates(docs, shingle_words, radius))


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the text's shingle hashes as a signed integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for chunk in batched(hashes, SHINGLES_PER_STEP):
        bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(0, dtype=np.uint16)
        shingle_count += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build submasks of `free_bits` such that any `radius` bits lie outside at least one mask."""
    positions = [position for position in range(64) if free_bits >> position & 1]
    # Sort by hash: in numeric order, the few vectors assigned to bits would leave some masks empty.
    vectors = sorted(
        range(1, 2 << radius), key=lambda vector: xxh64_digest(bytes(vector))
    )
    masks = {
        sum(
            1 << position
            for idx, position in enumerate(positions)
            if (vectors[idx % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def hamming_links(
    nodes: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges (EDGES_SCHEMA) between the distinct fingerprints in `node`.

    The edges yield the same connected components as linking every pair within `radius` bits.
    """
    masks = covering_masks(ALL_BITS, radius)
    bucketed_df = _assign_buckets(nodes, _long_array_literal(masks))
    sample_interval = max(max_bucket // SAMPLES_PER_BUCKET, 1)
    sample_counts_df = (
        bucketed_df.filter(F.xxhash64("node") % sample_interval == 0)
        .groupBy("mask", "bucket")
        .count()
    )
    oversized_df = materialize(
        sample_counts_df.filter(F.col("count") * sample_interval > max_bucket).drop(
            "count"
        )
    )
    if not oversized_df.isEmpty():
        # Members of a bucket differ only outside its mask, so covering those bits loses no edges.
        # About a quarter of the bits remain unmasked, which bounds the size of the sub-buckets.
        refined_masks = F.array(
            *(
                _long_array_literal(
                    [mask | submask for submask in covering_masks(~mask, radius)]
                )
                for mask in masks
            )
        )
        members_df = lookup_join(
            bucketed_df, oversized_df, ["mask", "bucket"], "left_semi"
        )
        bucketed_df = lookup_join(
            bucketed_df, oversized_df, ["mask", "bucket"], "left_anti"
        ).union(
            _assign_buckets(
                members_df,
                F.map_from_arrays(_long_array_literal(masks), refined_masks)[
                    F.col("mask")
                ],
            )
        )
    # Hash collisions are harmless: colliding buckets are searched together with the same result.
    hashed_df = bucketed_df.select(F.xxhash64("mask", "bucket").alias("bucket"), "node")
    sorted_df = hashed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(
        sorted_df, lambda batches: _link_sorted_batches(batches, radius), EDGES_SCHEMA
    ).distinct()


def _rank_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("nameless"), *ROW_KEY)


@stores_only_result
def _find_group_representatives(
    prints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Map each distinct fingerprint (`node`) to the smallest `_rank_key` in its group (`first`)."""
    nodes_df = materialize(
        prints.groupBy("node").agg(F.min(_rank_key()).alias("first"))
    )
    roots_df = find_component_roots(
        hamming_links(nodes_df.select("node"), radius, max_bucket)
    )
    labeled_df = nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labeled_df = materialize_if_needed(labeled_df)
    representatives_df = labeled_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        labeled_df.drop("first"), representatives_df, ["root"], "inner"
    ).drop("root")


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    exploded_df = nodes.select("node", F.explode(masks).alias("mask"))
    return exploded_df.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))


def _link_sorted_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    """Yield edges from a stream of batches sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buckets = nodes = np.zeros(0, np.int64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        nodes = np.append(nodes, batch["node"].to_numpy())
        split_idx = np.searchsorted(buckets, buckets[-1])
        yield _link_buckets(buckets[:split_idx], nodes[:split_idx], radius)
        buckets = buckets[split_idx:]
        nodes = nodes[split_idx:]
    yield _link_buckets(buckets, nodes, radius)


def _link_buckets(buckets: np.ndarray, nodes: np.ndarray, radius: int) -> Columns:
    fingerprints = nodes.view(np.uint64)
    starts = find_run_starts(buckets)
    sizes = np.diff(starts, append=len(buckets))
    ends = np.repeat(starts + sizes, sizes)
    pairs = []
    idx = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET_SIZE, sizes))
    for offset in range(1, SMALL_BUCKET_SIZE):
        idx = idx[idx + offset < ends[idx]]
        matched_idx = idx[
            np.bitwise_count(fingerprints[idx] ^ fingerprints[idx + offset]) <= radius
        ]
        pairs.append((matched_idx, matched_idx + offset))
    for start, size in zip(
        starts[sizes > SMALL_BUCKET_SIZE], sizes[sizes > SMALL_BUCKET_SIZE]
    ):
        labels = _label_components(fingerprints[start : start + size], radius)
        pairs.append((start + np.arange(size), start + labels))
    src_idx, dst_idx = map(np.concatenate, zip(*pairs))
    return build_star_edges(nodes[src_idx], nodes[dst_idx])


def _label_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component.

    Uses breadth-first search, comparing the frontier only against unvisited fingerprints.
    """
    labels = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            chunk_size = COMPARISONS_PER_STEP // len(unvisited) + 1
            distances = np.bitwise_count(
                fingerprints[frontier[:chunk_size], None] ^ fingerprints[unvisited]
            )
            is_neighbor = distances.min(0) <= radius
            labels[unvisited[is_neighbor]] = root
            frontier = np.append(frontier[chunk_size:], unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
    return labels
