"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a substring of k code points) is an anchor if its first or last s-mer has the smallest hash
of all its s-mers. Selection depends only on the k-mer, so a passage has the same anchors wherever
it appears, and at least one anchor starts in every k - s positions. Texts with a common substring
of 2k - s - 1 code points are guaranteed to share an anchor.

A fingerprint is the base64-encoded sequence of a text's anchors, each stored as a 32-bit hash and
its distance from the previous anchor. Comparing fingerprints gives similarity and matching spans.

If half of a text is too short to guarantee an anchor, the text is also fingerprinted at finer
*scales*, halving k and s each time. These are appended to the fingerprint, separated by dots. Two
texts are compared at the finest scale they have in common.
"""

from base64 import b64decode, b64encode
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tieout.llm.batches import Columns, lists_by_row, map_slices, find_run_starts
from tieout.llm.documents import sanitize_text

POSITIONS_PER_STEP = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_PACKED_DTYPE = np.dtype([("hash", ">u4"), ("gap", "u1")])
_SPANS_TYPE = "array<struct<start: long, other_start: long, length: long>>"


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of `text_count` texts, sorted by `row` and `position`."""

    text_count: int
    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray

    @classmethod
    def parse(cls, fingerprints: Sequence[str]) -> "Anchors":
        parts = [b64decode(fingerprint) for fingerprint in fingerprints]
        packed = np.frombuffer(b"".join(parts), _PACKED_DTYPE)
        row = np.repeat(
            np.arange(len(parts)),
            [len(part) // _PACKED_DTYPE.itemsize for part in parts],
        )
        cumulative_gaps = np.append(0, np.cumsum(packed["gap"], dtype=np.int64))
        position = cumulative_gaps[1:] - cumulative_gaps[np.searchsorted(row, row)]
        return cls(len(parts), row, position, packed["hash"].astype(np.uint32))

    def fingerprints(self) -> list[bytes]:
        packed = np.empty(len(self.row), _PACKED_DTYPE)
        gaps = np.diff(self.position, prepend=0)
        row_starts = find_run_starts(self.row)
        gaps[row_starts] = self.position[row_starts]
        packed["hash"], packed["gap"] = self.hash, gaps
        buffer = packed.tobytes()
        offsets = (
            np.searchsorted(self.row, np.arange(self.text_count + 1))
            * _PACKED_DTYPE.itemsize
        )
        return [
            b64encode(buffer[start:end]) for start, end in pairwise(offsets.tolist())
        ]

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.text_count)

    def matched_with(self, other: "Anchors") -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching anchors per row, pairing repeated occurrences in order."""
        left_keys, right_keys = (side.row << 32 | side.hash for side in (self, other))
        left_order, right_order = (
            np.argsort(keys, kind="stable") for keys in (left_keys, right_keys)
        )
        left_keys, right_keys = left_keys[left_order], right_keys[right_order]
        run_starts = find_run_starts(left_keys)
        occurrence = np.arange(len(left_order)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(left_order))
        )
        candidate_idx = np.searchsorted(right_keys, left_keys) + occurrence
        is_match = (
            np.append(right_keys, -1)[np.minimum(candidate_idx, len(right_order))]
            == left_keys
        )
        left_to_right = np.full(len(left_order), -1)
        left_to_right[left_order[is_match]] = right_order[candidate_idx[is_match]]
        matched_idx = np.flatnonzero(left_to_right >= 0)
        return matched_idx, left_to_right[matched_idx]


@dataclass(frozen=True)
class Syncmers:
    """The k-mer and s-mer lengths that define anchors. Anchor density is about 2 / (k - s + 1)."""

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s <= self.k <= 255:
            raise ValueError("syncmers need 0 < s <= k <= 255")

    def scales(self) -> list["Syncmers"]:
        """Return this scale and all finer ones, halving k and s down to a single code point."""
        finer_scales = (
            Syncmers(self.k // 2, max(self.s // 2, 1)).scales() if self.k > 1 else []
        )
        return [self, *finer_scales]

    def anchors_by_scale(self, texts: Sequence[str]) -> list[Anchors]:
        """Compute each text's anchors down to the scale that guarantees one in each half."""
        half_lengths = np.array([(len(text) + 1) // 2 for text in texts])
        rows, by_scale = np.arange(len(texts)), []
        for scale in self.scales():
            anchors = scale.anchors([texts[row] for row in rows])
            by_scale.append(
                replace(anchors, text_count=len(texts), row=rows[anchors.row])
            )
            rows = rows[half_lengths[rows] < max(2 * scale.k - scale.s - 1, scale.k)]
        return by_scale

    def parse_by_scale(self, fingerprints: Sequence[str]) -> list[Anchors]:
        scale_count = len(self.scales())
        parts = [
            (fingerprint + "." * scale_count).split(".") for fingerprint in fingerprints
        ]
        return [
            Anchors.parse([part[scale] for part in parts])
            for scale in range(scale_count)
        ]

    def compare_by_scale(
        self, left_scales: Sequence[Anchors], right_scales: Sequence[Anchors]
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each row's `compare` result at the finest scale common to both texts."""
        similarity, spans = zip(
            *map(Syncmers.compare, self.scales(), left_scales, right_scales)
        )
        shared_scale_counts = sum(
            (left.counts() > 0) & (right.counts() > 0)
            for left, right in zip(left_scales, right_scales)
        )
        finest_idx = np.maximum(shared_scale_counts - 1, 0) * len(
            shared_scale_counts
        ) + np.arange(len(shared_scale_counts))
        return np.concatenate(similarity)[finest_idx], pa.concat_arrays(spans).take(
            finest_idx
        )

    def anchors(self, texts: Sequence[str]) -> Anchors:
        """Compute the anchors of each text.

        A text too short to contain a syncmer, including an empty one, is hashed as a single anchor.
        """
        offsets = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        chunks = [
            self._select(code_points, start)
            for start in range(0, offsets[-1] + 1, POSITIONS_PER_STEP)
        ]
        starts, hashes = map(np.concatenate, zip(*chunks))
        row = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self.k <= offsets[row + 1]
        row, position, hashes = (
            row[in_bounds],
            (starts - offsets[row])[in_bounds],
            hashes[in_bounds],
        )

        short_rows = np.flatnonzero(np.bincount(row, minlength=len(texts)) == 0)
        short_texts = (
            code_points[offsets[idx] : offsets[idx + 1]] for idx in short_rows
        )
        fallback_hashes = [
            _substring_hashes(_prefix_sums(text), len(text), np.zeros(1, int))[0]
            for text in short_texts
        ]
        insert_idx = np.searchsorted(row, short_rows)
        columns = (
            np.insert(row, insert_idx, short_rows),
            np.insert(position, insert_idx, 0),
            np.insert(hashes, insert_idx, fallback_hashes),
        )
        return Anchors(len(texts), *columns)

    def compare(self, left: Anchors, right: Anchors) -> tuple[np.ndarray, pa.ListArray]:
        """Return the multiset Jaccard similarity of each row's anchors, and the matching spans.

        A span consists of two or more overlapping matches with the same spacing in both texts.
        """
        left_idx, right_idx = left.matched_with(right)
        row = left.row[left_idx]
        start = left.position[left_idx]
        match_counts = np.bincount(row, minlength=left.text_count)
        similarity = match_counts / np.maximum(
            left.counts() + right.counts() - match_counts, 1
        )

        shift = right.position[right_idx] - start
        first_idx = find_run_starts(
            row, shift, np.cumsum(np.diff(start, prepend=0) > self.k)
        )
        last_idx = first_idx + np.diff(first_idx, append=len(row)) - 1
        first_idx, last_idx = (
            first_idx[last_idx > first_idx],
            last_idx[last_idx > first_idx],
        )
        fields = (
            start[first_idx],
            start[first_idx] + shift[first_idx],
            start[last_idx] - start[first_idx] + self.k,
        )
        spans = pa.StructArray.from_arrays(fields, ["start", "other_start", "length"])
        return similarity, lists_by_row(row[first_idx], spans, left.text_count)

    def _select(
        self, code_points: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the syncmers in the chunk beginning at `start`."""
        prefix_sums = _prefix_sums(
            code_points[start : start + POSITIONS_PER_STEP + self.k - 1]
        )
        kmer_count = len(prefix_sums) - self.k
        if kmer_count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        smer_hashes = window_min = _substring_hashes(
            prefix_sums, self.s, slice(len(prefix_sums) - self.s)
        )
        offset, last_offset = 0, self.k - self.s
        while offset < last_offset:
            stride = min(offset + 1, last_offset - offset)
            window_min = np.minimum(window_min[:-stride], window_min[stride:])
            offset = offset + stride
        syncmer_starts = np.flatnonzero(
            (window_min == smer_hashes[:kmer_count])
            | (window_min == smer_hashes[last_offset:])
        )
        return start + syncmer_starts, _substring_hashes(
            prefix_sums, self.k, syncmer_starts
        )


def fingerprint_texts(
    docs: DataFrame,
    against: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Fingerprint each row's `text` and compare it with the text columns named in `against`.

    Returns the `keep` columns, `fingerprint`, and a struct column for each name in `against`. Each
    struct holds that text's `fingerprint`, a similarity from 0 to 1 (`likeness`) and the matching
    `spans` (zero-based `start` in `text`, `other_start` and `length`, all in code points).

    Null is treated as an empty string, and identical texts have similarity 1 at any length. Long
    texts are not truncated. Rows are processed independently without a shuffle, so duplicates and
    null ids need no special handling. Repeated anchors are matched in order of occurrence. Empty
    input returns an empty DataFrame.
    """
    texts_df = docs.select(*keep, *_alias_text_columns("text", *against))
    comparison_schema = StructType.fromDDL(
        f"fingerprint string, likeness double, spans {_SPANS_TYPE}"
    )
    schema = texts_df.schema[: len(keep)].add("fingerprint", "string")
    for name in against:
        schema.add(name, comparison_schema)

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        text_columns = batch.columns[len(keep) :]
        text_anchors, *other_anchors = (
            syncmers.anchors_by_scale(column.to_pylist()) for column in text_columns
        )
        comparisons = [
            pa.StructArray.from_arrays(
                [
                    _concat_fingerprints(other),
                    *syncmers.compare_by_scale(text_anchors, other),
                ],
                comparison_schema.names,
            )
            for other in other_anchors
        ]
        return (
            *batch.columns[: len(keep)],
            _concat_fingerprints(text_anchors),
            *comparisons,
        )

    return map_slices(texts_df, fingerprint_batch, schema)


def compare_fingerprints(
    pairs: DataFrame,
    left_col: str,
    right_col: str,
    keep: Sequence[str],
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Compare two stored fingerprint columns, returning the `keep` columns, `likeness` and `spans`.

    A null fingerprint matches nothing.
    """
    fingerprints_df = pairs.select(*keep, *_alias_text_columns(left_col, right_col))
    comparison_schema = StructType.fromDDL(f"likeness double, spans {_SPANS_TYPE}")

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        sides = (
            syncmers.parse_by_scale(column.to_pylist()) for column in batch.columns[-2:]
        )
        return *batch.columns[:-2], *syncmers.compare_by_scale(*sides)

    return map_slices(
        fingerprints_df,
        compare_batch,
        StructType([*fingerprints_df.schema[:-2], *comparison_schema]),
    )


def _concat_fingerprints(by_scale: Sequence[Anchors]) -> pa.Array:
    parts = zip(*(anchors.fingerprints() for anchors in by_scale))
    return pa.array([b".".join(filter(None, part)) for part in parts], pa.string())


def _alias_text_columns(*names: str) -> list[Column]:
    """Sanitize and alias text columns to avoid name collisions with columns the caller keeps."""
    return [
        sanitize_text(name).alias(f"_input_{idx}") for idx, name in enumerate(names)
    ]


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(POSITIONS_PER_STEP + 256, base, np.uint64))


def _prefix_sums(code_points: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * _powers(_HASH_BASE)[: len(code_points)], out=sums[1:])
    return sums


def _substring_hashes(
    prefix_sums: np.ndarray, length: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Compute polynomial rolling hashes of substrings.

    Dividing by the base's power at each substring's start makes the hash position-independent.
    """
    hashes = (prefix_sums[length:][starts] - prefix_sums[starts]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64)
    )[starts]
    hashes ^= hashes >> 29
    return (hashes * np.uint64(_HASH_BASE) >> 32).astype(np.uint32)
