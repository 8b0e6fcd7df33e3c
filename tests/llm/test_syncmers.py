import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tieout.llm.syncmers import (
    POSITIONS_PER_STEP,
    Anchors,
    Syncmers,
    compare_fingerprints,
    fingerprint_texts,
)

SHORT_SYNCMERS = Syncmers(k=7, s=3)


def kmer_hash(kmer: str) -> int:
    """Return a k-mer's hash, using the fact that a text shorter than k is its own anchor."""
    return int(Syncmers(k=255).anchors([kmer]).hash[0])


def brute_force_syncmers(text: str, k: int, s: int) -> list[tuple[int, int]]:
    smer_hashes = [kmer_hash(text[pos : pos + s]) for pos in range(len(text) - s + 1)]
    windows = (
        (pos, smer_hashes[pos : pos + k - s + 1]) for pos in range(len(text) - k + 1)
    )
    syncmer_starts = [
        pos for pos, hashes in windows if min(hashes) in (hashes[0], hashes[-1])
    ]
    return [(pos, kmer_hash(text[pos : pos + k])) for pos in syncmer_starts] or [
        (0, kmer_hash(text))
    ]


@given(st.lists(st.text("ab é\0\U0001f600", max_size=40), min_size=1, max_size=4))
@settings(deadline=None, database=None, derandomize=True)
def test_anchors_match_brute_force_after_fingerprint_round_trip(texts):
    anchors = Anchors.parse(SHORT_SYNCMERS.anchors(texts).fingerprints())
    for row, text in enumerate(texts):
        row_mask = anchors.row == row
        assert list(
            zip(anchors.position[row_mask], anchors.hash[row_mask])
        ) == brute_force_syncmers(text, 7, 3)


def test_anchors_are_context_independent_with_bounded_gaps():
    syncmers = Syncmers()
    text = generate_text(1, 30_000)
    assert len(text) > 3 * POSITIONS_PER_STEP
    original = syncmers.anchors([text])
    shifted = syncmers.anchors(["x" * 1001 + text])
    after_prefix = shifted.position >= 1001
    assert np.array_equal(shifted.position[after_prefix] - 1001, original.position)
    assert np.array_equal(shifted.hash[after_prefix], original.hash)
    assert np.diff(original.position).max() <= syncmers.k - syncmers.s


def test_moved_passages_are_located_from_stored_fingerprints(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 90)
    text = f"{first} {generate_text(3, 50)} {second}"
    other = f"{generate_text(4, 7)} {second} {first}"
    pair_df = table(spark, "doc_id long, text string, other string", [(1, text, other)])
    fingerprints_df = fingerprint_texts(pair_df, ["other"]).withColumn(
        "second", F.col("other.fingerprint")
    )
    result = compare_fingerprints(
        fingerprints_df, "fingerprint", "second", keep=["other"]
    ).first()
    assert (result.likeness, result.spans) == (
        result.other.likeness,
        result.other.spans,
    )
    for passage, (start, other_start, length) in zip(
        [first, second], result.spans, strict=True
    ):
        assert text[start : start + length] == other[other_start : other_start + length]
        assert length >= len(passage) - 2 * 24


def test_similarity_tracks_text_overlap():
    syncmers = Syncmers()
    text = generate_text(1, 2000)[:8000]
    other = generate_text(2, 2000)[:8000]
    edits = [
        text[:prefix_len] + other[prefix_len:] for prefix_len in (8000, 6000, 4000, 0)
    ]
    similarity, _ = syncmers.compare(
        syncmers.anchors([text] * 4), syncmers.anchors(edits)
    )
    assert similarity == pytest.approx([1, 3 / 5, 1 / 3, 0], abs=0.04)


def test_half_overlap_has_positive_similarity_at_any_length(spark):
    texts = [generate_text(length, 60)[:length] for length in range(2, 130)]
    edits = [text[: (len(text) + 1) // 2].ljust(len(text), "#") for text in texts]
    rows = [(text, edit, "#" * len(text)) for text, edit in zip(texts, edits)]
    input_df = table(spark, "text string, edit string, other string", rows)
    fingerprints_df = fingerprint_texts(input_df, ["edit", "other"], keep=["text"])
    stored_df = fingerprints_df.withColumn("second", F.col("edit.fingerprint"))
    results = compare_fingerprints(
        stored_df, "fingerprint", "second", fingerprints_df.columns
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        assert 0 == row.other.likeness < row.edit.likeness == row.likeness
        edit = edits[texts.index(row.text)]
        for start, other_start, length in row.spans:
            assert (
                row.text[start : start + length]
                == edit[other_start : other_start + length]
            )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark).withColumn(
        "copy", F.coalesce("text", F.lit(""))
    )
    fingerprints_df = fingerprint_texts(docs_df, against=["copy"])
    rows = fingerprints_df.collect()
    assert len(rows) == len(
        EDGE_CASE_DOCUMENTS
    ) and "Exchange" not in get_executed_plan(fingerprints_df)
    assert all(row.copy[:2] == (row.fingerprint, 1.0) for row in rows)
    assert len({row.fingerprint for row in rows}) == len(
        {row[1] or "" for row in EDGE_CASE_DOCUMENTS}
    )
    assert fingerprint_texts(make_documents(spark, [])).isEmpty()
