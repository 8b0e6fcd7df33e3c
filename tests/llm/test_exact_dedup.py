import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tieout.llm.cuckoo import CuckooFilter, FilterFullError
from tieout.llm.exact_dedup import DigestIndex, drop_exact_duplicates, exact_duplicates


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups, results = defaultdict(list), Counter()
    for id_, text, _ in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), id_ is None, id_)
        )
    for content, members in groups.items():
        ids = [id_ for *_, id_ in sorted(members)]
        digest = hashlib.sha256(content).hexdigest()
        results.update(
            (id_, ids[0], len(ids), rank == 0, digest) for rank, id_ in enumerate(ids)
        )
    return results


def random_keys(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives_after_deletes():
    keys = random_keys(1, 20_000)
    cuckoo_filter = CuckooFilter.of(keys)
    for key in keys[::2]:
        cuckoo_filter.remove(key)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(key in cuckoo_filter for key in keys[1::2])
    assert sum(key in cuckoo_filter for key in keys[::2] + random_keys(2, 40_000)) < 20


def test_cuckoo_filter_overflows_only_when_nearly_full():
    cuckoo_filter, num_added = CuckooFilter(), 0
    with pytest.raises(FilterFullError):
        for key in random_keys(3, 1000):
            cuckoo_filter.add(key)
            num_added += 1
    assert num_added > 0.9 * len(bytes(cuckoo_filter)) / 2


def test_exact_duplicates_match_brute_force(any_spark):
    rng = random.Random(0)
    base_texts = (
        generate_text(0 if n % 3 else rng.randrange(150), 12) for n in range(900)
    )
    texts = [
        text.replace(" ", rng.choice([" ", "", "\n\t", "\u00a0"]))
        for text in base_texts
    ]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    result_df = exact_duplicates(table(any_spark, DOCUMENTS_SCHEMA, rows))
    assert Counter(row[:5] for row in result_df.collect()) == brute_force_dedup(rows)


def test_deduplicates_skewed_input_without_window(any_spark):
    rows = [
        (n, generate_text(n, 12), "web") if n % 3 else (None, "the same", "web")
        for n in range(900)
    ]
    result_df = exact_duplicates(table(any_spark, DOCUMENTS_SCHEMA, rows))
    assert Counter(row[:5] for row in result_df.collect()) == brute_force_dedup(rows)
    assert "Window" not in get_executed_plan(result_df)


def test_filter_false_positives_are_not_marked_as_duplicates(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "string(id) as text")
    index = DigestIndex.empty(spark, buckets=1)
    assert not index._probe(index._located(docs)).isEmpty()
    assert index.judge(docs).filter("kept and group_size = 1").count() == 60_000


def test_index_supports_resize_delete_and_save_load(spark, tmp_path):
    def make_batch(start: int, end: int, id_offset: int = 0):
        return table(
            spark,
            DOCUMENTS_SCHEMA,
            [(n + id_offset, f"text {n}", "") for n in range(start, end)],
        )

    def count_filter_bytes(index: DigestIndex) -> int:
        return sum(len(row.slots) for row in index.filters.collect())

    initial_index = DigestIndex.empty(spark, buckets=2).insert(make_batch(0, 100))
    resized_index = initial_index.insert(make_batch(50, 1500, id_offset=10_000))
    assert count_filter_bytes(resized_index) > count_filter_bytes(initial_index)
    resized_index.delete(make_batch(0, 10)).delete(make_batch(1495, 1600)).save(
        tmp_path / "index"
    )

    index = DigestIndex.load(spark, tmp_path / "index")
    results = collect_by_id(index.judge(make_batch(0, 1510, id_offset=-5000)))
    expected_kept = [*range(10), *range(1495, 1510)]
    assert (
        sorted(id_ + 5000 for id_, row in results.items() if row.kept) == expected_kept
    )
    assert [results[n - 5000].keep_id for n in (10, 99, 100)] == [10, 99, 10_100]
    slot_bytes = b"".join(row.slots for row in index.filters.collect())
    assert (
        sum(map(bool, memoryview(slot_bytes).cast("H")))
        == index.entries.count()
        == 1485
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    expected = brute_force_dedup(EDGE_CASE_DOCUMENTS)
    assert Counter(row[:5] for row in exact_duplicates(docs).collect()) == expected
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        r[0] for r in expected if r[3]
    )
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
