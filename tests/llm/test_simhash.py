import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tieout.llm.components import EDGES_SCHEMA, find_component_roots
from tieout.llm.simhash import (
    ALL_BITS,
    MAX_RADIUS,
    covering_masks,
    drop_near_duplicates,
    hamming_links,
    near_duplicates,
)


def fingerprint_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_component_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_every_bit_difference_is_disjoint_from_some_mask(radius):
    masks = np.array(covering_masks(ALL_BITS, radius)).view(np.uint64)
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("radius", range(4, MAX_RADIUS + 1))
def test_masks_and_refinements_have_enough_bits_to_split_buckets(radius):
    masks = covering_masks(ALL_BITS, radius)
    assert min(hamming_distance(mask, 0) for mask in masks) >= 16
    assert (
        min(
            hamming_distance(refinement, 0)
            for refinement in covering_masks(~masks[0], radius)
        )
        >= 4
    )


@pytest.mark.parametrize("max_bucket", [20, 10_000])
def test_hamming_links_match_all_pairs_components(spark, max_bucket):
    rng = random.Random(0)
    nodes = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(900):
        source = nodes[0] if rng.random() < 0.5 else rng.choice(nodes)
        nodes.append(
            source ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    nodes = sorted({node - 2**63 for node in nodes})
    edges_df = hamming_links(table(spark, "node long", zip(nodes)), 4, max_bucket)
    near_pairs = [
        pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 4
    ]
    assert brute_force_component_roots(
        edges_df.collect()
    ) == brute_force_component_roots(near_pairs)


def test_finds_path_and_star_components_spanning_partitions(splitting):
    session = splitting.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.tieout.rowsPerTask", 32)
    path = random.Random(0).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    edges += [sorted((1200, leaf), reverse=True) for leaf in range(1001, 1400, 2)]
    assert dict(
        find_component_roots(table(session, EDGES_SCHEMA, edges)).collect()
    ) == brute_force_component_roots(edges)


def test_duplicate_groups_match_all_pairs_comparison(any_spark):
    texts = [generate_text(seed, 300) for seed in range(20)]
    for i in range(100):
        texts.append(f"{texts[-20]} {generate_text(('more', i), 3).upper()}")
    fingerprints = list(map(fingerprint_of, texts))
    pairs = combinations(range(len(texts)), 2)
    roots = brute_force_component_roots(
        [
            (a, b)
            for a, b in pairs
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ]
    )
    assert any(
        hamming_distance(fingerprints[node], fingerprints[root]) > 4
        for node, root in roots.items()
    )

    rows_by_id = collect_by_id(near_duplicates(make_documents(any_spark, texts)))
    for i, fingerprint in enumerate(fingerprints):
        expected = f"{fingerprint:016x}", roots.get(i, i), i not in roots
        assert rows_by_id[i][1:4] == expected


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    fingerprints = [
        (doc_id, fingerprint_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    expected = Counter(
        (doc_id, f"{bits:016x}", doc_id if bits else 1) for doc_id, bits in fingerprints
    )
    assert Counter(row[:3] for row in near_duplicates(docs_df).collect()) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 4, 5, 6, 6, None, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
