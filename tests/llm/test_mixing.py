import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import counting_work
from tieout.llm.mixing import ROWS_PER_CHUNK, cyclic_weights, mix, plan_mix

# The small sources reach their cap, one of them only after the other's excess is redistributed.
DOCUMENT_COUNTS = {"Z": 600, "a": 4, "b": 95, "é": 300, None: 150}


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(DOCUMENT_COUNTS).elements()
    rows = [
        (n, generate_text(n, 1 + n * n % 97), source)
        for n, source in enumerate(sources)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cyclic_weights(docs, (1, 2, 3))).collect()


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def group_by_source(plan) -> dict:
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


def test_targets_match_iterative_redistribution(plan):
    sizes = {
        source: sum(row.size for row in rows)
        for source, rows in group_by_source(plan).items()
    }
    expected = compute_expected_targets(
        sizes, dict(zip(DOCUMENT_COUNTS, (1, 2, 3, 1, 2)))
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert [s for s in DOCUMENT_COUNTS if expected[s] == 3 * sizes[s]] == ["a", "b"]


def test_many_sources_are_ranked_and_capped_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*sorted(f"host{n}" for n in range(2000)), None]
    sizes = {name: 2000 // (1 + rank * 7 % 2001) for rank, name in enumerate(names)}
    docs = table(
        session,
        DOCUMENTS_SCHEMA,
        [(0, "w " * size, name) for name, size in sizes.items()],
    )
    weights = cyclic_weights(docs, (1, 2, 3))
    expected_weights = {name: 1 + rank % 3 for rank, name in enumerate(names)}
    assert dict(weights.collect()) == expected_weights
    assert "SinglePartition" not in get_executed_plan(weights)
    targets = {row.source: row.target for row in plan_mix(docs, weights).collect()}
    assert targets == pytest.approx(compute_expected_targets(sizes, expected_weights))


def test_oversized_mix_caps_every_source(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "a b c", "x"), (2, "d " * 7, "y")])
    plan_df = plan_mix(docs, cyclic_weights(docs, (0.3, 0.1)), share=5)
    assert {(row.target, row.copies) for row in plan_df.collect()} == {(9, 3), (21, 3)}


def test_copies_match_sampling_rate_across_document_sizes(plan):
    for rows in group_by_source(plan).values():
        rate, max_size = rows[0].target / rows[0].source_size, max(
            row.size for row in rows
        )
        assert all(abs(row.copies - rate) < 1 and row.copies <= 3 for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max_size
        for size in range(max_size + 1):
            copy_counts = [row.copies for row in rows if row.size <= size]
            assert abs(sum(copy_counts) - rate * len(copy_counts)) < 1


def test_mix_depends_on_seed_but_not_partitioning(docs, splitting, plan):
    repartitioned_df = table(splitting, DOCUMENTS_SCHEMA, docs.collect()[::-1], parts=7)
    weights = cyclic_weights(repartitioned_df, (1, 2, 3))
    assert set(plan_mix(repartitioned_df, weights).collect()) == set(plan)
    assert set(plan_mix(repartitioned_df, weights, seed=1).collect()) != set(plan)


def test_mix_emits_planned_copies_without_python_udfs(docs, plan):
    mixed_df = mix(docs, cyclic_weights(docs, (1, 2, 3)))
    expected = Counter({row.doc_id: row.copies for row in plan})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(mixed_df)
    )


def test_samples_each_duplicate_and_excludes_unweighted_sources(spark):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(1, "a b", "x")] * 10 + [(2, "c " * 20, "unweighted")]
    )
    weights = table(
        spark, "source string, weight double", [("x", 1.0), ("absent", 5.0)]
    )
    assert [row.doc_id for row in mix(docs, weights, share=0.75).collect()] == [1] * 15


def test_heavily_duplicated_row_is_aggregated_before_shuffle(spark):
    repeats = 2 * ROWS_PER_CHUNK + 500
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "failed", "a")] * repeats + [(1, "b " * repeats, "b")],
    )
    weights = cyclic_weights(docs, (3, 1))
    with counting_work(spark) as metrics:
        plan = plan_mix(docs, weights).where("source = 'a'").collect()
    assert Counter(row.copies for row in plan) == {1: repeats // 2, 2: repeats // 2}
    assert metrics.rows_shuffled < 100
    assert mix(docs, weights).where("source = 'a'").count() == 1.5 * repeats


def test_mix_is_partition_independent_when_rows_differ_only_in_extra_columns(
    spark, splitting
):
    rows = [(1, "a b", "x", n // 3) for n in range(90)]
    mixes = []
    for session, num_partitions in ((spark, 2), (splitting, 7)):
        docs = table(session, f"{DOCUMENTS_SCHEMA}, further int", rows, num_partitions)
        mixes.append(
            Counter(mix(docs, cyclic_weights(docs, (1,)), share=1.5).collect())
        )
    assert mixes[0] == mixes[1] and Counter(mixes[0].values()) == {3: 15, 6: 15}


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    weights = cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights).collect()
    sizes = Counter(
        (id_, len((text or "").encode().split()))
        for id_, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    mixed_df = mix(docs, weights)
    assert mixed_df.columns == docs.columns
    assert mixed_df.count() == sum(row.copies for row in plan)


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (2, None, "b")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    assert mix(docs, cyclic_weights(docs, (1, 2, 3))).isEmpty()
