"""Tests for persistent tables and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SIMULATED_FAILURE_MESSAGE,
    FailingCommitBooks,
    to_multiset,
    frame,
)
from tieout.schemas import COUNT, TEXT, schema
from tieout.sources.books import Books, ConcurrentCommitError, Step
from tieout.sources.scratch import (
    materialize,
    scratch_scope,
    shared_folder,
    stores_only_result,
)
from tieout.sources.table import TableSpec

# Partitioned by the first letter of the key.
SPEC = TableSpec(
    "numbers", schema(key=TEXT, value=COUNT), ["key"], "left(key, 1)", ["value"]
)
OTHER_SPEC = replace(SPEC, name="others")


@pytest.fixture
def books(spark, tmp_path):
    return Books(spark, tmp_path / "[a] b")


@pytest.fixture
def rows(spark):
    return lambda **values: frame(spark, values.items(), SPEC.schema).coalesce(1)


@pytest.fixture
def based(books, rows, tmp_path):
    """Return a table backed by an external base dataset."""
    rows(a0=1, b0=2).write.parquet(str(tmp_path / "base"))
    return replace(books.table(SPEC), base=str(tmp_path / "base"))


def read_sorted_rows(books, spec=SPEC):
    return sorted(map(tuple, books.table(spec).read().collect()))


def test_commits_accumulate_and_survive_compaction(books, rows):
    books.commit(books.table(SPEC).appended(rows(a=1, b=2, c=3)))
    first_snapshot = books.table(SPEC).read()
    books.commit(books.table(SPEC).upserted(rows(a=1, b=None, d=4)))
    books.commit(
        books.table(SPEC).restated(before=rows(c=3, d=4), after=rows(d=4, dd=5))
    )
    books.commit(books.table(SPEC).upserted(rows(b=2, c=3)))
    expected = [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("dd", 5)]
    assert read_sorted_rows(books) == expected and len(books.table(SPEC).parts) == 5
    books.commit(books.tables()[SPEC.name].compacted(at_least=2))
    assert read_sorted_rows(books) == expected and len(books.table(SPEC).parts) == 4
    assert sorted(first_snapshot.collect()) == expected[:3]


def test_upsert_rewrites_only_affected_partition_and_read_has_no_join(based, rows):
    before = based.appended(rows(a1=1, a2=2, b1=3))
    after = before.upserted(rows(a1=9))
    assert before.apart_from(after).partitions == {"a"} and after.base
    assert dict(after.read().collect()) == {"a0": 1, "b0": 2, "a1": 9, "a2": 2, "b1": 3}
    assert "Join" not in after.read()._jdf.queryExecution().toString()


def test_compaction_skips_base_data_and_other_partitions_and_writers(based, rows):
    initial = table = (
        based.appended(rows(a1=1)).appended(rows(a2=2)).appended(rows(b1=3), "stream")
    )
    merge_counts = []
    for number in range(4):
        table = table.appended(rows(**{f"a{number}s": number}), "stream").compacted(
            2, "stream"
        )
        merge_counts.append(
            sorted(part.merges for part in table.apart_from(initial).parts)
        )
    assert merge_counts == [[0], [1], [0, 1], [1, 1]]
    assert (
        table.base
        and set(initial.parts) < set(table.parts)
        and table.read().count() == 9
    )


def test_upsert_does_not_modify_base_files(books, based, rows):
    files = {path: path.read_bytes() for path in Path(based.base).iterdir()}
    books.commit(based.upserted(rows(a0=9)))
    assert read_sorted_rows(books) == [("a0", 9), ("b0", 2)]
    assert {path: path.read_bytes() for path in Path(based.base).iterdir()} == files


def test_partition_value_can_be_any_string_or_null(spark, books):
    values = [None, "", "007", "7", "a", "A", " a/b:%20é", "x" * 400]
    data = [(value, number) for number, value in enumerate(values)]
    spec = replace(SPEC, partition_by="key")
    table = books.table(spec).appended(frame(spark, data, SPEC.schema))
    assert [table.holding([value]).read().collect() for value in values] == [
        [row] for row in data
    ]


def test_files_are_sorted_by_clustering_columns(books, rows):
    books.table(SPEC).appended(rows(**{f"k{n}": n * 37 % 100 for n in range(100)}))
    [file] = Path(str(books.folder)).glob("numbers/data-*/*/*.parquet")
    assert pq.read_table(file)["value"].to_pylist() == list(range(100))


def test_failed_commit_leaves_all_tables_unchanged(books, rows):
    books.commit(books.table(SPEC).appended(rows(a=1)))
    staged = books.table(OTHER_SPEC).appended(rows(z=1)), books.table(SPEC).appended(
        rows(b=2)
    )
    with pytest.raises(RuntimeError, match=SIMULATED_FAILURE_MESSAGE):
        FailingCommitBooks(books, SPEC.name).commit(*staged)
    assert (read_sorted_rows(books), read_sorted_rows(books, OTHER_SPEC)) == (
        [("a", 1)],
        [],
    )
    [orphan_dir] = books.unused_folders()
    assert not any(
        orphan_dir.name in file for file in books.table(SPEC).read().inputFiles()
    )


def test_tracks_committed_idempotency_keys(books, rows):
    books.commit(books.table(SPEC).appended(rows(a=1)), step=Step("job", 1))
    keys = [Step("job", 0), Step("job", 1), Step("job", 2), Step("other job", 0)]
    assert list(map(books.has_committed, keys)) == [True, True, False, False]


def test_rejects_commit_from_stale_snapshot(books, rows):
    snapshot = books.table(SPEC)
    stale_snapshot = books.table(SPEC)
    books.commit(snapshot.appended(rows(a=1)))
    with pytest.raises(ConcurrentCommitError):
        books.commit(
            books.table(OTHER_SPEC).appended(rows(z=1)),
            stale_snapshot.appended(rows(a=2)),
        )
    assert (read_sorted_rows(books), read_sorted_rows(books, OTHER_SPEC)) == (
        [("a", 1)],
        [],
    )


def test_concurrent_commits_to_different_tables_are_not_lost(books):
    def commit_versions(name):
        for number in range(1, 27):
            books.commit(
                replace(books.table(replace(SPEC, name=name)), note=str(number))
            )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(commit_versions, "abcd"))
    (Path(str(books.folder)) / "_versions" / "000002").mkdir()
    assert to_multiset((t.version, t.note) for t in books.tables().values()) == {
        (26, "26"): 4
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster, conf={}))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        [uri] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        file = Path(uri.removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_job_keeps_result_and_deletes_intermediate_files(spark):
    intermediates = []

    @stores_only_result
    def double_ids(df):
        intermediates.append(materialize(df))
        return intermediates[0].selectExpr("2 * id")

    assert to_multiset(double_ids(spark.range(2))) == to_multiset([(0,), (2,)])
    assert not any(
        Path(uri.removeprefix("file:")).exists()
        for uri in intermediates[0].inputFiles()
    )
