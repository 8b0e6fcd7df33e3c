"""Tests for storing, correcting and withdrawing runs, and for per-run cost on a large history."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    SIMULATED_FAILURE_MESSAGE,
    FailingCommitBooks,
    to_multiset,
    counting_work,
    frame,
    versions,
    write_files,
)
from tieout import schemas
from tieout.plans import corrections, pair_map
from tieout.plans.backfill import backfill
from tieout.plans.history import ControlTotalsMismatchError, store_runs
from tieout.plans.importing import merge_system_feed
from tieout.plans.items import all_items
from tieout.plans.run import reconcile
from tieout.plans.withdrawal import row_statuses, withdraw_run
from tieout.scope import Period, Scope
from tieout.sources.books import LEDGER, PAIR_MAP, STATEMENTS, Books
from tieout.sources.paths import SharedPath
from tieout.sources.scratch import materialize
from tieout.streaming.imports import SystemFileImport

DAY = date(2025, 3, 4)
NOON = datetime(2025, 3, 4, 12)
ONE, TWO, THREE = map(Decimal, (1, 2, 3))
SYSTEM_ROWS = [
    ("t1", ONE, "CREDIT", NOON, "1.csv"),
    ("t2", TWO, "CREDIT", NOON, "2.csv"),
]
BANK_ROWS = [
    ("b1", THREE, "CREDIT", "A", DAY, "1.csv"),
    ("b2", TWO, "CREDIT", "A", DAY, "2.csv"),
]
RUNS, ROWS_PER_RUN = 10, 20_000


def store(books, system=SYSTEM_ROWS, bank=BANK_ROWS):
    input_dfs = frame(books.spark, system, LEDGER.schema), frame(
        books.spark, bank, STATEMENTS.schema
    )
    return store_runs(books, *input_dfs)


@pytest.fixture
def books(spark, tmp_path):
    books = Books(spark, tmp_path / "books")
    store(books)
    return books


def test_store_runs_is_idempotent_and_preserves_existing_runs(books):
    versions_before = versions(books)
    parts_before = set(books.table(LEDGER).parts)
    assert store(books).count() == 4 and versions(books) == versions_before
    totals_df = store(books, [("t3", None, None, None, "a/b: %é")], [])
    assert totals_df.collect() == [("system", "a/b: %é", None, 1, None, "t3", "t3")]
    assert (
        parts_before < set(books.table(LEDGER).parts)
        and books.latest_file() == "a/b: %é"
    )


def test_store_runs_rejects_control_totals_mismatch(books):
    versions_before = versions(books)
    with pytest.raises(ControlTotalsMismatchError, match="1.csv"):
        store(
            books,
            [("t1", ONE, "DEBIT", NOON, "1.csv"), ("t9", ONE, "DEBIT", NOON, "9.csv")],
            [],
        )
    assert versions(books) == versions_before


def test_corrections_upsert_rows_and_archive_replaced_versions(spark, books):
    system_feed = [
        ("t1", TWO, "CREDIT", NOON, "3.csv", 2),
        ("t1", THREE, "CREDIT", NOON, "3.csv", 7),
        ("t3", ONE, "DEBIT", NOON, "3.csv", 8),
        ("t3", ONE, "DEBIT", None, "4.csv", 2),
    ]
    bank_feed = [
        ("b2", -TWO, DAY, "a_3.csv", "3.csv", 5),
        ("b1", ONE, DAY, "z_3.csv", "3.csv", 2),
    ]
    feed_dfs = (
        frame(spark, system_feed, schemas.SYSTEM_FEED),
        frame(spark, bank_feed, schemas.BANK_FEED),
    )
    assert to_multiset(corrections.restate(books, *feed_dfs)) == to_multiset(
        [
            ("1.csv", 1, 0, 0, 1, 1, 0),
            ("2.csv", 0, 1, 1, 0, 0, 2),
            ("3.csv", 1, 0, 0, 0, 1, 1),
        ]
    )
    rows_by_table = {
        name: to_multiset(table.read()) for name, table in books.tables().items()
    }
    assert rows_by_table["system_trx"] == to_multiset(
        [
            ("t1", 3, "CREDIT", NOON, "1.csv"),
            SYSTEM_ROWS[1],
            ("t3", 1, "DEBIT", None, "3.csv"),
        ]
    )
    assert rows_by_table["bank_trx"] == to_multiset(
        [BANK_ROWS[0], ("b2", 2, "DEBIT", "A", DAY, "2.csv")]
    )
    assert rows_by_table["replaced_system_trx"] == to_multiset(
        [(*SYSTEM_ROWS[0], "3.csv", 7), (*system_feed[2][:5], "4.csv", 2)]
    )
    assert rows_by_table["replaced_bank_trx"] == to_multiset(
        [(*BANK_ROWS[1], "a_3.csv", 5)]
    )
    assert rows_by_table["restated_pairs"] == to_multiset([("t1", "b1", "1.csv")])
    versions_before = versions(books)
    corrections.restate(books, *feed_dfs)
    assert versions(books) == versions_before


def test_withdrawal_is_atomic_idempotent_and_allows_reimport(spark, books):
    map_entries = [("t1", "b2", None), ("t2", None, None), ("nobody", "b1", None)]
    books.commit(
        books.table(PAIR_MAP).appended(frame(spark, map_entries, PAIR_MAP.schema))
    )
    unaffected_parts = books.table(LEDGER).holding(["1.csv"]).parts

    def collect_withdrawn_ids():
        return to_multiset(
            row_statuses(books).filter("status = 'withdrawn'").select("source", "id")
        )

    with pytest.raises(RuntimeError, match=SIMULATED_FAILURE_MESSAGE):
        withdraw_run(FailingCommitBooks(books, PAIR_MAP.name), "2.csv")
    assert not collect_withdrawn_ids() and to_multiset(books.system) == to_multiset(
        SYSTEM_ROWS
    )

    withdraw_run(books, "2.csv")
    assert collect_withdrawn_ids() == to_multiset(
        [("system", "t2"), ("bank", "b2"), ("map", "t1"), ("map", "t2")]
    )
    assert books.table(
        LEDGER
    ).parts == unaffected_parts and books.pair_map.collect() == [("nobody", "b1")]
    versions_before = versions(books)
    withdraw_run(books, "2.csv")
    assert versions(books) == versions_before
    reimported_df = merge_system_feed(
        books, frame(spark, [(*SYSTEM_ROWS[1], 2)], schemas.SYSTEM_FEED)
    )
    assert reimported_df.collect() == [SYSTEM_ROWS[1]]


@pytest.fixture
def long_history(spark, tmp_path):
    """Create books with ten reconciled runs and a small new one, in a session tuned to treat them as large."""
    session = spark.newSession()
    session.conf.set("spark.tieout.rowsPerTask", 2000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    history_df = session.range(RUNS * ROWS_PER_RUN, numPartitions=2).selectExpr(
        "md5(string(id)) as trxid",
        "md5(string(-id - 1)) as uniqueidentifier",
        "id as amount",
        "'CREDIT' as type",
        "'A' as bank",
        f"timestamp_ntz '{NOON}' as transactiontime",
        f"date '{DAY}' as date",
        *(
            f"'0' || id % {RUNS} as {name}"
            for name in ("file", "filename", "reconcilefile")
        ),
    )
    books = Books(session, tmp_path / "books")
    books.commit(
        *(
            books.table(spec).appended(history_df)
            for spec in (LEDGER, STATEMENTS, PAIR_MAP)
        )
    )
    store(books)
    stale_pair_df = frame(session, [("t2", "b1", "2.csv")], PAIR_MAP.schema)
    books.commit(books.table(PAIR_MAP).appended(stale_pair_df))
    return books


def test_reconcile_prunes_files_from_other_runs(long_history):
    with counting_work(long_history.spark) as metrics:
        assert long_history.latest_file() == "2.csv"
    assert metrics.jobs == 0
    scope = Scope("03", Period(DAY, DAY))
    for df in long_history.rows_in(scope):
        assert long_history.spark.read.parquet(*df.inputFiles()).count() == ROWS_PER_RUN
    assert reconcile(long_history, scope).summary.first().matched == ROWS_PER_RUN


def by_backfill(books, items):
    feed_df = materialize(
        frame(books.spark, [(*SYSTEM_ROWS[1], 2)], schemas.SYSTEM_FEED)
    )
    backfill(
        books,
        feed_df,
        schemas.empty_dataframe(books.spark, schemas.BANK_FEED),
        Period(DAY, DAY),
    )


@pytest.mark.parametrize(
    "update", [pair_map.upsert_pairs, pair_map.rebuild, by_backfill]
)
def test_small_run_does_not_shuffle_or_rewrite_large_pair_map(long_history, update):
    items = all_items(*long_history.rows_in(Scope("2.csv", Period(DAY, DAY))))
    with counting_work(long_history.spark) as metrics:
        if result_df := update(long_history, items):
            result_df.write.format("noop").mode("overwrite").save()
    assert metrics.rows_shuffled + metrics.rows_written < 500
    assert long_history.pair_map.filter("trxid = 't2'").collect() == [("t2", "b2")]


def test_file_stream_micro_batch_scans_ledger_once(long_history, tmp_path):
    folder = SharedPath(
        long_history.spark, write_files(tmp_path / "in", {"3.csv": ["new,1,,"]})
    )
    with counting_work(long_history.spark) as metrics:
        SystemFileImport(long_history, folder).catch_up()
    assert metrics.rows_scanned < RUNS * ROWS_PER_RUN + 500
    assert metrics.rows_shuffled + metrics.rows_written < 500
    assert long_history.latest_file() == "3.csv"
