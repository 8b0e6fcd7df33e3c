"""Test every job that has a SQL reference against hand-computed results on a small dataset."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import to_multiset, run_concurrently, write_tables
from tieout.plans.summary import LABELS
from tieout.queries import SQL_FOLDER, leftovers
from tieout.queries.catalog import discover_jobs

C = "CREDIT"
D = "DEBIT"
F1 = "1.csv"
F2 = "2.csv"
F3 = "3.csv"
MAR4, MAR5, MAR6, MAR9 = (date(2025, 3, day) for day in (4, 5, 6, 9))


def at(day: int, *time_parts: int) -> datetime:
    return datetime(2025, 3, day, *time_parts)


# The only exact matches are (t1, b1) and (t3, b2).
SYSTEM_ROWS = {
    "t0": (50, C, at(4, 8), F1),
    "t1": (10, C, at(4, 9), F2),
    "t2": (10, C, at(4, 9), F2),
    "t3": (20, D, at(5, 9), F2),
    "t4": (30, C, at(5, 10), F2),
    "t5": (40, D, at(6, 9), F2),
    "t6": (40, C, at(6, 10), F2),
    "t7": (None, "credit", None, F2),
}
BANK_ROWS = {
    "b1": (10, C, "A", MAR4, F2),
    "b2": (20, D, "A", MAR5, F2),
    "b3": (29, C, "B", MAR5, F2),
    "b4": (40, D, "B", MAR5, F2),
    "b5": (50, C, "A", MAR4, F2),
}
TABLES = {
    "system_trx": [(key, *row) for key, row in SYSTEM_ROWS.items()],
    "bank_trx": [(key, *row) for key, row in BANK_ROWS.items()],
    "reconciliation_map": [("t2", "b1"), ("t4", "b1"), ("tx", "b3")],
    "system_feed": [
        ("t1", 11, C, at(4, 9), F3, 2),
        ("s1", 20, D, at(5, 9, 30), F2, 9),
        ("s1", 20, D, at(5, 9, 30), F3, 3),
    ],
    "bank_feed": [
        ("a1", 10, MAR4, "a_2.csv", F2, 2),
        ("b2", -20, MAR5, "a_2.csv", F2, 3),
        ("b1", 10, MAR4, "b_3.csv", F3, 2),
        ("b3", 28, MAR9, "b_3.csv", F3, 3),
    ],
    "system_csv_lines": [
        (F3, 1, "h"),
        (F3, 2, "t1,1,,"),
        (F3, 4, "n,2,,"),
        ("4.csv", 2, "x,y,,"),
    ],
    "bank_csv_lines": [("a_3.csv", 2, "n,-2,2025/03/04"), ("a.tmp", 2, "?")],
    "run_requests": [
        (1, None, "2025/03/05", "2025-03-05"),
        (2, F1, "2025-02-30", "2025-03-05"),
    ],
}
PARAMETERS = {
    "activity_per_second": {"first": at(4, 9), "last": at(4, 9, 0, 1)},
    "reissue_bank_report": {"bank": "B"},
}
RUN_SUMMARY = (6, 2, 4, 150, 30, 120)


def all_unmatched_summary(row_count: int, amount: int | None) -> tuple:
    return row_count, 0, row_count, amount, None, None


def item_row(key: str) -> tuple:
    """Return (side, id, file, day, type, amount) for a system or bank transaction ID."""
    if key in BANK_ROWS:
        amount, trx_type, _, day, file = BANK_ROWS[key]
        return "bank", key, file, day, trx_type, amount
    amount, trx_type, timestamp, file = SYSTEM_ROWS[key]
    return "system", key, file, timestamp and timestamp.date(), trx_type, amount


EXPECTED = {
    "reconcile_summary": [RUN_SUMMARY],
    "summary_labelled": list(zip(range(1, 7), LABELS.values(), RUN_SUMMARY)),
    "summary_rollup": [
        ("type", F1, MAR4, C, *all_unmatched_summary(1, 50)),
        ("type", F2, MAR4, C, 2, 1, 1, 20, 10, 10),
        ("type", F2, MAR5, D, 1, 1, 0, 20, 20, 0),
        ("type", F2, MAR5, C, *all_unmatched_summary(1, 30)),
        ("type", F2, MAR6, D, *all_unmatched_summary(1, 40)),
        ("type", F2, MAR6, C, *all_unmatched_summary(1, 40)),
        ("type", F2, None, "credit", *all_unmatched_summary(1, None)),
        ("day", F1, MAR4, None, *all_unmatched_summary(1, 50)),
        ("day", F2, MAR4, None, 2, 1, 1, 20, 10, 10),
        ("day", F2, MAR5, None, 2, 1, 1, 50, 20, 30),
        ("day", F2, MAR6, None, *all_unmatched_summary(2, 80)),
        ("day", F2, None, None, *all_unmatched_summary(1, None)),
        ("file", F1, None, None, *all_unmatched_summary(1, 50)),
        ("file", F2, None, None, 7, 2, 5, 150, 30, 120),
        ("total", None, None, None, 8, 2, 6, 200, 30, 170),
    ],
    "reconcile_requests": [
        (1, True, F2, 2, 1, 1, 50, 20, 30),
        (2, False, F1, *[None] * 6),
    ],
    "reconcile_backfill": [
        (F2, 1, 1, 7, 3, 4, 170, 40, 130),
        (F3, 0, 0, *all_unmatched_summary(0, None)),
    ],
    "rematch_after_import": [
        ("t1", "b1", "a1", "moved"),
        ("t2", None, "b1", "gained"),
        ("s1", None, "b2", "gained"),
        ("t3", "b2", None, "lost"),
    ],
    "match_pairs": [
        ("t1", "b1", 10, C, "A", MAR4, at(4, 9)),
        ("t3", "b2", 20, D, "A", MAR5, at(5, 9)),
    ],
    "match_candidate_ranks": [
        *((*item_row(key), 1, 1, True) for key in ("t1", "t3", "b2")),
        (*item_row("t2"), 2, 1, False),
        (*item_row("b1"), 1, 2, True),
        *(
            (*item_row(key), 1, 0, False)
            for key in ("t4", "t5", "t6", "b3", "b4", "b5")
        ),
    ],
    "match_status_ledger": [
        *(
            (*item_row(key), "matched", matched_id, "A")
            for key, matched_id in [("t1", "b1"), ("t3", "b2")]
        ),
        *(
            (*item_row(key), "matched", matched_id, "A")
            for key, matched_id in [("b1", "t1"), ("b2", "t3")]
        ),
        *(
            (*item_row(key), "open", None, None)
            for key in ("t0", "t2", "t4", "t5", "t6", "t7")
        ),
        *(
            (*item_row(key), "open", None, BANK_ROWS[key][2])
            for key in ("b3", "b4", "b5")
        ),
    ],
    "match_ambiguous_cells": [(F2, MAR4, C, 10, 2, 1, 1, 2, 1, 1)],
    "missing_bank_totals": [("A", 3, 2, 1, 0, 50), ("B", 2, 0, 2, 40, 29)],
    "report_missing_system": [("t5", *SYSTEM_ROWS["t5"]), ("t6", *SYSTEM_ROWS["t6"])],
    "report_missing_bank": [("b4", *BANK_ROWS["b4"]), ("b5", *BANK_ROWS["b5"])],
    "reissue_bank_report": [("b4", *BANK_ROWS["b4"])],
    "parse_system_csv": [(F3, 2, "t1", 1, None, None), (F3, 4, "n", 2, None, None)],
    "parse_bank_csv": [("a_3.csv", 2, "n", -2, MAR4, "A")],
    "quarantine_bad_lines": [("system", "4.csv", 2, "x,y,,", "amount")],
    "import_rejected_files": [("system", "4.csv", 1, 2, "amount")],
    "import_file_log": [
        ("system", F3, "loaded", 2, 0, 1, 1),
        ("system", "4.csv", "rejected", 1, 1, 0, 0),
        ("bank", "a_3.csv", "loaded", 1, 0, 1, 0),
        ("bank", "a.tmp", "ignored", 1, 0, 0, 0),
    ],
    "merge_system_feed": [("s1", 20, D, at(5, 9, 30), F2)],
    "merge_bank_feed": [("a1", 10, C, "A", MAR4, F2)],
    "system_key_conflicts": [(F3, 2, "t1", 11, F2, 10, True, False, False)],
    "bank_key_conflicts": [
        (F3, "b_3.csv", 2, "b1", "B", "other_bank", "A", F2),
        (F3, "b_3.csv", 3, "b3", "B", "changed", "B", F2),
    ],
    "reconcile_map_upsert": [
        ("t1", "b1", "inserted"),
        ("t3", "b2", "inserted"),
        *((*entry, "kept") for entry in TABLES["reconciliation_map"]),
    ],
    "map_rebuild_scope": [("t1", "b1"), ("t3", "b2")],
    "match_keep_stored_pairs": [("t2", "b1", "stored"), ("t3", "b2", "new")],
    "map_stale_pairs": [("t2", 10, "b1", "t1"), ("t4", 30, "b1", "t1")],
    "map_duplicate_bank_ids": [("b1", 2, "t2", "t4", 40, "A", 10)],
    "map_integrity_audit": [("t4", "b1", "day"), ("tx", "b3", "no_system_row")],
    "store_tables_by_run": [
        ("system", F1, MAR4, 1, 50, "t0", "t0"),
        ("system", F2, MAR4, 2, 20, "t1", "t2"),
        ("system", F2, MAR5, 2, 50, "t3", "t4"),
        ("system", F2, MAR6, 2, 80, "t5", "t6"),
        ("system", F2, None, 1, None, "t7", "t7"),
        ("bank", F2, MAR4, 2, 60, "b1", "b5"),
        ("bank", F2, MAR5, 3, 89, "b2", "b4"),
    ],
    "restate_with_corrections": [(F1, 0, 0, 0, 0, 50, 50), (F2, 1, 1, 3, 2, 130, 141)],
    "withdraw_run": [
        ("system", "t0", "kept", F1, 50, None),
        *(
            ("system", key, "withdrawn", F2, SYSTEM_ROWS[key][0], None)
            for key in SYSTEM_ROWS
            if key != "t0"
        ),
        *(("bank", key, "withdrawn", F2, BANK_ROWS[key][0], None) for key in BANK_ROWS),
        *(
            ("map", key, "withdrawn", None, None, bank_id)
            for key, bank_id in TABLES["reconciliation_map"]
        ),
    ],
    "open_item_aging": [
        ("system", None, "8-30", 5, 170, MAR4),
        ("system", None, "undated", 1, None, None),
        ("bank", "A", "8-30", 1, 50, MAR4),
        ("bank", "B", "8-30", 2, 69, MAR5),
    ],
    "open_item_reasons": [
        ("system", "t0", "other_file"),
        ("system", "t2", "surplus"),
        ("system", "t4", "unexplained"),
        ("system", "t5", "other_day"),
        ("system", "t6", "unexplained"),
        ("system", "t7", "incomplete"),
        ("bank", "b3", "unexplained"),
        ("bank", "b4", "other_day"),
        ("bank", "b5", "other_file"),
    ],
    "reconciliation_statement": [
        (F1, "system", None, 1, 50),
        (F1, "system_only", "other_file", 1, -50),
        (F2, "system", None, 7, 30),
        (F2, "system_only", "surplus", 1, -10),
        (F2, "system_only", "unexplained", 2, -70),
        (F2, "system_only", "other_day", 1, 40),
        (F2, "system_only", "incomplete", 1, 0),
        (F2, "bank_only", "other_file", 1, 50),
        (F2, "bank_only", "unexplained", 1, 29),
        (F2, "bank_only", "other_day", 1, -40),
        (F2, "bank", None, 5, 29),
    ],
    "largest_open_items": [
        ("system", "t0", None, 1, 50, C, MAR4),
        ("system", "t5", None, 2, 40, D, MAR6),
        ("system", "t6", None, 3, 40, C, MAR6),
        ("system", "t4", None, 4, 30, C, MAR5),
        ("system", "t2", None, 5, 10, C, MAR4),
        ("bank", "b5", "A", 1, 50, C, MAR4),
        ("bank", "b4", "B", 1, 40, D, MAR5),
        ("bank", "b3", "B", 2, 29, C, MAR5),
    ],
    "reversal_pairs": [("t5", "t6", MAR6, 40, 3_600_000_000)],
    "discrepancy_pairs": [
        ("t2", "b5", "A", MAR4, C, 10, 50, 40),
        ("t4", "b3", "B", MAR5, C, 30, 29, 1),
    ],
    "discrepancy_totals": [(F2, "A", 2, 1, 40, -40, 40), (F2, "B", 0, 1, 1, 1, 1)],
    "discrepancy_nearest_amount": [
        ("t2", 10, "b5", 50, 40),
        ("t4", 30, "b3", 29, 1),
        *(
            (key, SYSTEM_ROWS[key][0], None, None, None)
            for key in ("t0", "t5", "t6", "t7")
        ),
    ],
    "match_across_files": [("t0", "b5", MAR4, C, 50, F1, F2)],
    "ledger_quality_checks": [
        ("system", F1, 1, 0, 0, 0, 0, 0),
        ("system", F2, 7, 1, 0, 1, 1, 1),
        ("bank", F2, 5, 0, 0, 0, 0, 0),
    ],
    "late_system_rows": [(F2, MAR4, MAR4, 0, 2, 20)],
    "daily_balance_proof": [
        (MAR4, 3, 2, 70, 60, 10, 10),
        (MAR5, 2, 3, 10, -31, 41, 51),
        (MAR6, 2, 0, 0, 0, 0, 51),
    ],
    "activity_per_second": [(at(4, 9), 2, 20), (at(4, 9, 0, 1), 0, 0)],
    "statement_gaps": [
        ("A", MAR6, MAR6, 1, 2),
        ("B", MAR4, MAR4, 1, 3),
        ("B", MAR6, MAR6, 1, 2),
    ],
    "double_postings": [("t1", "t1", 2, 1, 10, True), ("t2", "t1", 2, 1, 10, False)],
    "bank_match_rate_trend": [
        ("A", MAR4, 2, 1, 0.5, 0.5),
        ("A", MAR5, 1, 1, 1.0, 2 / 3),
        ("B", MAR5, 2, 0, 0.0, 0.0),
    ],
    "approx_frequent_amounts": [
        (C, 10, 2),
        *((C, amount, 1) for amount in (30, 40, 50)),
        *((D, amount, 1) for amount in (20, 40)),
    ],
    "approx_match_rate": [(F1, 1, 0.0), (F2, 7, 2 / 7)],
    "stream_import_bank_feed": [*TABLES["bank_trx"], ("a1", 10, C, "A", MAR4, F2)],
    "stream_match_pairs": [("s1", "b2", F2, MAR5, D, 20)],
    "stream_daily_summary": [
        (F2, MAR5, 1, 1, 0, 20, 20, 0),
        (F3, MAR4, *all_unmatched_summary(1, 11)),
    ],
    "stream_hourly_totals": [(at(4, 9), 1, 0, 11, 0), (at(5, 9), 1, 20, 0, 0)],
    "stream_clear_open_items": [("t2", "a1", MAR4, 10, F2)],
    "stream_overdue_alerts": [("t1", 11, MAR4, 5)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("by hand"), TABLES)
    jobs = discover_jobs()
    return run_concurrently(
        lambda name: to_multiset(jobs[name](spark, folder, **PARAMETERS.get(name, {}))),
        EXPECTED,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])


def test_reconciliation_statement_sections_sum_to_bank_total(case):
    residual_by_file = Counter()
    for row in leftovers.reconciliation_statement(case.spark, case.folder).collect():
        residual_by_file[row.file] += (
            -row.net_amount if row.section == "bank" else row.net_amount
        )
    assert not any(residual_by_file.values())
