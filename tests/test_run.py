"""End-to-end reconciliation tests using files on disk. The malformed lines are synthetic."""

from decimal import Decimal

import pytest

from tests.brute_force import group_by_key
from tests.support import (
    SIMULATED_FAILURE_MESSAGE,
    FailingCommitBooks,
    to_multiset,
    read_csv,
    run_sql,
    versions,
    write_files,
)
from tieout.plans.backfill import backfill
from tieout.plans.items import all_items
from tieout.plans.pair_map import build_map_entries
from tieout.plans.run import import_and_reconcile, reconcile
from tieout.queries import reconciliation, reference_sql
from tieout.scope import Period, Scope
from tieout.sources.books import Books
from tieout.sources.dataset import Dataset

SYSTEM_FILES = {
    "100.csv": ["old,5,CREDIT,2025-03-04 10:00:00"],
    "150.csv": ["t1,99,DEBIT,2025-03-04 10:00:00", "t9,oops,DEBIT,"],
    "200.csv": [
        "t3,10,CREDIT,2025-03-04 00:00:00",
        "t2,10,CREDIT,2025-03-04 12:00:00",
        "t2,77,CREDIT,2025-03-04 12:00:00",
        "t1,20,DEBIT,2025-03-05 23:59:59.999999",
        "t4,,DEBIT,2025-03-04 00:00:00",
        "t5,10,CREDIT,2025-03-06 00:00:00",
        "old,5,CREDIT,2025-03-04 10:00:00",
    ],
    "300.csv.tmp": ["t6,1"],
}
BANK_FILES = {
    "alpha_200.csv": ["b2,10,2025-03-04", "b3,-20,2025/03/05"],
    "beta_200.csv": [
        "b2,1,2025-03-04",
        "b5,,2025-03-04",
        "b4,5,2025-03-04",
        "b6,10,2025-03-06",
    ],
    "gamma_200.csv": ["b1,10,2025-03-04", ""],
}
EXPECTED_PAIRS = [("t1", "b3"), ("t2", "b2")]


@pytest.fixture
def books(spark, tmp_path):
    return Books(spark, tmp_path / "books")


@pytest.fixture
def run(books, tmp_path):
    def run_pipeline(system=SYSTEM_FILES, bank=BANK_FILES, books=books):
        folders = write_files(tmp_path / "system", system), write_files(
            tmp_path / "bank", bank
        )
        return import_and_reconcile(books, *folders, "2025-03-04", "2025/03/05")

    return run_pipeline


@pytest.fixture
def reports(tmp_path):
    """Return a function that reads the first column of each report, keyed by report name."""
    return lambda: {
        path.stem: [next(iter(row.values())) for row in read_csv(path)]
        for path in (tmp_path / "books" / "reports").glob("*.csv")
    }


EXPECTED_REPORTS = {
    "summary": ["4"],
    "missing_system_trx": ["t3", "t4"],
    "missing_bank_trx_alpha": [],
    "missing_bank_trx_beta": ["b4", "b5"],
    "rejected_files": ["bank", "system"],
}


def test_run_produces_expected_output_and_is_idempotent(run, books, reports):
    result = run()
    assert result.scope.file == "200.csv"
    assert result.summary.collect() == [
        (4, 2, 2, Decimal(40), Decimal(30), Decimal(10))
    ]
    assert to_multiset(result.rejected_files) == to_multiset(
        [
            ("system", "150.csv", 1, 3, "amount"),
            ("bank", "gamma_200.csv", 1, 3, "fields"),
        ]
    )
    assert to_multiset(books.pair_map) == to_multiset(EXPECTED_PAIRS)
    assert reports() == EXPECTED_REPORTS

    versions_before = versions(books)
    run()
    assert versions(books) == versions_before
    assert reports() == EXPECTED_REPORTS


@pytest.mark.parametrize("table", ["system_trx", "bank_trx", "reconciliation_map"])
def test_rerun_recovers_from_commit_failure(run, books, reports, table):
    with pytest.raises(RuntimeError, match=SIMULATED_FAILURE_MESSAGE):
        run(books=FailingCommitBooks(books, table))
    assert books.system.count() in (0, 6) and books.bank.count() in (0, 5)
    assert books.pair_map.isEmpty()
    run()
    assert (books.system.count(), books.bank.count(), to_multiset(books.pair_map)) == (
        6,
        5,
        to_multiset(EXPECTED_PAIRS),
    )
    assert reports() == EXPECTED_REPORTS


def test_corrected_file_is_imported_and_can_reassign_pairs(run, books, reports):
    run()
    result = run(bank={"gamma_200.csv": ["b1,10,2025-03-04"]})
    assert [row.filename for row in result.rejected_files.collect()] == ["150.csv"]
    assert books.bad_lines.collect() == [
        ("system", "150.csv", 3, "t9,oops,DEBIT,", "amount")
    ]
    assert to_multiset(books.pair_map) == to_multiset(
        [("t1", "b3"), ("t2", "b1"), ("t3", "b2")]
    )
    assert reports()["missing_system_trx"] == ["t4"]


def test_run_on_explicit_files_reports_only_its_own_rejections(
    run, books, reports, tmp_path
):
    run()
    files = tmp_path / "system/200.csv", [tmp_path / "bank/alpha_200.csv"]
    result = import_and_reconcile(books, *files, "2025-03-04", "2025-03-05")
    assert result.rejected_files.isEmpty() and books.rejected_files.count() == 2
    assert reports() == EXPECTED_REPORTS | {"rejected_files": []}


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (reconciliation.report_missing_system, "missing_system_trx.csv"),
        (reconciliation.report_missing_bank, "missing_bank_trx_*.csv"),
        (reconciliation.reissue_bank_report, "missing_bank_trx_zintara.csv"),
    ],
)
def test_report_is_written_to_given_folder(spark, messy_tables, tmp_path, job, report):
    ids = [row[0] for row in job(spark, messy_tables, folder=str(tmp_path)).collect()]
    written_ids = [next(iter(row.values())) for row in read_csv(*tmp_path.glob(report))]
    assert ids and sorted(written_ids) == sorted(ids)


def test_rejected_latest_file_still_sets_scope(run, books, reports):
    run()
    result = run({"400.csv": ["broken"]}, {"beta_400.csv": ["b7,10,2025-03-04"]})
    assert result.summary.collect() == [(0, 0, 0, None, None, None)]
    assert to_multiset(books.pair_map) == to_multiset(EXPECTED_PAIRS)
    missing = {
        name: ids for name, ids in reports().items() if name.startswith("missing")
    }
    assert missing == {"missing_system_trx": [], "missing_bank_trx_beta": ["b7"]}


def test_summary_accepts_both_date_formats_and_reversed_period(spark, messy_tables):
    def collect_summary(from_date, to_date):
        return reconciliation.reconcile_summary(
            spark, messy_tables, from_date, to_date
        ).collect()

    assert collect_summary("2025/03/05", "2025/03/05") == collect_summary(
        "2025-03-05", "2025-03-06"
    )
    assert collect_summary("2025-03-29", "2025-03-04") == [(0, 0, 0, None, None, None)]
    with pytest.raises(ValueError, match="to date is required"):
        collect_summary("2025-03-04", "")


def test_bank_report_is_reissued_even_when_empty(spark, run, books, reports):
    run()
    reconciliation.reissue_bank_report(spark, str(books.folder), bank="DELTA")
    assert reports() == EXPECTED_REPORTS | {"missing_bank_trx_delta": []}


def test_report_rows_are_sorted_with_nulls_last(any_spark, messy_tables, tmp_path):
    def get_sorted_ids(rows, id_col, time_col):
        sorted_rows = sorted(
            rows, key=lambda r: (r[time_col], r.amount is None, r.amount, r[id_col])
        )
        return [row[id_col] for row in sorted_rows]

    def read_report_ids(name, id_col):
        return [row[id_col] for row in read_csv(*sorted(tmp_path.glob(f"{name}*.csv")))]

    books = Dataset(any_spark, messy_tables).books
    scope = Scope(books.latest_file(), Period.parse("2025-01-01", "2025-12-31"))
    result = reconcile(books, scope, str(tmp_path))
    expected = get_sorted_ids(
        result.missing_system.collect(), "trxid", "transactiontime"
    )
    assert (
        read_report_ids("missing_system_trx", "trxid") == expected
        and len(expected) > 30
    )
    for bank, rows in group_by_key(
        result.missing_bank.collect(), lambda row: row.bank
    ).items():
        id_col = "uniqueidentifier"
        assert read_report_ids(
            f"missing_bank_trx_{bank.lower()}", id_col
        ) == get_sorted_ids(rows, id_col, "date")


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"system_folder": ""}, "system folder is required"),
        ({"bank_folder": None}, "bank folder is required"),
        ({"bank_folder": "/no/such/place"}, "no such folder"),
        ({"from_date": None}, "from date is required"),
        ({"to_date": "04.03.2025"}, "to date must be written"),
        ({"to_date": "2025-02-29"}, "not a real date"),
        ({}, "no system CSV file"),
    ],
)
def test_invalid_parameters_raise_before_any_write(books, tmp_path, fault, message):
    folders = dict.fromkeys(["system_folder", "bank_folder"], str(tmp_path))
    dates = dict.fromkeys(["from_date", "to_date"], "2025-03-04")
    with pytest.raises((ValueError, FileNotFoundError), match=message):
        import_and_reconcile(books, **folders | dates | fault)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("table", ["bank_trx", "reconciliation_map"])
def test_backfill_resumes_after_commit_failure(spark, messy_tables, table):
    data = Dataset(spark, messy_tables)
    period = Period.parse("2025-03-01", "2025-04-30")
    books = data.books
    with pytest.raises(RuntimeError, match=SIMULATED_FAILURE_MESSAGE):
        backfill(
            FailingCommitBooks(books, table), data.system_feed, data.bank_feed, period
        )
    summaries_df = backfill(books, data.system_feed, data.bank_feed, period)

    def get_expected_rows(job_name):
        return to_multiset(run_sql(messy_tables, reference_sql(job_name)))

    assert to_multiset(summaries_df) == get_expected_rows("reconcile_backfill")
    assert to_multiset(books.tables()["run_summaries"].read()) == to_multiset(
        summaries_df
    )
    assert to_multiset(books.system) == to_multiset(data.system) + get_expected_rows(
        "merge_system_feed"
    )
    assert to_multiset(books.bank) == to_multiset(data.bank) + get_expected_rows(
        "merge_bank_feed"
    )
    filenames = [row.filename for row in summaries_df.collect()]
    new_entry_dfs = (
        build_map_entries(all_items(*books.rows_in(Scope(f, period))))
        for f in filenames
    )
    entries = {t: b for df in (data.pair_map, *new_entry_dfs) for t, b in df.collect()}
    assert to_multiset(books.pair_map) == to_multiset(entries.items())
