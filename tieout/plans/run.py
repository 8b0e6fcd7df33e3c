"""The reconciliation pipeline: import both folders, match, update the pair map, write reports.

Every step is idempotent and commits atomically. A run interrupted at any point can therefore be
completed by rerunning it with the same parameters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import schemas
from tieout.plans import reports
from tieout.plans.importing import (
    import_bank_files,
    import_system_files,
    select_run_file,
)
from tieout.plans.items import (
    all_items,
    as_statements,
    as_transactions,
    pairs_and_open_items,
)
from tieout.plans.pair_map import upsert_entries
from tieout.plans.summary import metrics_from_partners
from tieout.scope import Period, Scope
from tieout.session import run_concurrently
from tieout.sources.books import PAIR_MAP, QUARANTINE, Books
from tieout.sources.csv_in import Delivery, rejected_files
from tieout.sources.paths import Location, SharedPath
from tieout.sources.scratch import materialize_with_metrics, scratch_scope


@dataclass(frozen=True)
class Outcome:
    """The results of a run. Every DataFrame except `summary` reads from its report files."""

    scope: Scope
    reports_folder: SharedPath
    summary: DataFrame
    missing_system: DataFrame
    missing_bank: DataFrame
    rejected_files: DataFrame


def import_and_reconcile(
    books: Books,
    system_folder: Location,
    bank_folder: Location | Sequence[Location],
    from_date: str | date,
    to_date: str | date,
    reports_folder: Location | None = None,
) -> Outcome:
    """Import both folders and reconcile the latest system file over an inclusive date range.

    Either folder may instead be a single CSV file, and `bank_folder` may list several locations.
    All parameters are validated before anything is written.
    """
    period = Period.parse(from_date, to_date)
    system_files = Delivery.required(books.spark, system_folder, "the system folder")
    bank_files = Delivery.required(books.spark, bank_folder, "the bank folder")
    scope = Scope(select_run_file(system_files), period)
    bad_system_lines, bad_bank_lines = run_concurrently(
        books.spark,
        lambda: import_system_files(books, system_files),
        lambda: import_bank_files(books, bank_files, scope.file),
    )
    return reconcile(
        books, scope, reports_folder, bad_system_lines.union(bad_bank_lines)
    )


def reconcile(
    books: Books,
    scope: Scope,
    reports_folder: Location | None = None,
    bad_lines: DataFrame | None = None,
) -> Outcome:
    """Match the stored rows in scope, upsert the pairs and overwrite the reports.

    `bad_lines` holds the invalid lines of this run's input files. It defaults to the quarantined
    lines of the scope's system file.
    """
    folder = SharedPath(books.spark, reports_folder or books.reports)
    if bad_lines is None:
        bad_lines = books.table(QUARANTINE[schemas.SYSTEM]).holding([scope.file]).read()

    def pair_and_report() -> list[DataFrame]:
        pairing = StoredPairing.of(books, scope)
        *missing_reports, _ = run_concurrently(
            books.spark,
            lambda: pairing.report_missing_system(folder),
            lambda: pairing.report_missing_bank(folder),
            lambda: reports.report_summary(pairing.summary, folder),
        )
        return [pairing.summary, *missing_reports]

    with scratch_scope(books.spark):
        pairing_results, rejected = run_concurrently(
            books.spark,
            pair_and_report,
            lambda: reports.report_rejected_files(rejected_files(bad_lines), folder),
        )
    return Outcome(scope, folder, *pairing_results, rejected)


@dataclass(frozen=True)
class StoredPairing:
    """A scope's open items, summary and banks, plus the pair map after upserting its pairs.

    Matched rows are already in the map, so the reports only need to look up the open items.
    """

    open_items: DataFrame
    summary: DataFrame
    banks: list[str]
    pair_map: DataFrame

    @classmethod
    def of(cls, books: Books, scope: Scope) -> "StoredPairing":
        rows, metrics = materialize_with_metrics(
            pairs_and_open_items(all_items(*books.rows_in(scope)), ["id", "bank"]),
            *metrics_from_partners(),
            F.collect_set(F.coalesce("bank", "partner_bank")).alias("banks"),
        )
        entries = (
            rows.select("id", "partner_id", "file")
            .dropna()
            .toDF(*PAIR_MAP.schema.names)
        )
        upsert_entries(books, entries)
        summary = schemas.single_row_dataframe(books.spark, schemas.SUMMARY, metrics)
        return cls(
            rows.filter(F.isnull("partner_id")),
            summary,
            metrics["banks"],
            books.pair_map,
        )

    def report_missing_system(self, folder: SharedPath) -> DataFrame:
        missing = reports.unmapped_rows(
            as_transactions(self.open_items), self.pair_map, "trxid"
        )
        return reports.report_missing_system(missing, folder)

    def report_missing_bank(self, folder: SharedPath) -> DataFrame:
        open_statements = as_statements(self.open_items)
        missing = reports.unmapped_rows(
            open_statements, self.pair_map, "uniqueidentifier"
        )
        return reports.report_missing_bank(missing, folder, self.banks)
