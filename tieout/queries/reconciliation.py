"""Reconciliation jobs over stored rows: summaries, matched pairs and missing-row reports."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import backfill, matching, reports, summary
from tieout.plans.run import StoredPairing
from tieout.queries.defaults import FROM_DATE, SEED, TO_DATE
from tieout.queries.inputs import load_all_items, load_latest_run_items, latest_scope
from tieout.scope import Period
from tieout.sources.dataset import Dataset
from tieout.sources.paths import SharedPath
from tieout.sources.scratch import save, scratch_scope, work_folder


def reconcile_summary(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Compute the six summary metrics for the latest system file over an inclusive date range."""
    return summary.summarize_items(
        load_latest_run_items(Dataset(spark, sf_dir), from_date, to_date)
    )


def summary_labelled(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Return the summary metrics as labelled rows, ready to print or email."""
    return summary.labelled(reconcile_summary(spark, sf_dir, from_date, to_date))


def summary_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the full history by file, day and type, with subtotals and a grand total."""
    return summary.rollup(load_all_items(spark, sf_dir))


def reconcile_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every requested file and date range, and summarize them all in one pass."""
    dataset = Dataset(spark, sf_dir)
    return summary.summarize_requests(dataset.requests, dataset.system, dataset.bank)


def reconcile_backfill(
    spark: SparkSession,
    sf_dir: str,
    from_date: str = "2025-03-01",
    to_date: str = "2025-04-30",
) -> DataFrame:
    """Backfill all runs in the staged feeds: store their rows and pairs, and summarize each."""
    dataset = Dataset(spark, sf_dir)
    period = Period.parse(from_date, to_date)
    return backfill.backfill(
        dataset.books, dataset.system_feed, dataset.bank_feed, period
    )


def rematch_after_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that would gain, lose or change their match once the feeds are imported."""
    dataset = Dataset(spark, sf_dir)
    return backfill.partner_changes(
        dataset.system, dataset.bank, dataset.system_feed, dataset.bank_feed
    )


def match_pairs(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Match the latest file's transactions to statement rows on day, type and amount."""
    return matching.pair_details(
        load_latest_run_items(Dataset(spark, sf_dir), from_date, to_date)
    )


def match_candidate_ranks(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Explain the match status of each row in the latest run by its rank and candidates."""
    return matching.candidate_ranks(
        load_latest_run_items(Dataset(spark, sf_dir), from_date, to_date)
    )


def match_status_ledger(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Store every row of both sides with its status and partner, for audit and reporting."""
    target = work_folder(spark, "status-ledger", folder)
    return save(matching.status_ledger(load_all_items(spark, sf_dir)), target)


def match_ambiguous_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ambiguous match groups, where id order alone determines the pairs."""
    return matching.ambiguous_match_groups(load_all_items(spark, sf_dir))


def sample_pairs_per_bank(
    spark: SparkSession, sf_dir: str, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of each bank's pairs for auditing."""
    return matching.audit_sample(load_all_items(spark, sf_dir), size, seed)


def missing_bank_totals(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Total the latest run's unmatched statement rows and their amounts per bank."""
    return matching.bank_totals(
        load_latest_run_items(Dataset(spark, sf_dir), from_date, to_date)
    )


def report_missing_system(
    spark: SparkSession,
    sf_dir: str,
    from_date: str = FROM_DATE,
    to_date: str = TO_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Update the pair map, then write the report of transactions with no matching statement row."""
    dataset = Dataset(spark, sf_dir)
    with scratch_scope(spark):
        pairing = StoredPairing.of(
            dataset.books, latest_scope(dataset, from_date, to_date)
        )
        return pairing.report_missing_system(_reports_folder(dataset, folder))


def report_missing_bank(
    spark: SparkSession,
    sf_dir: str,
    from_date: str = FROM_DATE,
    to_date: str = TO_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Update the pair map, then write each bank's report of rows with no matching transaction."""
    dataset = Dataset(spark, sf_dir)
    with scratch_scope(spark):
        pairing = StoredPairing.of(
            dataset.books, latest_scope(dataset, from_date, to_date)
        )
        return pairing.report_missing_bank(_reports_folder(dataset, folder))


def reissue_bank_report(
    spark: SparkSession,
    sf_dir: str,
    bank: str = "ZINTARA",
    from_date: str = FROM_DATE,
    to_date: str = TO_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Regenerate one bank's report from the stored pair map, without rerunning matching."""
    dataset = Dataset(spark, sf_dir)
    _, bank_rows = dataset.books.rows_in(latest_scope(dataset, from_date, to_date))
    unmapped = reports.unmapped_rows(bank_rows, dataset.pair_map, "uniqueidentifier")
    return reports.report_one_bank(unmapped, _reports_folder(dataset, folder), bank)


def _reports_folder(dataset: Dataset, given: str | None) -> SharedPath:
    return SharedPath(dataset.spark, given) if given else dataset.books.reports
