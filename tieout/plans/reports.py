"""Detail reports of the in-scope rows that have no pair map entry.

The reports are based on the map, while the summary is based on this run's pairs. A stale entry can
therefore hide a row that the summary counts as unmatched; `pair_map.stale_entries` lists those.
Each report function overwrites its previous report and returns the new rows, read back from the
written files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import prefilter_by_keys
from tieout.operators.sizes import can_broadcast
from tieout.schemas import BANK_TRX, REJECTED_FILES, SYSTEM_TRX
from tieout.sources.csv_out import ReportNames, publish_csv
from tieout.sources.paths import SharedPath

SYSTEM_REPORT = "missing_system_trx"
BANK_REPORT = "missing_bank_trx"
INEXACT_REPORT = "inexact_pairs"
REJECTED_REPORT = "rejected_files"
SUMMARY_REPORT = "summary"


def unmapped_rows(rows: DataFrame, pair_map: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose `join_key` is not in the pair map.

    The map may be heavily skewed toward one id, so its keys are deduplicated unless broadcast.
    """
    mapped_keys = pair_map.select(join_key)
    if can_broadcast(mapped_keys):
        return rows.join(F.broadcast(mapped_keys), join_key, "left_anti")
    return rows.join(
        prefilter_by_keys(mapped_keys, rows, [join_key]).distinct(),
        join_key,
        "left_anti",
    )


def report_missing_system(missing: DataFrame, folder: SharedPath) -> DataFrame:
    """Write the report of unmatched transactions, ordered by time and amount."""
    sort_columns = ["transactiontime", "amount", "trxid"]
    return publish_csv(
        missing,
        folder,
        SYSTEM_TRX.names,
        ReportNames(SYSTEM_REPORT),
        order=sort_columns,
    )


def report_missing_bank(
    missing: DataFrame, folder: SharedPath, banks: Sequence[str]
) -> DataFrame:
    """Write one report of unmatched statement rows per bank, ordered by date and amount.

    Each of `banks` gets a report, with only the header if it has no rows.
    """
    return _report_per_bank(missing, folder, ReportNames(BANK_REPORT), banks)


def report_one_bank(
    missing: DataFrame, folder: SharedPath, bank_name: str
) -> DataFrame:
    """Like `report_missing_bank`, but only for `bank_name`. Other banks' reports are untouched."""
    bank_rows = missing.filter(F.col("bank") == bank_name)
    return _report_per_bank(
        bank_rows, folder, ReportNames(BANK_REPORT, bank_name), [bank_name]
    )


def _report_per_bank(
    rows: DataFrame, folder: SharedPath, report_names: ReportNames, banks: Sequence[str]
) -> DataFrame:
    sort_columns = ["date", "amount", "uniqueidentifier"]
    return publish_csv(
        rows,
        folder,
        BANK_TRX.names,
        report_names,
        order=sort_columns,
        per="bank",
        groups=banks,
    )


def report_inexact_pairs(pairs: DataFrame, folder: SharedPath) -> DataFrame:
    sort_columns = ["day", "type", "system_amount", "trxid"]
    return publish_csv(
        pairs, folder, pairs.columns, ReportNames(INEXACT_REPORT), order=sort_columns
    )


def report_rejected_files(rejected: DataFrame, folder: SharedPath) -> DataFrame:
    """Write the rejected files report. With at most one row per input file, one task sorts it."""
    sorted_rows = rejected.coalesce(1).sortWithinPartitions("side", "filename")
    return publish_csv(
        sorted_rows, folder, REJECTED_FILES.names, ReportNames(REJECTED_REPORT)
    )


def report_summary(summary: DataFrame, folder: SharedPath) -> DataFrame:
    return publish_csv(summary, folder, summary.columns, ReportNames(SUMMARY_REPORT))
