"""Reconcile one system file against bank statement files without using the persistent tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schemas
from tieout.functions.money import sum_or_zero
from tieout.operators.firsts import first_row_per_key
from tieout.plans import discrepancies, reports
from tieout.plans.importing import (
    SYSTEM_ORDER,
    normalize_bank_feed,
    rows_from_valid_files,
)
from tieout.plans.items import (
    all_items,
    as_statements,
    as_transactions,
    is_system,
    open_items,
)
from tieout.schemas import COUNT, TOTAL
from tieout.scope import Period
from tieout.session import run_concurrently
from tieout.sources.csv_in import (
    BANK_LAYOUT,
    SYSTEM_LAYOUT,
    Delivery,
    bad_lines,
    rejected_files,
)
from tieout.sources.paths import Location, SharedPath
from tieout.sources.scratch import materialize, materialize_with_metrics, scratch_scope

RESULT_SCHEMA = schemas.schema(
    processed=COUNT,
    matched=COUNT,
    inexact_pairs=COUNT,
    unmatched=COUNT,
    unmatched_bank=COUNT,
    total_discrepancies=TOTAL,
)


def reconcile_files(
    spark: SparkSession,
    system_file: Location,
    bank_files: Location | Sequence[Location],
    from_date: str | date,
    to_date: str | date,
    reports_folder: Location,
) -> DataFrame:
    """Match rows in an inclusive date range, overwrite the reports and return a RESULT_SCHEMA row.

    Rows with the same day, type and amount are matched first. The remaining rows of each day and
    type are then paired in amount order, and `total_discrepancies` sums the differences. A file
    with an invalid line is reported as rejected and contributes no rows. All parameters are
    validated before anything is written.
    """
    period = Period.parse(from_date, to_date)
    system_delivery = Delivery.required(spark, system_file, "the system file")
    bank_delivery = Delivery.required(spark, bank_files, "a bank file")
    if len(system_delivery.names) != 1:
        raise ValueError(f"{system_file} must be a single system CSV file")
    if not reports_folder:
        raise ValueError("the reports folder is required")
    folder = SharedPath(spark, reports_folder)

    with scratch_scope(spark):
        system_lines, bank_lines = run_concurrently(
            spark,
            lambda: system_delivery.lines(SYSTEM_LAYOUT),
            lambda: bank_delivery.lines(BANK_LAYOUT),
        )
        transactions, bank_feed = (
            first_row_per_key(
                rows_from_valid_files(lines), lines.layout.key, SYSTEM_ORDER
            )
            for lines in (system_lines, bank_lines)
        )
        statements = normalize_bank_feed(bank_feed).withColumn(
            "reconcilefile", F.lit(system_delivery.names[0])
        )
        items = all_items(
            period.system_rows(transactions), period.bank_rows(statements)
        )
        invalid_lines = [
            bad_lines(lines.rows, lines.layout) for lines in (system_lines, bank_lines)
        ]
        result, _ = run_concurrently(
            spark,
            lambda: _pair_and_report(items, folder),
            lambda: reports.report_rejected_files(
                rejected_files(invalid_lines[0].union(invalid_lines[1])), folder
            ),
        )
    return result


def _pair_and_report(items: DataFrame, folder: SharedPath) -> DataFrame:
    items, input_metrics = materialize_with_metrics(
        items,
        F.count_if(is_system()).alias("processed"),
        F.collect_set("bank").alias("banks"),
    )
    is_open = F.isnull("partner_id")
    amount_diff = F.abs(F.col("amount") - F.col("partner_amount"))
    remaining, match_metrics = materialize_with_metrics(
        discrepancies.with_partners_by_rank(materialize(open_items(items))),
        F.count_if(is_system() & ~is_open).alias("inexact_pairs"),
        F.count_if(is_system() & is_open).alias("unmatched"),
        F.count_if(~is_system() & is_open).alias("unmatched_bank"),
        sum_or_zero(F.when(is_system(), amount_diff)).alias("total_discrepancies"),
    )
    matched_count = input_metrics["processed"] - match_metrics["unmatched"]
    result = schemas.single_row_dataframe(
        folder.spark,
        RESULT_SCHEMA,
        input_metrics | match_metrics | {"matched": matched_count},
    )
    unmatched = remaining.filter(is_open)
    run_concurrently(
        folder.spark,
        lambda: reports.report_missing_system(as_transactions(unmatched), folder),
        lambda: reports.report_missing_bank(
            as_statements(unmatched), folder, input_metrics["banks"]
        ),
        lambda: reports.report_inexact_pairs(
            discrepancies.with_differences(remaining), folder
        ),
        lambda: reports.report_summary(result, folder),
    )
    return result
