"""Audit the files and rows an import rejects or silently skips, so senders can correct them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.names import is_csv
from tieout.operators.firsts import first_row_per_key
from tieout.operators.joins import lookup_join, prefilter_by_keys
from tieout.operators.sizes import materialize_if_needed
from tieout.plans.importing import (
    BANK_ORDER,
    SYSTEM_ORDER,
    normalize_bank_feed,
    deduplicate_new_rows,
)
from tieout.sources.csv_in import HEADER_LINE, CsvLayout, parse_lines
from tieout.sources.scratch import materialize


def file_log(lines: DataFrame, layout: CsvLayout, existing_df: DataFrame) -> DataFrame:
    """Return the status (ignored, rejected or loaded) and row counts of each file in `lines`."""
    parsed_df = parse_lines(lines, layout).select(
        "filename", "line_no", layout.key, "reason"
    )
    parsed_df = materialize(parsed_df)
    invalid_df = parsed_df.filter(F.isnotnull("reason"))
    rejected_files = materialize_if_needed(
        invalid_df.groupBy("filename").agg(F.count("*").alias("bad_lines"))
    )
    accepted_df = lookup_join(
        parsed_df.drop("reason"), rejected_files, ["filename"], "left_anti"
    )
    inserted_df = deduplicate_new_rows(
        accepted_df, existing_df, layout.key, SYSTEM_ORDER
    )

    file_stats = (
        lines.groupBy("filename")
        .agg(F.count_if(F.col("line_no") != HEADER_LINE).alias("data_lines"))
        .join(rejected_files, "filename", "left")
        .join(
            inserted_df.groupBy("filename").agg(F.count("*").alias("inserted")),
            "filename",
            "left",
        )
        .fillna(0, ["bad_lines", "inserted"])
    )
    status = (
        F.when(~is_csv(F.col("filename")), "ignored")
        .when(F.col("bad_lines") > 0, "rejected")
        .otherwise("loaded")
    )
    skipped_count = F.when(
        status == "loaded", F.col("data_lines") - F.col("inserted")
    ).otherwise(0)
    return file_stats.select(
        F.lit(layout.side).alias("side"),
        "filename",
        status.alias("status"),
        "data_lines",
        "bad_lines",
        "inserted",
        skipped_count.alias("skipped"),
    )


def system_conflicts(feed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return feed rows that differ from their `trxid`'s retained row, with per-column flags."""
    joined_df = _join_retained_row(feed, existing_df, "trxid", SYSTEM_ORDER)
    return joined_df.filter(_differs("amount", "type", "transactiontime")).select(
        "filename",
        "line_no",
        "trxid",
        "amount",
        F.col("kept.filename").alias("kept_filename"),
        F.col("kept.amount").alias("kept_amount"),
        _differs("amount").alias("amount_differs"),
        _differs("type").alias("type_differs"),
        _differs("transactiontime").alias("time_differs"),
    )


def bank_conflicts(feed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return feed rows skipped because their id exists with a different bank, values or run."""
    reason = (
        F.when(_differs("bank"), "other_bank")
        .when(_differs("amount", "type", "date"), "changed")
        .when(_differs("reconcilefile"), "other_run")
    )
    joined_df = _join_retained_row(
        normalize_bank_feed(feed), existing_df, "uniqueidentifier", BANK_ORDER
    )
    return joined_df.filter(reason.isNotNull()).select(
        *BANK_ORDER,
        "uniqueidentifier",
        "bank",
        reason.alias("reason"),
        F.col("kept.bank").alias("kept_bank"),
        F.col("kept.reconcilefile").alias("kept_reconcilefile"),
    )


def _join_retained_row(
    feed: DataFrame, existing_df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `kept` to each distinct feed row: its key's stored row, or else its first feed row."""
    payload = F.struct(*(name for name in existing_df.columns if name != key))
    first_rows = first_row_per_key(feed, key, order_cols).select(
        key, payload.alias("first")
    )
    stored_rows = prefilter_by_keys(existing_df, feed, [key]).select(
        key, payload.alias("stored")
    )
    retained_rows = first_rows.join(stored_rows, key, "left").select(
        key, F.coalesce("stored", "first").alias("kept")
    )
    return lookup_join(
        materialize_if_needed(feed.distinct()),
        materialize_if_needed(retained_rows),
        [key],
    )


def _differs(*columns: str) -> Column:
    """Return a null-safe check of whether a row differs from `kept` in any of `columns`."""
    all_equal = F.lit(True)
    for name in columns:
        all_equal &= F.col(name).eqNullSafe(F.col("kept")[name])
    return ~all_equal
