"""Ingest delivered rows into the books.

Two rules apply to every import. A file with any invalid line is rejected entirely. Deduplication
keeps the first row seen for each key: stored rows are never updated, and among new rows the
earliest in import order is kept.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import schemas
from tieout.functions.money import type_from_sign
from tieout.functions.names import bank_from_filename
from tieout.operators.firsts import first_row_per_key
from tieout.operators.joins import prefilter_by_keys
from tieout.session import run_concurrently
from tieout.sources.books import LEDGER, QUARANTINE, STATEMENTS, Books
from tieout.sources.csv_in import (
    BANK_LAYOUT,
    SYSTEM_LAYOUT,
    Delivery,
    CsvLayout,
    ParsedLines,
    bad_lines,
)
from tieout.sources.scratch import scratch_scope
from tieout.sources.table import Table

SYSTEM_ORDER = ["filename", "line_no"]
BANK_ORDER = ["reconcilefile", "filename", "line_no"]


def normalize_bank_feed(bank_feed: DataFrame) -> DataFrame:
    """Split signed amounts into absolute amount and type, and derive the bank from the filename."""
    return bank_feed.withColumns(
        {
            "amount": F.abs("amount"),
            "type": type_from_sign(F.col("amount")),
            "bank": bank_from_filename(F.col("filename")),
        }
    )


def new_system_rows(feed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first feed row for each `trxid` not yet in the ledger."""
    return deduplicate_new_rows(feed, existing_df, "trxid", SYSTEM_ORDER).select(
        schemas.SYSTEM_TRX.names
    )


def new_bank_rows(feed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first feed row, normalized, for each `uniqueidentifier` not in the bank table."""
    deduplicated_df = deduplicate_new_rows(
        feed, existing_df, "uniqueidentifier", BANK_ORDER
    )
    return normalize_bank_feed(deduplicated_df).select(schemas.BANK_TRX.names)


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, key: str, order_cols: list[str]
) -> DataFrame:
    """Return the first row for each key that is not in `existing_df`.

    Deduplication runs before the anti join, so the join sees each key once. Only the key column
    of `existing_df` is read.
    """
    existing_keys = prefilter_by_keys(existing_df.select(key), df, [key])
    return first_row_per_key(df, key, order_cols).join(existing_keys, key, "left_anti")


def rows_from_valid_files(lines: ParsedLines) -> DataFrame:
    """Return the parsed rows from files with no invalid lines."""
    return lines.rows.filter("sound").drop("line", "reason", "sound")


def select_run_file(system_files: Delivery) -> str:
    """Return the file to reconcile: the directory's last CSV filename in sort order.

    The file is selected even if it is rejected, so that the run doesn't silently fall back to an
    older file.
    """
    if not system_files.names:
        raise FileNotFoundError(f"no system CSV file in {system_files}")
    return system_files.names[-1]


def import_system_files(books: Books, files: Delivery) -> DataFrame:
    """Load valid files into the ledger; quarantine and return the invalid lines of the rest."""
    ledger = books.table(LEDGER)

    def append_new_rows(df: DataFrame) -> Table:
        return ledger.appended(new_system_rows(df, ledger.read()))

    return _import_files(books, files, SYSTEM_LAYOUT, append_new_rows)


def import_bank_files(books: Books, files: Delivery, reconcilefile: str) -> DataFrame:
    """Import statement files like `import_system_files`, tagging each row with `reconcilefile`."""
    statements = books.table(STATEMENTS)

    def append_new_rows(df: DataFrame) -> Table:
        tagged_df = df.withColumn("reconcilefile", F.lit(reconcilefile))
        return statements.appended(new_bank_rows(tagged_df, statements.read()))

    return _import_files(books, files, BANK_LAYOUT, append_new_rows)


def _import_files(
    books: Books,
    files: Delivery,
    layout: CsvLayout,
    append_new_rows: Callable[[DataFrame], Table],
) -> DataFrame:
    with scratch_scope(books.spark):
        lines = files.lines(layout)
        table, quarantine = run_concurrently(
            books.spark,
            lambda: append_new_rows(rows_from_valid_files(lines)),
            lambda: update_quarantine(books, files, lines),
        )
    books.commit(table, quarantine)
    return quarantine.holding(set(files.names)).read()


def update_quarantine(books: Books, files: Delivery, lines: ParsedLines) -> Table:
    """Return the quarantine table with the entries for `files` replaced by the invalid `lines`."""
    quarantine = books.table(QUARANTINE[lines.layout.side])
    previous_entries = quarantine.holding(set(files.names))
    if not lines.any_bad:
        return quarantine.apart_from(previous_entries)
    return quarantine.restated(
        previous_entries.read(), bad_lines(lines.rows, lines.layout)
    )


def merge_system_feed(books: Books, feed: DataFrame, writer_id: str = "") -> DataFrame:
    """Append a feed's new transactions to the ledger under `writer_id` and return them."""
    ledger = books.table(LEDGER)
    return _append(books, ledger, new_system_rows(feed, ledger.read()), writer_id)


def merge_bank_feed(books: Books, feed: DataFrame, writer_id: str = "") -> DataFrame:
    """Merge statement rows with signed amounts into the bank table, like `merge_system_feed`."""
    statements = books.table(STATEMENTS)
    return _append(books, statements, new_bank_rows(feed, statements.read()), writer_id)


def _append(books: Books, table: Table, df: DataFrame, writer_id: str) -> DataFrame:
    updated_table = table.appended(df, writer_id)
    books.commit(updated_table)
    return updated_table.apart_from(table).read()
