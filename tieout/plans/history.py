"""Backfill historical runs into the books and verify completeness with control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import prefilter_by_keys
from tieout.plans.items import all_items
from tieout.schemas import TOTAL
from tieout.session import run_concurrently
from tieout.sources.books import LEDGER, STATEMENTS, Books
from tieout.sources.scratch import materialize, materialize_with_metrics
from tieout.sources.table import Table, TableSpec


class ControlTotalsMismatchError(ValueError):
    """Raised when a run's stored control totals do not match those of the input rows."""


def store_runs(books: Books, system_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """Write complete runs, one per partition, and return the control totals read from storage.

    Existing rows are skipped, and other runs are not modified. The write is committed only if the
    stored totals match those of the input rows.
    """

    def append_new_rows(spec: TableSpec, df: DataFrame) -> Table:
        table = books.table(spec)
        new_df = df.join(
            prefilter_by_keys(table.read(), df, spec.key), list(spec.key), "left_anti"
        )
        return table.appended(new_df.hint("rebalance", spec.partition_by))

    ledger, statements, (expected_totals, metrics) = run_concurrently(
        books.spark,
        lambda: append_new_rows(LEDGER, system_df),
        lambda: append_new_rows(STATEMENTS, bank_df),
        lambda: materialize_with_metrics(
            control_totals(system_df, bank_df),
            F.collect_set(F.struct("file")).alias("files"),
        ),
    )
    files = {file for (file,) in metrics["files"]}
    stored_totals = materialize(
        control_totals(*(t.holding(files).read() for t in (ledger, statements)))
    )
    if mismatch := expected_totals.exceptAll(stored_totals).first():
        raise ControlTotalsMismatchError(
            f"the stored {mismatch.side} rows of {mismatch.file!r} differ on {mismatch.day}"
        )
    books.commit(ledger, statements)
    return stored_totals.drop("checksum")


def control_totals(system_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """Return the row count, total amount, min and max id, and checksum per side, file and day."""
    items = all_items(system_df, bank_df)
    return items.groupBy("side", "file", "day").agg(
        F.count("*").alias("row_count"),
        F.sum("amount").cast(TOTAL).alias("amount"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.bit_xor(F.xxhash64(*items.columns)).alias("checksum"),
    )
