"""Streaming imports into the ledger and the bank table.

Rows written by other jobs are never modified. A row written by the stream itself is replaced when
a row with the same key and an earlier import order arrives late, as if both had arrived in order.
Only that case triggers a rewrite; otherwise a batch scans the stored keys once and appends.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.firsts import first_row_per_key
from tieout.operators.joins import prefilter_by_keys
from tieout.plans.importing import (
    SYSTEM_ORDER,
    update_quarantine,
    rows_from_valid_files,
)
from tieout.plans.items import as_statements
from tieout.schemas import TEXT, schema
from tieout.sources.books import LEDGER, STATEMENTS, Books
from tieout.sources.csv_in import SYSTEM_LAYOUT, Delivery
from tieout.sources.paths import SharedPath
from tieout.sources.scratch import materialize_with_metrics
from tieout.sources.table import Table, TableSpec
from tieout.streaming.arrivals import Winners, bank_arrivals, deduplicate_arrivals
from tieout.streaming.csv_folder import stream_csv_filenames
from tieout.streaming.runner import StreamJob


class SystemFileImport(StreamJob):
    """Watches a folder of system CSV files. Each must appear atomically and is read only once."""

    name = "system_file_import"
    seen = TableSpec(f"{name}_seen", schema(filename=TEXT), ["filename"])

    def __init__(self, books: Books, folder: SharedPath):
        super().__init__(books, stream_csv_filenames(folder))
        self.folder = folder

    def process(self, batch: DataFrame) -> list[Table]:
        seen_files = self.books.table(self.seen)
        new_files = batch.join(seen_files.read(), "filename", "left_anti")
        files = Delivery(
            self.books.spark,
            self.folder,
            only={name for (name,) in new_files.collect()},
        )
        lines = files.lines(SYSTEM_LAYOUT)
        return [
            self._with_rows(self.books.table(LEDGER), rows_from_valid_files(lines)),
            update_quarantine(self.books, files, lines),
            seen_files.appended(new_files, self.name),
        ]

    def _with_rows(self, ledger: Table, rows: DataFrame) -> Table:
        imported = ledger.written_by(self.name)
        imported_keys = imported.read().select(
            "trxid", F.col("filename").alias("own_file")
        )
        stored_keys = (
            ledger.apart_from(imported)
            .read()
            .select("trxid")
            .unionByName(imported_keys, True)
        )
        existing = prefilter_by_keys(stored_keys, rows, ["trxid"]).withColumn(
            "is_held", F.lit(True)
        )
        candidates = first_row_per_key(rows, "trxid", SYSTEM_ORDER).join(
            existing, "trxid", "left"
        )
        upserts, metrics = materialize_with_metrics(
            candidates.filter(
                F.isnull("is_held") | (F.col("filename") < F.col("own_file"))
            ),
            F.collect_set("own_file").alias("losing"),
        )
        retained = ledger.without(
            upserts.filter("is_held"), metrics["losing"], writer=self.name
        )
        return retained.appended(upserts, self.name)

    def result(self) -> DataFrame:
        return self.books.system


class BankFeedImport(StreamJob):
    """Normalizes a stream of signed statement rows and adds the new ones to the bank table."""

    name = "bank_feed_import"

    def __init__(self, books: Books, feed: DataFrame):
        super().__init__(books, deduplicate_arrivals(bank_arrivals(feed)))

    def process(self, batch: DataFrame) -> list[Table]:
        upserts = Winners.of(batch)
        statements = self.books.table(STATEMENTS)
        rows = as_statements(upserts.items)
        imported = statements.written_by(self.name)
        other_job_rows = prefilter_by_keys(
            statements.apart_from(imported).read(), rows, STATEMENTS.key
        )
        if upserts.displace_others:
            statements = statements.without(
                *imported.located(imported.rows_like(rows)), writer=self.name
            )
        return [
            statements.appended(
                rows.join(other_job_rows, STATEMENTS.key, "left_anti"), self.name
            )
        ]

    def result(self) -> DataFrame:
        return self.books.bank
