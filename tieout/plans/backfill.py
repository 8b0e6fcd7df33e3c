"""Backfill missed runs from staged feeds, and preview the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import schemas
from tieout.operators.joins import AffectedKeys
from tieout.plans.importing import (
    merge_bank_feed,
    merge_system_feed,
    new_bank_rows,
    new_system_rows,
)
from tieout.plans.items import all_items
from tieout.plans.pair_map import build_map_entries, upsert_pairs
from tieout.plans.summary import summarize_items
from tieout.scope import Period
from tieout.session import run_concurrently
from tieout.sources.books import LEDGER, STATEMENTS, Books
from tieout.sources.scratch import materialize, materialize_with_metrics
from tieout.sources.table import TableSpec

RUN_SUMMARIES = TableSpec("run_summaries", schemas.RUN_SUMMARIES, ["filename"])
WRITER = "backfill"


def backfill(
    books: Books, system_feed: DataFrame, bank_feed: DataFrame, period: Period
) -> DataFrame:
    """Import and reconcile every run in the feeds, then upsert and return a summary per run.

    Equivalent to processing the runs sequentially in name order. A key belongs to the first run
    that contains it and no match group spans two runs, so all runs share one import and one
    pairing. Inserted rows are tagged with WRITER, so a retry also counts the rows inserted by the
    interrupted attempt.
    """
    run_concurrently(
        books.spark,
        lambda: merge_system_feed(books, system_feed, WRITER),
        lambda: merge_bank_feed(books, bank_feed, WRITER),
    )
    tables = [books.table(spec) for spec in (LEDGER, STATEMENTS)]
    inserted_items = all_items(*(table.written_by(WRITER).read() for table in tables))
    feed_files = (
        system_feed.select("filename")
        .union(bank_feed.select("reconcilefile"))
        .toDF("file")
    )
    runs, metrics = materialize_with_metrics(
        feed_files.unionByName(inserted_items, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.bool_or(F.isnull("side")).alias("delivered"),
            F.count_if(F.col("side") == schemas.SYSTEM).alias("system_added"),
            F.count_if(F.col("side") == schemas.BANK).alias("bank_added"),
        )
        .filter("delivered")
        .drop("delivered"),
        F.collect_set("file").alias("files"),
    )
    system, bank = (table.holding(set(metrics["files"])).read() for table in tables)
    period_items = all_items(period.system_rows(system), period.bank_rows(bank))
    items = AffectedKeys(runs, ["file"]).rows_of(period_items)
    summaries = (
        runs.withColumnRenamed("file", "filename")
        .join(summarize_items(items, ["filename"]), "filename", "left")
        .fillna(0, ["processed", "matched", "unmatched"])
    )
    _, summaries = run_concurrently(
        books.spark, lambda: upsert_pairs(books, items), lambda: materialize(summaries)
    )
    books.commit(books.table(RUN_SUMMARIES).upserted(summaries))
    return summaries


def partner_changes(
    system: DataFrame, bank: DataFrame, system_feed: DataFrame, bank_feed: DataFrame
) -> DataFrame:
    """Return the transactions that would gain, lose or change partner if the feeds were imported.

    Only match groups that receive a new row are paired, once without and once with the new rows.
    """
    new_rows = all_items(
        new_system_rows(system_feed, system), new_bank_rows(bank_feed, bank)
    )
    new_items = materialize(new_rows)
    affected_keys = AffectedKeys(new_items, ["file", "day"], finer=["type", "amount"])
    existing_items = affected_keys.rows_of(all_items(system, bank))
    before = build_map_entries(existing_items).toDF("trxid", "old_uniqueidentifier")
    after = build_map_entries(existing_items.unionByName(new_items)).toDF(
        "trxid", "new_uniqueidentifier"
    )
    old = F.col("old_uniqueidentifier")
    new = F.col("new_uniqueidentifier")
    change_type = (
        F.when(old.isNull(), "gained").when(new.isNull(), "lost").otherwise("moved")
    )
    changed = before.join(after, "trxid", "full").filter(~old.eqNullSafe(new))
    return changed.withColumn("change", change_type)
