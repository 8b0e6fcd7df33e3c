"""Streaming deduplication that keeps the first row per key in import order.

Rows may arrive out of order. Spark's state store holds the earliest row for every key, so the cost
of a batch depends on its size rather than on the history. Most selected rows have new keys. Stored
rows are only searched when a late-arriving row from an earlier run supersedes an active one.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import schemas
from tieout.plans.importing import BANK_ORDER, normalize_bank_feed
from tieout.plans.items import bank_items, is_system, system_items
from tieout.sources.books import Books
from tieout.sources.table import WEIGHT, Table, TableSpec
from tieout.streaming.runner import StreamJob

ITEM_KEY = ["side", "id"]
IMPORT_ORDER_SCHEMA = schemas.schema(*(schemas.BANK_FEED[name] for name in BANK_ORDER))
ARRIVAL_SCHEMA = schemas.schema(*schemas.ITEMS, turn=IMPORT_ORDER_SCHEMA)
ACTIVE_ITEMS = TableSpec("items", ARRIVAL_SCHEMA, ITEM_KEY, "day", ["file"])


def system_arrivals(feed: DataFrame) -> DataFrame:
    """Convert a system feed to items with their import order in `turn`. Each file is one run."""
    feed_with_run = feed.withColumn("reconcilefile", F.col("filename"))
    return system_items(feed_with_run, F.struct(*BANK_ORDER).alias("turn"))


def bank_arrivals(feed: DataFrame) -> DataFrame:
    """Convert a bank feed with signed amounts to items with their import order in `turn`."""
    return bank_items(normalize_bank_feed(feed), F.struct(*BANK_ORDER).alias("turn"))


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the earliest item seen so far, by import order, for each key in a batch.

    `won` is true if that item arrived in this batch, `known` is true if the key appeared in an
    earlier batch, and `last_day` is the latest day across all rows with the key.
    """
    value_columns = [name for name in ARRIVAL_SCHEMA.names if name not in ITEM_KEY]
    batch_time = F.current_timestamp()
    state = (
        arrivals.withColumn("seen", batch_time)
        .groupBy(*ITEM_KEY)
        .agg(
            F.min_by(F.struct(*value_columns, "seen"), "turn").alias("first"),
            (F.min("seen") != F.max("seen")).alias("known"),
            F.max("day").alias("last_day"),
        )
    )
    is_from_current_batch = (F.col("first.seen") == batch_time).alias("won")
    return state.select(
        *ITEM_KEY, "first.*", is_from_current_batch, "known", "last_day"
    ).drop("seen")


@dataclass(frozen=True)
class Winners:
    """The deduplicated `items` that become active in this batch."""

    items: DataFrame
    displace_others: bool
    last_statement_day: date | None

    @classmethod
    def of(cls, batch: DataFrame) -> "Winners":
        """Extract the newly active items from a batch of `deduplicate_arrivals` output."""
        has_replacements, last_day = batch.agg(
            F.bool_or(F.col("won") & F.col("known")),
            F.max(F.when(~is_system(), F.col("last_day"))),
        ).first()
        return cls(
            batch.filter("won").select(ARRIVAL_SCHEMA.names),
            bool(has_replacements),
            last_day,
        )


@dataclass(frozen=True)
class BatchChanges:
    """The changes a batch makes to a view's active items.

    `items` holds the inserted (`weight` 1) and retracted (-1) rows, and `days` their partitions.
    `kept` holds all active items after the batch is applied.
    """

    items: DataFrame
    days: set[str | None]
    kept: Table
    last_statement_day: date | None


class IncrementalView(StreamJob):
    """A streaming job that maintains its deduplicated items and a table derived from them."""

    output: TableSpec

    def __init__(self, books: Books, arrivals: DataFrame):
        super().__init__(books, deduplicate_arrivals(arrivals))

    def follow(self, changes: BatchChanges) -> list[Table]:
        """Apply `changes` and return the updated derived tables."""
        raise NotImplementedError

    def admit(self, items: DataFrame) -> DataFrame:
        """Filter the newly active items to those relevant to this view."""
        return items

    def own_table(self, spec: TableSpec) -> Table:
        return self.books.table(replace(spec, name=f"{self.name}_{spec.name}"))

    def process(self, batch: DataFrame) -> list[Table]:
        upserts = Winners.of(batch)
        existing = self.own_table(ACTIVE_ITEMS)
        superseded = schemas.empty_dataframe(self.books.spark, ARRIVAL_SCHEMA)
        days = set()
        if upserts.displace_others:
            superseded, days = existing.located(existing.rows_like(upserts.items))
        retained = existing.without(superseded, days)
        active = retained.appended(
            self.admit(upserts.items).hint("rebalance", "day"), self.name
        )
        added = active.apart_from(retained)
        deltas = added.read().withColumn(WEIGHT, F.lit(1))
        deltas = deltas.unionByName(superseded.withColumn(WEIGHT, F.lit(-1)))
        changes = BatchChanges(
            deltas, days | added.partitions, active, upserts.last_statement_day
        )
        return [active, *self.follow(changes)]

    def result(self) -> DataFrame:
        return self.books.table(self.output).read()
