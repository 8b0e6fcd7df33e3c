"""Streaming matching.

A new row can change any pair in its match group but none outside it, so each batch recomputes only
the affected groups. It reads only their day partitions, and rewrites one only to remove rows.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import AffectedKeys, prefilter_by_keys
from tieout.plans.items import (
    CROSS_FILE_KEYS,
    all_items,
    open_transactions,
    build_pairs,
)
from tieout.schemas import (
    MATCH_GROUPS,
    DAY,
    ITEMS,
    MONEY,
    RECONCILIATION_MAP,
    TEXT,
    schema,
)
from tieout.sources.books import Books
from tieout.sources.table import Table, TableSpec
from tieout.streaming.arrivals import (
    BatchChanges,
    IncrementalView,
    bank_arrivals,
    system_arrivals,
)


def _get_affected_cells(changes: BatchChanges) -> AffectedKeys:
    return AffectedKeys(changes.items, ["day", "file"], finer=["type", "amount"])


class LivePairs(IncrementalView):
    """Maintains the exact matches across all rows received on the system and bank feeds."""

    name = "live_pairs"
    output = TableSpec(
        name, schema(*RECONCILIATION_MAP, *MATCH_GROUPS), ["trxid"], "day"
    )

    def __init__(self, books: Books, system_feed: DataFrame, bank_feed: DataFrame):
        super().__init__(
            books, system_arrivals(system_feed).unionByName(bank_arrivals(bank_feed))
        )

    def follow(self, changes: BatchChanges) -> list[Table]:
        pairs = self.books.table(self.output)
        affected_keys = _get_affected_cells(changes)
        items = affected_keys.rows_of(changes.kept.holding(changes.days).read())
        old_rows = affected_keys.rows_of(pairs.holding(changes.days).read())
        return [pairs.restated(old_rows, build_pairs(items), self.name)]


class OverdueAlerts(IncrementalView):
    """Flags open transactions more than `grace_days` older than the as-of (latest statement) date.

    Alerts are stored without their age, so advancing the as-of date only adds newly overdue days.
    """

    name = "overdue_alerts"
    output = TableSpec(
        name, schema(*schema(trxid=TEXT), *MATCH_GROUPS), ["trxid"], "day"
    )

    def __init__(
        self,
        books: Books,
        system_feed: DataFrame,
        bank_feed: DataFrame,
        grace_days: int = 3,
    ):
        super().__init__(
            books, system_arrivals(system_feed).unionByName(bank_arrivals(bank_feed))
        )
        self.grace_days = grace_days

    def follow(self, changes: BatchChanges) -> list[Table]:
        alerts = self.books.table(self.output)
        active = changes.kept
        latest_day = (
            changes.last_statement_day and changes.last_statement_day.isoformat()
        )
        as_of_date = max(filter(None, [alerts.note, latest_day]), default=None)
        days = active.partitions | changes.days
        prev_overdue_days = self._due(days, alerts.note)
        newly_overdue = active.holding(
            self._due(days, as_of_date) - prev_overdue_days
        ).read()
        affected_keys = _get_affected_cells(changes)
        items = affected_keys.rows_of(
            active.holding(prev_overdue_days & changes.days).read()
        ).union(newly_overdue)
        new_rows = open_transactions(items).withColumnRenamed("id", "trxid")
        old_rows = affected_keys.rows_of(alerts.holding(changes.days).read())
        return [
            replace(alerts.restated(old_rows, new_rows, self.name), note=as_of_date)
        ]

    def _due(self, days: set[str | None], as_of_date: str | None) -> set[str]:
        if as_of_date is None:
            return set()
        cutoff_date = date.fromisoformat(as_of_date) - timedelta(days=self.grace_days)
        return {day for day in days if day and day < cutoff_date.isoformat()}

    def result(self) -> DataFrame:
        alerts = self.books.table(self.output)
        days_open = F.datediff(F.lit(alerts.note).cast(DAY), "day").alias("days_open")
        return alerts.read().select("trxid", "amount", "day", days_open)


class OpenItemClearing(IncrementalView):
    """Matches late statement rows to the transactions that were open when the job first ran.

    Matching ignores files. Within each day, type and amount, the lowest open `trxid` is matched to
    the first row in import order whose identifier is not already in the bank table.
    """

    name = "cleared_items"
    output = TableSpec(
        name,
        schema(
            *RECONCILIATION_MAP, day=DAY, type=TEXT, amount=MONEY, reconcilefile=TEXT
        ),
        ["trxid"],
        "day",
    )
    waiting = TableSpec("waiting", ITEMS, ["id"], "day")

    def __init__(self, books: Books, bank_feed: DataFrame):
        super().__init__(books, bank_arrivals(bank_feed))
        self.system, self.bank = books.system, books.bank

    def admit(self, items: DataFrame) -> DataFrame:
        stored_ids = self.bank.select(F.col("uniqueidentifier").alias("id"))
        return items.join(
            prefilter_by_keys(stored_ids, items, ["id"]), "id", "left_anti"
        )

    def follow(self, changes: BatchChanges) -> list[Table]:
        open_snapshot, cleared = self.own_table(self.waiting), self.books.table(
            self.output
        )
        if open_snapshot.version == 0:
            open_items = open_transactions(all_items(self.system, self.bank))
            open_snapshot = open_snapshot.appended(open_items.hint("rebalance", "day"))
        affected_keys = AffectedKeys(changes.items, ["day"], finer=["type", "amount"])
        bank_rows, open_rows, old_rows = (
            table.holding(changes.days).read()
            for table in (changes.kept, open_snapshot, cleared)
        )
        items = bank_rows.unionByName(open_rows, allowMissingColumns=True)
        pairs = build_pairs(
            affected_keys.rows_of(items), ["file"], CROSS_FILE_KEYS, ["turn", "id"]
        )
        new_rows = pairs.withColumnRenamed("partner_file", "reconcilefile")
        return [
            open_snapshot,
            cleared.restated(affected_keys.rows_of(old_rows), new_rows, self.name),
        ]

    def result(self) -> DataFrame:
        return super().result().drop("type")
