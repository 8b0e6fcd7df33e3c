"""Incremental totals. Each batch adds its deltas to the stored sums without rereading old items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import sum_or_zero
from tieout.functions.times import truncate_to_hour
from tieout.operators.joins import AffectedKeys
from tieout.plans.items import MATCH_KEYS, is_system
from tieout.plans.summary import summarize_match_groups
from tieout.schemas import (
    MATCH_GROUPS,
    COUNT,
    CREDIT,
    DAY,
    DEBIT,
    SUMMARY,
    TEXT,
    TIME,
    TOTAL,
    schema,
)
from tieout.sources.books import Books
from tieout.sources.table import WEIGHT, Table, TableSpec
from tieout.streaming.arrivals import (
    BatchChanges,
    IncrementalView,
    bank_arrivals,
    system_arrivals,
)


class HourlyTotals(IncrementalView):
    """Maintains hourly control totals, counting each transaction once even if it is redelivered."""

    name = "hourly_totals"
    output = TableSpec(
        name,
        schema(
            hour_start=TIME,
            transactions=COUNT,
            debit_amount=TOTAL,
            credit_amount=TOTAL,
            other_rows=COUNT,
        ),
        key=["hour_start"],
        partition_by="trunc(hour_start, 'month')",
    )

    def __init__(self, books: Books, system_feed: DataFrame):
        super().__init__(books, system_arrivals(system_feed))

    def follow(self, changes: BatchChanges) -> list[Table]:
        transaction_type = F.col("type")
        weight = F.col(WEIGHT)
        deltas = changes.items.filter(F.col("transactiontime").isNotNull()).select(
            truncate_to_hour(F.col("transactiontime")).alias("hour_start"),
            weight.alias("transactions"),
            F.when(transaction_type == DEBIT, F.col("amount") * weight).alias(
                "debit_amount"
            ),
            F.when(transaction_type == CREDIT, F.col("amount") * weight).alias(
                "credit_amount"
            ),
            F.when(transaction_type.isin(DEBIT, CREDIT), 0)
            .otherwise(weight)
            .alias("other_rows"),
        )
        totals = self.books.table(self.output)
        affected = totals.holding(_get_month_starts(changes.days))
        return [
            totals.restated(
                *_apply_deltas(affected, deltas, "transactions > 0"), self.name
            )
        ]


class DailySummary(IncrementalView):
    """Maintains the six summary metrics per system file and day from running match group counts."""

    name = "daily_summary"
    output = TableSpec(
        name,
        schema(*schema(filename=TEXT, day=DAY), *SUMMARY),
        key=["day", "filename"],
        partition_by="trunc(day, 'month')",
    )
    cells = TableSpec(
        "cells",
        schema(*MATCH_GROUPS, system_rows=COUNT, bank_rows=COUNT),
        key=["day", "file", "type", "amount"],
        partition_by="day",
    )

    def __init__(self, books: Books, system_feed: DataFrame, bank_feed: DataFrame):
        super().__init__(
            books, system_arrivals(system_feed).unionByName(bank_arrivals(bank_feed))
        )

    def follow(self, changes: BatchChanges) -> list[Table]:
        groups = self.own_table(self.cells)
        summary = self.books.table(self.output)
        deltas = changes.items.filter(F.col("day").isNotNull()).select(
            *MATCH_KEYS,
            F.when(is_system(), F.col(WEIGHT)).alias("system_rows"),
            F.when(~is_system(), F.col(WEIGHT)).alias("bank_rows"),
        )
        counts = _apply_deltas(
            groups.holding(changes.days), deltas, "system_rows + bank_rows > 0"
        )
        groups = groups.restated(*counts, self.name)

        affected_keys = AffectedKeys(deltas, ["day", "file"])
        stored = summary.holding(_get_month_starts(changes.days))
        old_rows = affected_keys.rows_of(
            stored.read().withColumn("file", F.col("filename"))
        )
        group_counts = affected_keys.rows_of(groups.holding(changes.days).read())
        new_rows = summarize_match_groups(group_counts, self.output.key)
        return [groups, summary.restated(old_rows, new_rows, self.name)]


def _get_month_starts(days: set[str | None]) -> set[str]:
    return {f"{day[:-2]}01" for day in days if day}


def _apply_deltas(
    table: Table, deltas: DataFrame, predicate: str
) -> tuple[DataFrame, DataFrame]:
    """Add `deltas` by key. Return the affected old rows and the new rows satisfying `predicate`."""
    key = table.spec.key
    columns = table.spec.schema.names
    sums = [sum_or_zero(F.col(name)).alias(name) for name in columns if name not in key]
    old_rows = AffectedKeys(deltas, key[:1], finer=key[1:]).rows_of(table.read())
    return old_rows, old_rows.unionByName(deltas).groupBy(*key).agg(*sums).filter(
        predicate
    )
