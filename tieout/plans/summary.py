"""The six summary metrics of a reconciliation, for one or more runs.

The metrics cover system rows only: `processed`, `matched`, `unmatched`, the amounts `sum_all` and
`sum_matched` (null if there is nothing to sum), and their difference `total_discrepancies`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.times import parse_day
from tieout.operators.joins import AffectedKeys
from tieout.plans.items import (
    all_items,
    match_group_sizes,
    is_system,
    match_group_pair_count,
)
from tieout.schemas import SUMMARY, TEXT, TOTAL
from tieout.scope import latest_file

# Display label of each metric, in print order.
LABELS = {
    "processed": "Total number of transactions processed",
    "matched": "Total number of matched transactions",
    "unmatched": "Total number of unmatched transactions",
    "sum_all": "Sum amount all transactions",
    "sum_matched": "Sum amount matched transactions",
    "total_discrepancies": "Total discrepancies",
}

# The grouping id of each level: a set bit marks a rolled-up column.
ROLLUP_LEVELS = {"type": 0b000, "day": 0b001, "file": 0b011, "total": 0b111}


def summarize_items(items: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the summary metrics, overall or grouped by any of `filename`, `day` and `type`."""
    return summarize_match_groups(match_group_sizes(items), group_cols)


def summarize_match_groups(
    match_groups: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the same metrics as `summarize_items` from the output of `match_group_sizes`."""
    amount = F.col("amount")
    row_count = F.col("system_rows")
    pair_count = match_group_pair_count()
    group_metrics = match_groups.filter(row_count > 0).select(
        F.col("file").alias("filename"),
        "day",
        "type",
        row_count.alias("processed"),
        pair_count.alias("matched"),
        (amount * row_count).cast(TOTAL).alias("sum_all"),
        F.when(pair_count > 0, amount * pair_count).cast(TOTAL).alias("sum_matched"),
    )
    return group_metrics.groupBy(*group_cols).agg(*_metrics_from_match_groups())


def metrics_from_partners() -> list[Column]:
    """Return the summary metrics as aggregates over items that already have a `partner_id`."""
    is_matched = is_system() & F.isnotnull("partner_id")
    sums = (
        F.sum(F.when(condition, F.col("amount")))
        for condition in (is_system(), is_matched)
    )
    return _summary_metrics(F.count_if(is_system()), F.count_if(is_matched), *sums)


def _metrics_from_match_groups() -> list[Column]:
    processed, matched = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("processed", "matched")
    )
    return _summary_metrics(processed, matched, F.sum("sum_all"), F.sum("sum_matched"))


def _summary_metrics(
    processed: Column, matched: Column, sum_all: Column, sum_matched: Column
) -> list[Column]:
    values = [
        processed,
        matched,
        processed - matched,
        sum_all,
        sum_matched,
        sum_all - sum_matched,
    ]
    return [
        value.cast(field.dataType).alias(field.name)
        for value, field in zip(values, SUMMARY)
    ]


def labelled(summary: DataFrame) -> DataFrame:
    """Unpivot a one-row summary into six rows of `position`, `label` and `value`."""
    metric_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            F.col(name).cast(TOTAL).alias("value"),
        )
        for position, (name, label) in enumerate(LABELS.items(), start=1)
    ]
    return summary.select(F.inline(F.array(*metric_structs)))


def rollup(items: DataFrame) -> DataFrame:
    """Roll up the metrics by file, day and type; `level` marks subtotals and the grand total."""
    group_cols = ["filename", "day", "type"]
    # A rollup of empty input has no grand total, so add a placeholder row and drop its groups.
    placeholder = items.sparkSession.range(1).select(
        F.lit(None).cast(TEXT).alias("filename")
    )
    detail = summarize_items(items, group_cols).unionByName(
        placeholder, allowMissingColumns=True
    )
    levels = (
        F.when(F.grouping_id() == bitmask, name)
        for name, bitmask in ROLLUP_LEVELS.items()
    )
    totals = detail.rollup(*group_cols).agg(
        F.coalesce(*levels).alias("level"), *_metrics_from_match_groups()
    )
    is_nonempty_or_total = (F.col("processed") > 0) | (F.col("level") == "total")
    return totals.filter(is_nonempty_or_total).select(
        "level", *group_cols, *SUMMARY.names
    )


def summarize_requests(
    requests: DataFrame, system: DataFrame, bank: DataFrame
) -> DataFrame:
    """Validate and summarize each request (raw `filename`, `fromdate` and `todate` strings).

    A null `filename` defaults to the latest file. Match groups never span days, so each requested
    file is pre-aggregated by day, and each request sums the days in its range.
    """
    from_date = parse_day(F.col("fromdate"))
    to_date = parse_day(F.col("todate"))
    parsed = requests.select(
        "request_id",
        (from_date.isNotNull() & to_date.isNotNull()).alias("valid"),
        F.coalesce("filename", F.lit(latest_file(system))).alias("filename"),
        from_date.alias("first"),
        to_date.alias("last"),
    )
    files = AffectedKeys(
        parsed.filter("valid").withColumnRenamed("filename", "file"), ["file"]
    )
    daily = summarize_items(files.rows_of(all_items(system, bank)), ["filename", "day"])
    in_range = F.col("day").between(F.col("first"), F.col("last"))
    join_condition = (F.col("filename") == F.col("file")) & in_range
    request_cols = ["request_id", "valid", "filename"]
    return (
        parsed.join(daily.withColumnRenamed("filename", "file"), join_condition, "left")
        .groupBy(*request_cols)
        .agg(*_metrics_from_match_groups())
        .select(
            *request_cols,
            *(F.when(F.col("valid"), F.col(n)).alias(n) for n in SUMMARY.names)
        )
    )
