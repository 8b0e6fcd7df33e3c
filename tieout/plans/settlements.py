"""Detect batch settlements: statement rows that settle several transactions at once.

On a high-volume day, nearly any total is the sum of some subset of the amounts, so a matching sum
is not enough. A batch's transactions must also have been booked together. With the open
transactions of each day and type sorted by time, the candidates are:

* 'pair': any two transactions, at any distance;
* 'run': three or more consecutive transactions, with no upper limit;
* 'burst': a long run separated from its neighbours by longer time gaps.

Every candidate is compared with the day's statement totals, so the pair search is quadratic in a
day's open transactions. Some candidates match a total by coincidence, especially for round amounts.
The expected number of these false positives is estimated from the density of the totals. A batch's
`chance` is that number as a fraction of all matches of its kind that are at least as close in time.
A first pass counts matches for this estimate and a second searches them best first; only the
selected batches are emitted as rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.span_choice import select_best_spans
from tieout.operators.span_sums import KIND_COLUMNS, count_matching_spans
from tieout.operators.windows import (
    with_window_aggregates,
    overall,
    position,
    preceding,
    running,
)
from tieout.plans.items import CROSS_FILE_KEYS, is_system, open_items, build_pairs
from tieout.schemas import MONEY, SYSTEM, TIME
from tieout.sources.scratch import materialize, stores_only_result

GROUP_KEYS = ["day", "type"]
# Time gaps that can delimit a burst, in microseconds: from one millisecond to over four hours.
GAP_THRESHOLDS = [1000 * 4**step for step in range(13)]
POSITIONS_PER_BLOCK = 4096


@stores_only_result
def batch_settlements(items: DataFrame, reach: int, max_chance: float) -> DataFrame:
    """Return one row per batched transaction, with the statement row equal to the batch's sum.

    Only positive amounts are considered. Batches with a `chance` above `max_chance` are flagged
    `doubtful`. When batches compete for a transaction or statement row, the lower chance takes
    priority, then the shorter duration. A total stays open if more batches tie on both criteria
    than it has statement rows.

    `reach` doesn't limit the search. Up to `reach` positions, each distance between a batch's first
    and last row is a separate kind with its own chance; larger distances are grouped into buckets
    that double in size.
    """
    if reach < 1:
        raise ValueError("the reach must be at least 1")
    eligible = items.filter(F.col("amount") > 0).dropna(subset=GROUP_KEYS)
    open_rows = materialize(open_items(eligible).drop("file", "bank"))
    sequenced = _sequence_transactions(open_rows.filter(is_system()))
    statements = open_rows.filter(~is_system())

    selected_batches = materialize(_select_batches(sequenced, statements, reach))
    batches = materialize(_with_statements(selected_batches, statements))
    return (
        _places(batches)
        .join(sequenced, [*GROUP_KEYS, "place"])
        .select(
            "uniqueidentifier",
            F.col("id").alias("trxid"),
            *GROUP_KEYS,
            "bank_amount",
            F.col("amount").alias("system_amount"),
            "parts",
            "rule",
            "chance",
            (F.col("chance") > max_chance).alias("doubtful"),
        )
    )


def _sequence_transactions(transactions: DataFrame) -> DataFrame:
    """Add each row's position by time (`place`), running sum (`through`) and prior gap (`pause`)."""
    time_of_day = F.timestamp_diff(
        "microsecond", F.col("day").cast(TIME), "transactiontime"
    ).alias("time")
    sequenced = with_window_aggregates(
        transactions.select(*GROUP_KEYS, "id", "amount", time_of_day),
        GROUP_KEYS,
        ["time", "id"],
        place=position(),
        places=overall(F.sum, F.lit(1)),
        through=running(F.sum, F.col("amount")),
        previous_time=preceding(F.max, F.col("time")),
    )
    return materialize(
        sequenced.withColumn("pause", F.col("time") - F.col("previous_time"))
    )


def _detect_bursts(sequenced: DataFrame, reach: int) -> DataFrame:
    """Sessionize the transactions into bursts at each of GAP_THRESHOLDS.

    A burst ends before a row whose gap exceeds the threshold, or at the group's last row.
    """
    row_position = F.col("place")
    boundaries = {
        f"_{threshold}": F.coalesce(F.col("pause") > threshold, F.lit(True))
        for threshold in GAP_THRESHOLDS
    }
    burst_starts = {
        name: preceding(F.max, F.when(is_boundary, row_position))
        for name, is_boundary in boundaries.items()
    }
    last_position = F.when(row_position == F.col("places"), row_position)
    spans = (
        F.struct(
            F.col(name).alias("first"),
            F.when(is_boundary, row_position - 1)
            .otherwise(last_position)
            .alias("last"),
        )
        for name, is_boundary in boundaries.items()
    )
    return (
        with_window_aggregates(sequenced, GROUP_KEYS, ["place"], **burst_starts)
        .select(*GROUP_KEYS, F.inline(F.array_distinct(F.array(*spans))))
        .filter(F.col("last") - F.col("first") > reach)
    )


def _estimate_probabilities(match_counts: DataFrame) -> DataFrame:
    """Estimate the false-match probability (`chance`) for each kind and `looseness` with a match."""
    cumulative_window = Window.partitionBy(KIND_COLUMNS).orderBy("looseness")
    cumulative_sums = (
        F.sum(name).over(cumulative_window).cast("double")
        for name in ("by_accident", "found")
    )
    scored = match_counts.withColumn(
        "chance", F.least(F.try_divide(*cumulative_sums), F.lit(1.0))
    )
    return scored.filter("found > 0").select(*KIND_COLUMNS, "looseness", "chance")


def _select_batches(
    sequenced: DataFrame, statements: DataFrame, reach: int
) -> DataFrame:
    """Select the best non-conflicting batches summing to a statement amount, with their `chance`."""
    totals = materialize(
        statements.groupBy(CROSS_FILE_KEYS).agg(F.count("*").alias("statements"))
    )
    bursts = materialize(_detect_bursts(sequenced, reach))
    probabilities = _estimate_probabilities(
        count_matching_spans(sequenced, bursts, totals, GROUP_KEYS, reach)
    )
    selected = select_best_spans(
        sequenced, bursts, totals, probabilities, GROUP_KEYS, reach
    )
    amount = (F.col("cents").cast("decimal(19,0)") / 100).cast(MONEY)
    return selected.withColumn("amount", amount).drop("cents")


def _with_statements(selected_batches: DataFrame, statements: DataFrame) -> DataFrame:
    """Match each batch to a statement row whose amount equals the batch's sum."""
    batch_items = selected_batches.withColumns(
        {"side": F.lit(SYSTEM), "id": F.concat_ws(" ", "first", "last", "rule")}
    )
    combined = batch_items.unionByName(statements, allowMissingColumns=True)
    batch_size = F.when(F.col("rule") == "pair", 2).otherwise(
        F.col("last") - F.col("first") + 1
    )
    return build_pairs(combined, keys=CROSS_FILE_KEYS).select(
        *GROUP_KEYS,
        "first",
        "last",
        "rule",
        "chance",
        "uniqueidentifier",
        F.col("amount").alias("bank_amount"),
        batch_size.alias("parts"),
    )


def _places(batches: DataFrame) -> DataFrame:
    """Explode batches to one row per position (`place`): a pair's two ends, or a run in blocks."""
    first = F.col("first")
    last = F.col("last")
    block_start = F.col("start")
    is_pair = F.col("rule") == "pair"
    step = F.when(is_pair, last - first).otherwise(POSITIONS_PER_BLOCK)
    blocks = batches.withColumn("start", F.explode(F.sequence(first, last, step)))
    block_end = F.when(is_pair, block_start).otherwise(
        F.least(block_start + POSITIONS_PER_BLOCK - 1, last)
    )
    return blocks.withColumn("place", F.explode(F.sequence(block_start, block_end)))
