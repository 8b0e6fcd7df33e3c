"""Greedy selection of spans that sum to a total, in rank order and using each row at most once.

In a high-volume line, nearly all candidate matches lose a row or their total to a better match, so
they are never all held in memory. Each group's task fetches a batch of the best candidates, assigns
their rows and searches the unassigned rows again until no match remains. The result is the same as
processing every match in rank order.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.functions.money import to_cents
from tieout.operators import spans
from tieout.operators.span_sums import KIND_COLUMNS
from tieout.operators.spans import (
    BURST,
    DURATION_BITS,
    PAIR,
    RUN,
    Line,
    TotalsIndex,
    bit_length,
)
from tieout.shipping import ship_library

# Initial and maximum number of matches fetched per search. These don't affect the result.
FIRST_MATCHES, MOST_MATCHES = 1 << 16, 1 << 19
MATCHES_PER_TURN = 1024
# Maximum number of hits cached between searches; the rest are recomputed.
KEPT_HITS = 1 << 22

# A rank packs the index of a match's chance in sorted order (high bits) with its duration (low bits).
_NO_RANK = np.iinfo(np.int64).max
_SELECTED_SPAN_SCHEMA = "cents long, first long, last long, rule string, chance double"


def select_best_spans(
    line: DataFrame,
    bursts: DataFrame,
    totals: DataFrame,
    chances: DataFrame,
    keys: Sequence[str],
    reach: int,
) -> DataFrame:
    """Select matches per group of `keys`; each uses its rows and one of its total's `statements`.

    Takes the inputs of `count_matching_spans`, plus a `chance` for each kind and looseness it found.
    Matches are ranked by lowest chance, then shortest duration. A total is dropped as ambiguous if
    more available matches tie on both than it has statements remaining.
    """
    spark = line.sparkSession
    chance_table = chances.toArrow()
    kinds = np.array(
        [chance_table[name].to_numpy() for name in (*KIND_COLUMNS, "looseness")]
    )
    distinct_chances, chance_idx = np.unique(
        chance_table["chance"].to_numpy(), return_inverse=True
    )
    cents = to_cents(F.col("amount")).alias("cents")
    cumulative_cents = to_cents(F.col("through"))
    combined = (
        line.select(*keys, "place", "time", cents, cumulative_cents.alias("through"))
        .unionByName(
            totals.select(*keys, cents, "statements"), allowMissingColumns=True
        )
        .unionByName(bursts.select(*keys, "first", "last"), allowMissingColumns=True)
    )
    schema = StructType(
        [*line.select(*keys).schema, *StructType.fromDDL(_SELECTED_SPAN_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def select_group_spans(group: pa.Table) -> pa.Table:
        group_line = Line(*_sorted_columns(group, "place", "time", "cents", "through"))
        burst_bounds = _sorted_columns(group, "first", "last")
        total_cents, statement_counts = _sorted_columns(group, "cents", "statements")
        ranks = np.full(spans.kind_table_shape(len(group_line), reach), _NO_RANK)
        in_bounds = kinds[0] < len(ranks)
        ranks[tuple(kinds[:, in_bounds])] = chance_idx[in_bounds] << DURATION_BITS
        selected = list(
            _select_matches(
                group_line, burst_bounds, total_cents, statement_counts, ranks, reach
            )
        )
        rank, total_idx, first, last, rule = (
            np.array(selected, np.int64).reshape(-1, 5).T
        )
        columns = [pa.repeat(group[key][0], len(selected)) for key in keys]
        columns += total_cents[total_idx], first, last, np.take(spans.RULES, rule)
        return pa.table(
            [*columns, distinct_chances[rank >> DURATION_BITS]], schema=arrow_schema
        )

    ship_library(spark)
    # Groups are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    repartitioned = combined.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(select_group_spans, schema)


def _sorted_columns(table: pa.Table, *names: str) -> np.ndarray:
    """Return the named columns sorted by the first, dropping rows where any of them is null."""
    non_null = table.select(names).drop_null().sort_by(names[0])
    return np.array([column.to_numpy() for column in non_null.columns], np.int64)


def _select_matches(
    line: Line,
    bursts: np.ndarray,
    totals: np.ndarray,
    left: np.ndarray,
    ranks: np.ndarray,
    reach: int,
) -> Iterator[list[int]]:
    """Yield each selected match as [rank, index in `totals`, first position, last position, rule]."""
    search = _SpanSearch(line, bursts, TotalsIndex(totals), ranks, reach)
    available = np.ones(len(line) + 1, bool)
    batch_size = FIRST_MATCHES
    finished = False
    while not finished and left.any() and available[1:].any():
        # Fetch more matches than any total has statements, so every search makes progress.
        batch_size = max(batch_size, left.max() + 1)
        matches = search.best(available, left > 0, batch_size)
        finished = len(matches) < batch_size
        if not finished:
            # Trailing ties may continue past this batch, so defer them unless they fill it.
            tie_count = (matches[:, :2] == matches[-1, :2]).all(axis=1).sum()
            if tie_count < batch_size:
                matches = matches[:-tie_count]
        yield from _assign_greedily(matches, available, left)
        batch_size = min(2 * batch_size, MOST_MATCHES)


class _SpanSearch:
    """Best-first search for a line's matches, visiting patch pairs by their lower bound on rank."""

    def __init__(
        self,
        line: Line,
        bursts: np.ndarray,
        totals: TotalsIndex,
        ranks: np.ndarray,
        reach: int,
    ):
        self.bursts = bursts
        self.totals = totals
        self.ranks = ranks
        self.reach = reach
        self.patches = line.patches()
        self.parts = sorted(
            (lower_bound, roundness, first_patch, last_patch, rule)
            for first_patch, last_patch in combinations_with_replacement(
                range(len(self.patches)), 2
            )
            for rule in (PAIR, RUN)
            for roundness, lower_bound in enumerate(
                self._floors(first_patch, last_patch, rule).tolist()
            )
        )
        self.known, self.room = {}, KEPT_HITS

    def best(self, available: np.ndarray, is_open: np.ndarray, size: int) -> np.ndarray:
        """Return the top `size` matches by rank and total, among `available` rows and open totals."""
        patches = [patch.among(available) for patch in self.patches]
        assigned_cumsum = np.cumsum(~available)
        open_by_roundness = [
            is_open & (self.totals.roundness == level)
            for level in range(len(spans.ROUNDNESS_STEPS))
        ]
        candidates = [np.empty((0, 5), np.int64)]
        count = 0
        cutoff_rank = _NO_RANK - 1
        cutoff_total = 0
        for lower_bound, roundness, first_patch, last_patch, rule in self.parts:
            if lower_bound > cutoff_rank:
                break
            hits = self._hits(first_patch, last_patch, rule)
            if not (hits := hits[:, open_by_roundness[roundness][hits[2]]]).size:
                continue
            first, last, total_idx, duration = spans.matches(
                patches[first_patch], patches[last_patch], rule, hits
            )
            width, rules = spans.classify_spans(
                rule, first, last, self.bursts, self.reach
            )
            rank = self.ranks[width, rules, roundness, bit_length(duration)] | duration
            is_candidate = rank < cutoff_rank + (total_idx < cutoff_total)
            if rule == RUN:
                is_candidate &= assigned_cumsum[first - 1] == assigned_cumsum[last]
            candidate_idx = np.flatnonzero(is_candidate)
            candidates.append(
                np.column_stack(
                    [
                        column[candidate_idx]
                        for column in (rank, total_idx, first, last, rules)
                    ]
                )
            )
            if (count := count + len(candidate_idx)) >= 2 * size:
                candidates = [_top_matches(candidates, size)]
                count = size
                cutoff_rank, cutoff_total = candidates[0][-1, :2]
        matches = _top_matches(candidates, size)
        return matches[np.lexsort((matches[:, 1], matches[:, 0]))]

    def _floors(self, patch_idx: int, other: int, rule: int) -> np.ndarray:
        """Return a lower bound on the rank of spans between two patches, per roundness level."""
        widths, durations = spans.span_bounds(
            self.patches[patch_idx], self.patches[other]
        )
        min_class, max_class = spans.width_class(widths, self.reach)
        min_looseness, max_looseness = bit_length(durations)
        min_ranks = self.ranks[min_class : max_class + 1, rule].min(axis=0)
        if rule == RUN:
            min_ranks = np.minimum(min_ranks, self.ranks[0, BURST])
        min_durations = np.maximum(1 << np.arange(DURATION_BITS + 1) >> 1, durations[0])
        return (min_ranks | min_durations)[:, min_looseness : max_looseness + 1].min(
            axis=1
        )

    def _hits(self, patch_idx: int, other: int, rule: int) -> np.ndarray:
        if (patch_idx, other, rule) in self.known:
            return self.known[patch_idx, other, rule]
        hits = self.totals.hits(
            self.patches[patch_idx], self.patches[other], rule
        ).astype(np.int32)
        if hits.shape[1] <= self.room:
            self.known[patch_idx, other, rule] = hits
            self.room -= hits.shape[1]
        return hits


def _top_matches(parts: list[np.ndarray], size: int) -> np.ndarray:
    """Return the top `size` matches by rank and total. If truncated, the worst one kept is last."""
    matches = np.concatenate(parts)
    if len(matches) <= size:
        return matches
    cutoff_rank = np.partition(matches[:, 0], size - 1)[size - 1]
    better, tied = (
        np.flatnonzero(compare(matches[:, 0], cutoff_rank))
        for compare in (np.less, np.equal)
    )
    return matches.take(
        np.append(better, tied[matches[tied, 1].argsort()])[:size], axis=0
    )


def _assign_greedily(
    matches: np.ndarray, available: np.ndarray, left: np.ndarray
) -> Iterator[list[int]]:
    """Yield the sorted matches whose rows are `available` and whose total has statements `left`.

    Updates `available` and `left` in place.
    """

    def row_slice(match: list[int]) -> slice:
        first, last, rule = match[2:]
        return slice(first, last + 1, last - first if rule == PAIR else 1)

    def iter_candidates() -> Iterator[list[int]]:
        for offset in range(0, len(matches), MATCHES_PER_TURN):
            batch = matches[offset : offset + MATCHES_PER_TURN]
            yield from batch[
                (left[batch[:, 1]] > 0)
                & available[batch[:, 2]]
                & available[batch[:, 3]]
            ].tolist()

    for (_, total_idx), ties in groupby(iter_candidates(), itemgetter(0, 1)):
        available_ties = (match for match in ties if available[row_slice(match)].all())
        candidates = sorted(islice(available_ties, left[total_idx] + 1))
        if len(candidates) > left[total_idx]:
            left[total_idx] = 0
            continue
        for match in candidates:
            if available[row_slice(match)].all():
                available[row_slice(match)] = False
                left[total_idx] -= 1
                yield match
