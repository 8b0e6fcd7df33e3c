"""NumPy helpers for matching spans of a line (an ordered sequence of amounts) against totals.

A span is defined by its first and last row. A 'pair' sums only those two rows; a 'run' or 'burst'
sums every row from first to last. In both cases the sum decomposes into a *head*, which depends
only on the first row, plus a *tail*, which depends only on the last.
"""

from copy import copy
from dataclasses import dataclass

import numpy as np
import pandas as pd

RULES = ("burst", "pair", "run")
BURST, PAIR, RUN = range(len(RULES))
# A sum's roundness is the index of the largest of these steps, in cents, that divides it.
ROUNDNESS_STEPS = np.array([1, 100, 100_000])
# A span's looseness is the bit length of its duration in microseconds.
DURATION_BITS = 40
# Rows per patch. Spans are searched one pair of patches at a time.
PLACES_PER_PATCH = 1024
# Rows per batch, chosen so that their sums fit in the CPU cache.
ROWS_PER_STRIP = 64


@dataclass(frozen=True)
class Line:
    """Rows sorted by position (`place`), with `time`, `cents` and cumulative sum (`through`)."""

    place: np.ndarray
    time: np.ndarray
    cents: np.ndarray
    through: np.ndarray

    def __len__(self) -> int:
        return len(self.place)

    def __getitem__(self, index: slice | np.ndarray) -> "Line":
        return Line(
            self.place[index], self.time[index], self.cents[index], self.through[index]
        )

    def heads(self, rule: int) -> np.ndarray:
        return self.cents if rule == PAIR else self.cents - self.through

    def tails(self, rule: int) -> np.ndarray:
        return self.cents if rule == PAIR else self.through

    def patches(self) -> list["Patch"]:
        starts = range(0, len(self), PLACES_PER_PATCH)
        return [Patch(self[start : start + PLACES_PER_PATCH]) for start in starts]


class Patch:
    """A chunk of consecutive `rows`, with their distinct `amounts` and counts (`copies`)."""

    def __init__(self, rows: Line):
        self.rows = rows
        self.by_amount = rows.cents.argsort()
        self.amounts, self.copies = np.unique(rows.cents, return_counts=True)
        self.starts, self.index = self.copies.cumsum() - self.copies, pd.Index(
            self.amounts
        )
        self.roundness = roundness(self.amounts)

    def among(self, available: np.ndarray) -> "Patch":
        """Return a copy with the same `amounts` that counts and indexes only `available` rows."""
        filtered = copy(self)
        is_available = available[self.rows.place[self.by_amount]]
        filtered.by_amount = self.by_amount[is_available]
        filtered.copies = np.add.reduceat(is_available, self.starts, dtype=np.int64)
        filtered.starts = filtered.copies.cumsum() - filtered.copies
        return filtered

    def rows_of(self, amount_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all rows with the given amounts, as (index into `amount_idx`, row index) arrays."""
        input_idx, sorted_idx = _expand_ranges(
            self.starts[amount_idx], self.copies[amount_idx]
        )
        return input_idx, self.by_amount[sorted_idx]


class TotalsIndex:
    """Distinct totals in ascending `cents`, with a modulo prefilter that rejects most other sums."""

    def __init__(self, cents: np.ndarray):
        self.cents = cents
        self.roundness = roundness(cents)
        self.index = pd.Index(cents)
        # The modulus is coprime with 10, so round sums are distributed as evenly as any others.
        self.modulus = 100 * len(cents) + 1009
        sieve = np.zeros(self.modulus, bool)
        sieve[cents % self.modulus] = True
        self.sieve = np.tile(sieve, 2)
        self.remainders = [
            (np.sort(cents % step), (cents % step).argsort())
            for step in ROUNDNESS_STEPS
        ]

    def hits(self, first_patch: Patch, last_patch: Patch, rule: int) -> np.ndarray:
        """Find sums that equal a total, as indices into `first_patch`, `last_patch` and the totals.

        Pairs are searched over distinct amounts, so their indices refer to amounts, not rows.
        """
        if rule == RUN:
            return self._runs(first_patch.rows.heads(RUN), last_patch.rows.tails(RUN))
        results = []
        for level in range(len(ROUNDNESS_STEPS)):
            first_at_level, last_at_level = (
                np.flatnonzero(patch.roundness == level)
                for patch in (first_patch, last_patch)
            )
            first, last, total_idx = self._sums(
                first_patch.amounts[first_at_level], last_patch.amounts[last_at_level]
            )
            results.append((first_at_level[first], last_at_level[last], total_idx))
            if level + 1 < len(ROUNDNESS_STEPS):
                first, last, total_idx = self._with_rounder(
                    first_patch.amounts[first_at_level], last_patch, level + 1
                )
                results.append((first_at_level[first], last, total_idx))
                last, first, total_idx = self._with_rounder(
                    last_patch.amounts[last_at_level], first_patch, level + 1
                )
                results.append((first, last_at_level[last], total_idx))
        return np.concatenate(results, axis=1)

    def _sums(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Check every head + tail combination against the totals."""
        head_remainders = heads % self.modulus
        tail_remainders = tails % self.modulus
        is_candidate = np.empty((len(head_remainders), len(tail_remainders)), bool)
        for offset in range(0, len(head_remainders), ROWS_PER_STRIP):
            batch = slice(offset, offset + ROWS_PER_STRIP)
            self.sieve.take(
                head_remainders[batch, None] + tail_remainders,
                mode="wrap",
                out=is_candidate[batch],
            )
        first, last = np.divmod(np.flatnonzero(is_candidate), len(tails))
        total_idx = self.index.get_indexer(heads[first] + tails[last])
        return np.compress(total_idx >= 0, [first, last, total_idx], axis=1)

    def _with_rounder(
        self, amounts: np.ndarray, patch: Patch, level: int
    ) -> np.ndarray:
        """Find hits that pair `amounts` with patch amounts whose roundness is at least `level`.

        Adding such an amount preserves the remainder, so only totals with that remainder can match.
        """
        round_idx = np.flatnonzero(patch.roundness >= level)
        step = ROUNDNESS_STEPS[level]
        remainders, total_order = self.remainders[level]
        start, stop = (
            remainders.searchsorted(amounts % step, side) for side in ("left", "right")
        )
        if 4 * (stop - start).sum() >= len(amounts) * len(round_idx):
            amount_idx, partner_idx, total_idx = self._sums(
                amounts, patch.amounts[round_idx]
            )
            return np.array([amount_idx, round_idx[partner_idx], total_idx])
        amount_idx, sorted_idx = _expand_ranges(start, stop - start)
        partner_idx = patch.index.get_indexer(
            self.cents[total_order[sorted_idx]] - amounts[amount_idx]
        )
        matched = np.flatnonzero(partner_idx >= 0)
        return np.array(
            [
                amount_idx[matched],
                partner_idx[matched],
                total_order[sorted_idx[matched]],
            ]
        )

    def _runs(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Find runs that sum to a total, using binary search when few totals are in range.

        That is typical for long runs, whose sums exceed most totals. When many totals are in
        range, the input is halved recursively until it is small.
        """
        low, high = self.cents.searchsorted(
            [heads[-1] + tails[0], heads[0] + tails[-1] + 1]
        )
        if low == high:
            return np.empty((3, 0), np.int64)
        if 64 * (high - low) <= len(tails):
            target_tails = self.cents[low:high, None] - heads
            tail_idx = tails.searchsorted(target_tails)
            total_idx, first = np.nonzero(
                tails.take(tail_idx, mode="clip") == target_tails
            )
            return np.array([first, tail_idx[total_idx, first], low + total_idx])
        mid = max(len(heads), len(tails)) // 2
        if mid <= ROWS_PER_STRIP:
            return self._sums(heads, tails)
        if len(heads) > len(tails):
            left_hits = self._runs(heads[:mid], tails)
            right_hits = self._runs(heads[mid:], tails)
            right_hits[0] += mid
        else:
            left_hits = self._runs(heads, tails[:mid])
            right_hits = self._runs(heads, tails[mid:])
            right_hits[1] += mid
        return np.hstack([left_hits, right_hits])


def matches(
    first_patch: Patch, last_patch: Patch, rule: int, hits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand `hits` into spans, as (first position, last position, total index, duration) arrays."""
    first, last, total_idx = hits
    if rule == PAIR:
        hit_idx, first = first_patch.rows_of(first)
        expanded_idx, last = last_patch.rows_of(last[hit_idx])
        first = first[expanded_idx]
        total_idx = total_idx[hit_idx][expanded_idx]
    if last_patch.rows.place[0] - first_patch.rows.place[-1] < min_width(rule):
        is_span = last_patch.rows.place[last] - first_patch.rows.place[
            first
        ] >= min_width(rule)
        first = first[is_span]
        last = last[is_span]
        total_idx = total_idx[is_span]
    duration = last_patch.rows.time[last] - first_patch.rows.time[first]
    return (
        first_patch.rows.place[first],
        last_patch.rows.place[last],
        total_idx,
        duration,
    )


def span_bounds(first_patch: Patch, last_patch: Patch) -> tuple[np.ndarray, np.ndarray]:
    """Return the [min, max] width and [min, max] duration of spans between two patches."""
    widths = last_patch.rows.place[[0, -1]] - first_patch.rows.place[[-1, 0]]
    durations = last_patch.rows.time[[0, -1]] - first_patch.rows.time[[-1, 0]]
    return np.maximum(widths, 0), np.maximum(durations, 0)


def min_width(rule: int) -> int:
    return 1 if rule == PAIR else 2


def width_class(width: np.ndarray | int, reach: int) -> np.ndarray:
    """Bin span widths: one class per width up to `reach`, then one class per doubling."""
    return np.minimum(width, reach) + bit_length(np.maximum(width - 1, 0) // reach)


def kind_table_shape(width: int, reach: int) -> tuple[int, ...]:
    """Return the shape of an array indexed by width class, rule, roundness and looseness."""
    return (
        int(width_class(width, reach)) + 1,
        len(RULES),
        len(ROUNDNESS_STEPS),
        DURATION_BITS + 1,
    )


def classify_spans(
    rule: int, first: np.ndarray, last: np.ndarray, bursts: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's width class and rule. Runs listed in `bursts` get class 0 and BURST."""
    width = width_class(last - first, reach)
    rules = np.full(len(first), rule)
    if rule == RUN:
        is_burst = np.isin(first << 32 | last, bursts[0] << 32 | bursts[1])
        width[is_burst], rules[is_burst] = 0, BURST
    return width, rules


def roundness(cents: np.ndarray) -> np.ndarray:
    return sum(cents // step * step == cents for step in ROUNDNESS_STEPS[1:])


def bit_length(values: np.ndarray | int) -> np.ndarray:
    return np.frexp(values)[1]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into flat (range index, value) arrays."""
    range_idx = np.arange(len(starts)).repeat(lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - lengths.cumsum() + lengths)[range_idx],
    )
