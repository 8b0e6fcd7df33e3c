"""Count the pairs and runs in a line (an ordered sequence of amounts) that sum to a target total.

The line is split into blocks. A *tile* covers the spans that start in one block and end in the same
or another one, so task memory doesn't depend on the line's length. A high-volume line has far more
matches than rows, so tasks return only the observed count and the count expected by chance.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import to_cents
from tieout.operators import spans
from tieout.operators.spans import (
    BURST,
    PAIR,
    RUN,
    ROUNDNESS_STEPS,
    Line,
    TotalsIndex,
    bit_length,
    width_class,
)
from tieout.shipping import ship_library

KIND_COLUMNS = ["width", "rule", "roundness"]
POSITIONS_PER_BLOCK = 4096
# Ratio of an amount band's upper to lower edge. Totals are assumed uniform within a band.
BAND_RATIO = 10**0.25
# Match probabilities are summed per span up to about this width; wider spans are counted in bulk.
MAX_ENUMERATED_WIDTH = 32
POSITIONS_PER_WORD = 48

_MATCH_COUNT_SCHEMA = "width long, rule long, roundness long, looseness long, by_accident double, found long"


def count_matching_spans(
    line: DataFrame,
    bursts: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    reach: int,
) -> DataFrame:
    """Count the spans of `line` that sum to an `amount` in `totals`, within groups of `keys`.

    `line` holds each row's position (`place`), `time`, positive `amount` and cumulative sum
    (`through`). `bursts` identifies runs by their `first` and `last` position. Returns one row per
    combination of KIND_COLUMNS and `looseness`, with the number of matches observed across all
    groups (`found`) and the number expected by chance (`by_accident`).
    """
    spark = line.sparkSession
    packed_row = F.array(
        "place", "time", to_cents(F.col("amount")), to_cents(F.col("through"))
    )
    blocks = line.groupBy(*keys, _block_id("place")).agg(
        F.flatten(F.collect_list(packed_row))
    )
    first_blocks, last_blocks = (
        blocks.toDF(*keys, f"{end}_block", f"{end}s") for end in ("first", "last")
    )
    group_totals = totals.groupBy(*keys).agg(
        F.collect_set(to_cents(F.col("amount"))).alias("totals")
    )
    tile_bursts = bursts.groupBy(*keys, _block_id("first"), _block_id("last")).agg(
        F.flatten(F.collect_list(F.array("first", "last"))).alias("bursts")
    )
    tile_keys = [*keys, "first_block", "last_block"]
    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    tiles = (
        first_blocks.join(last_blocks, list(keys))
        .filter("first_block <= last_block")
        .join(group_totals, list(keys))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *tile_keys)
        .join(tile_bursts, tile_keys, "left")
        .select("firsts", "lasts", "bursts", "totals")
    )

    def count_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns, strict=True):
                yield _count_tile_matches(
                    *(np.array(field.values or (), np.int64) for field in tile), reach
                )

    ship_library(spark)
    tile_counts = tiles.mapInArrow(count_partition_matches, _MATCH_COUNT_SCHEMA)
    # Sum as decimals so the result doesn't depend on aggregation order.
    return tile_counts.groupBy(*KIND_COLUMNS, "looseness").agg(
        F.sum(F.col("by_accident").cast("decimal(28,16)")).alias("by_accident"),
        F.sum("found").alias("found"),
    )


def _block_id(position_col: str) -> Column:
    return F.floor(F.col(position_col) / POSITIONS_PER_BLOCK).alias(
        f"{position_col}_block"
    )


def _count_tile_matches(
    first_rows: np.ndarray,
    last_rows: np.ndarray,
    burst_bounds: np.ndarray,
    total_cents: np.ndarray,
    reach: int,
) -> pa.RecordBatch:
    """Compute one tile's observed and expected match counts, by kind and looseness."""
    blocks = (rows.reshape(-1, 4) for rows in (first_rows, last_rows))
    first_block, last_block = (Line(*rows.T)[rows[:, 0].argsort()] for rows in blocks)
    bursts = burst_bounds.reshape(-1, 2).T
    totals = TotalsIndex(np.sort(total_cents))
    expected = _expected_random_matches(first_block, last_block, bursts, totals, reach)
    observed = _count_observed_matches(first_block, last_block, bursts, totals, reach)
    kinds = np.nonzero((expected > 0) | (observed > 0))
    names = [*KIND_COLUMNS, "looseness", "by_accident", "found"]
    return pa.record_batch([*kinds, expected[kinds], observed[kinds]], names)


def _count_observed_matches(
    first_block: Line,
    last_block: Line,
    bursts: np.ndarray,
    totals: TotalsIndex,
    reach: int,
) -> np.ndarray:
    """Count the spans that sum to a total, by kind and looseness."""
    observed = np.zeros(
        spans.kind_table_shape(last_block.place[-1] - first_block.place[0], reach),
        np.int64,
    )
    for first_patch, last_patch, rule in product(
        first_block.patches(), last_block.patches(), (PAIR, RUN)
    ):
        widths, durations = spans.span_bounds(first_patch, last_patch)
        if (
            not widths.any()
            or not (hits := totals.hits(first_patch, last_patch, rule)).size
        ):
            continue
        (min_class, max_class), (min_looseness, max_looseness) = width_class(
            widths, reach
        ), bit_length(durations)
        if rule == PAIR and min_class == max_class and min_looseness == max_looseness:
            # All pairs share a width class and looseness, so duplicate amounts needn't be expanded.
            pair_counts = first_patch.copies[hits[0]] * last_patch.copies[hits[1]]
            np.add.at(
                observed[max_class, PAIR, :, max_looseness],
                totals.roundness[hits[2]],
                pair_counts,
            )
        else:
            first, last, total_idx, duration = spans.matches(
                first_patch, last_patch, rule, hits
            )
            kind = spans.classify_spans(rule, first, last, bursts, reach)
            kind += totals.roundness[total_idx], bit_length(duration)
            np.add.at(observed.ravel(), np.ravel_multi_index(kind, observed.shape), 1)
    return observed


def _expected_random_matches(
    first_block: Line,
    last_block: Line,
    bursts: np.ndarray,
    totals: TotalsIndex,
    reach: int,
) -> np.ndarray:
    """Sum each span's probability of matching a total by chance, by kind and looseness."""
    edges, band_probs = _band_match_probabilities(totals)
    min_distance = last_block.place[0] - first_block.place[-1]
    max_distance = last_block.place[-1] - first_block.place[0]
    enumeration_limit = reach << int(bit_length((MAX_ENUMERATED_WIDTH - 1) // reach))
    expected = np.zeros(spans.kind_table_shape(max_distance, reach))

    def estimate_probabilities(
        starts: Line, ends: Line, rule: int
    ) -> tuple[tuple, np.ndarray]:
        cents = starts.heads(rule) + ends.tails(rule)
        roundness = spans.roundness(cents)
        indices = roundness, bit_length(ends.time - starts.time)
        return indices, band_probs[edges.searchsorted(cents, "right"), roundness]

    for width in range(max(min_distance, 1), min(enumeration_limit, max_distance) + 1):
        shift = first_block.place[0] + width - last_block.place[0]
        low = max(-shift, 0)
        high = min(len(first_block), len(last_block) - shift)
        for rule in (rule for rule in (PAIR, RUN) if width >= spans.min_width(rule)):
            indices, span_probs = estimate_probabilities(
                first_block[low:high], last_block[low + shift : high + shift], rule
            )
            np.add.at(expected[width_class(width, reach), rule], indices, span_probs)

    span_ranges = list(
        _iter_span_ranges(first_block, last_block, enumeration_limit, reach)
    )
    for rule in (PAIR, RUN) if span_ranges else ():
        heads, tails = first_block.heads(rule), last_block.tails(rule)
        min_sum = heads.min() + tails.min()
        max_sum = heads.max() + tails.max()
        if rule == RUN:
            min_sum = min(
                (heads[rows] + tails[start]).min()
                for _, _, rows, start, _ in span_ranges
            )
        low = max(edges.searchsorted(min_sum, "right"), 1)
        high = edges.searchsorted(max_sum, "right")
        if (probs_in_range := band_probs[:-1][low : high + 1]).any():
            count_sums = _make_sum_counter(heads, tails, edges[low - 1 : high + 1])
            for width, looseness, *span_range in span_ranges:
                expected[width, rule, :, looseness] += (
                    count_sums(*span_range) * probs_in_range
                ).sum(axis=0)

    indices, span_probs = estimate_probabilities(
        first_block[bursts[0] - first_block.place[0]],
        last_block[bursts[1] - last_block.place[0]],
        RUN,
    )
    np.add.at(expected[0, BURST], indices, span_probs)
    np.subtract.at(
        expected[:, RUN],
        (width_class(bursts[1] - bursts[0], reach), *indices),
        span_probs,
    )
    return expected


def _band_match_probabilities(totals: TotalsIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of the bands containing totals, and the probability that a sum is a total.

    The probabilities have one row for the interval below each edge, a final row for all larger
    sums, and one column per roundness level.
    """
    total_bands = _band_index(totals.cents)
    bands = np.union1d(total_bands, total_bands + 1)[:, None]
    counts = np.zeros((len(bands), len(ROUNDNESS_STEPS)))
    np.add.at(counts, (bands[:, 0].searchsorted(total_bands), totals.roundness), 1)
    band_probs = np.minimum(
        counts * ROUNDNESS_STEPS / ((BAND_RATIO - 1) * BAND_RATIO**bands), 1
    )
    edges = np.rint(BAND_RATIO**bands).astype(np.int64)
    return (edges + (_band_index(edges) < bands))[:, 0], np.pad(
        band_probs, [(1, 0), (0, 0)]
    )


def _band_index(cents: np.ndarray) -> np.ndarray:
    return (np.log(cents) / np.log(BAND_RATIO)).astype(np.int64)


def _iter_span_ranges(
    first_block: Line, last_block: Line, width: int, reach: int
) -> Iterator[tuple]:
    """Yield the spans wider than `width`, a class boundary, grouped by width class and looseness.

    Each item is (width class, looseness, rows, start, stop), where `rows` indexes `first_block`,
    and `start` and `stop` give each row's range in `last_block`.
    """
    duration_limits = [
        0,
        *(
            1 << bits
            for bits in range(bit_length(last_block.time[-1] - first_block.time[0]) + 1)
        ),
    ]
    time_bounds = [
        last_block.time.searchsorted(first_block.time + limit)
        for limit in duration_limits
    ]
    while width < last_block.place[-1] - first_block.place[0]:
        width_start, width_stop = (
            last_block.place.searchsorted(first_block.place + n * width, "right")
            for n in (1, 2)
        )
        width *= 2
        for looseness, (time_start, time_stop) in enumerate(pairwise(time_bounds)):
            start = np.maximum(width_start, time_start)
            stop = np.minimum(width_stop, time_stop)
            if len(rows := np.flatnonzero(start < stop)):
                yield width_class(width, reach), looseness, rows, start[rows], stop[
                    rows
                ]


def _make_sum_counter(
    heads: np.ndarray, tails: np.ndarray, edges: np.ndarray
) -> Callable[..., np.ndarray]:
    """Build a function that counts head + tail sums between `edges` without enumerating them.

    When sorted by remainder and value, the tails that bring a head to a multiple of a step within
    a band are contiguous. Counting over a range of tails therefore only needs to know how many of
    the first k sorted tails lie before a given position. For each k, the positions are stored as
    a bitmap in the low bits of a series of words; the high bits hold the count in earlier words.
    """
    distinct_tails, tail_ranks = np.unique(tails, return_inverse=True)
    heads, head_idx = np.unique(heads, return_inverse=True)
    edge_ranks = distinct_tails.searchsorted(edges[:, None] - heads)
    num_columns = len(tails) + 1
    tables = []
    for step in ROUNDNESS_STEPS:
        sort_keys = tails % step * num_columns + tail_ranks
        order = sort_keys.argsort()
        remainders = -heads % step
        # Binary search is several times faster when the queries are sorted.
        query_order, prefix_lengths = remainders.argsort(kind="stable"), np.empty_like(
            edge_ranks
        )
        prefix_lengths[:, query_order] = sort_keys[order].searchsorted(
            (remainders * num_columns + edge_ranks).take(query_order, 1)
        )
        word, bit = np.divmod(order, POSITIONS_PER_WORD)
        words = np.zeros((len(tails) // POSITIONS_PER_WORD + 1, num_columns), np.int64)
        np.multiply(
            np.arange(len(words))[:, None] > word,
            1 << POSITIONS_PER_WORD,
            out=words[:, 1:],
        )
        words[word, np.arange(1, num_columns)] = 1 << bit
        tables.append((prefix_lengths, words.cumsum(axis=1, out=words)))

    def count_sums(rows: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Count the sums over each row's range of tails, by band and roundness."""
        cumulative_counts = np.zeros((len(ROUNDNESS_STEPS), len(edges)), np.int64)
        for step_counts, (prefix_lengths, words) in zip(
            cumulative_counts, tables, strict=True
        ):
            column = prefix_lengths.take(head_idx[rows], axis=1)
            for sign, positions in ((1, stop), (-1, start)):
                if positions.min() == len(tails):
                    step_counts += sign * column.sum(axis=1)
                elif positions.any():
                    word, bit = np.divmod(positions, POSITIONS_PER_WORD)
                    packed = words.take(word * num_columns + column, mode="wrap")
                    count_in_word = np.bitwise_count(packed & (1 << bit) - 1)
                    step_counts += sign * (
                        (packed >> POSITIONS_PER_WORD) + count_in_word
                    ).sum(axis=1)
        return -np.diff(np.diff(cumulative_counts), axis=0, append=0).T

    return count_sums
