"""Tests that compare span counting and selection with brute-force enumeration on synthetic data."""

from collections import Counter
from itertools import combinations, combinations_with_replacement, groupby

import numpy as np
import pytest

from tieout.operators import span_choice, span_sums, spans
from tieout.operators.spans import BURST, DURATION_BITS, PAIR, RUN, Line

SIZE = 150


@pytest.fixture(params=range(12))
def day(request, monkeypatch) -> tuple[Line, np.ndarray, np.ndarray, int]:
    """Return (line, bursts, totals, reach), with size limits patched well below the data size."""
    seed = request.param
    monkeypatch.setattr(spans, "PLACES_PER_PATCH", (16, 70)[seed % 2])
    monkeypatch.setattr(spans, "ROWS_PER_STRIP", 8)
    for name, value in {
        "FIRST_MATCHES": 4,
        "MOST_MATCHES": 32,
        "KEPT_HITS": 500,
    }.items():
        monkeypatch.setattr(span_choice, name, value)
    monkeypatch.setattr(span_choice, "MATCHES_PER_TURN", 5)
    rng = np.random.default_rng(seed)
    reach = (1, 3, 16, 200)[seed // 3]
    cents = rng.integers(1, 60, SIZE) * rng.choice([7, 100, 100_000], SIZE)
    cents[rng.random(SIZE) < 0.2] = 4_999
    resolution = (1, 10**9, 5 * 10**10)[seed % 3]
    times = np.sort(rng.integers(0, 86_400 * 10**6, SIZE)) // resolution * resolution
    line = Line(np.arange(1, SIZE + 1), times, cents, cents.cumsum())
    runs = np.unique(np.sort(rng.integers(1, SIZE + 1, (12, 2))), axis=0)
    totals = [cents[first - 1 : last].sum() for first, last in runs]
    totals += [cents[i : i + 3].sum() for i in range(0, SIZE, 20)]
    totals += rng.choice(cents, (40, 2)).sum(axis=1).tolist()
    return line, runs[runs[:, 1] - runs[:, 0] > reach][::2].T, np.unique(totals), reach


def roundness(cents: int) -> int:
    return (cents % 100 == 0) + (cents % 100_000 == 0)


def brute_force_spans(line: Line, bursts: np.ndarray, reach: int):
    """Yield (kind, cents, duration, first position, last position, rule) for every span."""
    cents = line.cents.tolist()
    times = line.time.tolist()
    burst_bounds = bursts.T.tolist()
    for first, last in combinations(range(1, SIZE + 1), 2):
        width = min(last - first, reach)
        duration = times[last - 1] - times[first - 1]
        while reach << max(width - reach, 0) < last - first:
            width += 1
        candidates = [(width, PAIR, cents[first - 1] + cents[last - 1])]
        if last - first > 1:
            kind = (0, BURST) if [first, last] in burst_bounds else (width, RUN)
            candidates.append((*kind, sum(cents[first - 1 : last])))
        for width, rule, total in candidates:
            kind = width, rule, roundness(total), duration.bit_length()
            yield kind, total, duration, first, last, rule


def test_match_counts_equal_brute_force(day):
    line, bursts, totals, reach = day
    ratio = span_sums.BAND_RATIO
    targets = set(totals.tolist())

    def get_band(cents: int) -> tuple[int, int]:
        return int(np.log(cents) / np.log(ratio)), roundness(cents)

    band_counts = Counter(map(get_band, targets))
    chance_counts = Counter()
    match_counts = Counter()
    for kind, cents, *_ in brute_force_spans(line, bursts, reach):
        band, level = get_band(cents)
        prob = (
            band_counts[band, level]
            * spans.ROUNDNESS_STEPS[level]
            / ((ratio - 1) * ratio**band)
        )
        chance_counts[kind] += min(prob, 1)
        match_counts[kind] += cents in targets

    rows = np.column_stack([line.place, line.time, line.cents, line.through])[::-1]
    for tile in combinations_with_replacement(range(3), 2):
        starts, ends = (rows[rows[:, 0] // 60 == block].ravel() for block in tile)
        tile_bursts = bursts.T[(bursts.T // 60 == tile).all(axis=1)].ravel()
        for counts in span_sums._count_tile_matches(
            starts, ends, tile_bursts, totals, reach
        ).to_pylist():
            kind = tuple(counts.values())[:4]
            chance_counts[kind] -= counts["by_accident"]
            match_counts[kind] -= counts["found"]
    assert not any(match_counts.values())
    assert max(map(abs, chance_counts.values())) < 1e-9


@pytest.mark.parametrize("chances", [1, 30])
def test_selected_matches_equal_brute_force_greedy_selection(day, chances):
    line, bursts, totals, reach = day
    rng = np.random.default_rng(chances)
    ranks = (
        rng.integers(0, chances, spans.kind_table_shape(SIZE, reach)) << DURATION_BITS
    )
    statement_counts = rng.integers(1, 7, len(totals))
    index_by_total = {cents: i for i, cents in enumerate(totals.tolist())}
    matches = sorted(
        [ranks[kind] + duration, index_by_total[cents], *span]
        for kind, cents, duration, *span in brute_force_spans(line, bursts, reach)
        if cents in index_by_total
    )

    def get_positions(match: list[int]) -> set[int]:
        first, last, rule = match[2:]
        return {first, last} if rule == PAIR else set(range(first, last + 1))

    expected, used_positions, remaining = [], set(), statement_counts.tolist()
    for (_, total_index), ties in groupby(matches, lambda match: match[:2]):
        candidates = [
            match for match in ties if used_positions.isdisjoint(get_positions(match))
        ]
        if len(candidates) > remaining[total_index]:
            remaining[total_index], candidates = 0, []
        for match in candidates:
            if used_positions.isdisjoint(get_positions(match)):
                used_positions |= get_positions(match)
                remaining[total_index] -= 1
                expected.append(match)
    assert expected
    assert (
        list(
            span_choice._select_matches(
                line, bursts, totals, statement_counts, ranks, reach
            )
        )
        == expected
    )
