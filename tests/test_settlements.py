"""Tests for batch settlement matching on synthetic days with known batches."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.brute_force import group_by_key
from tests.support import counting_work, write_tables
from tieout.queries.leftovers import match_batch_settlements

DAY = date(2025, 3, 4)


def tables(transactions: list[tuple[float, int]], totals: list[int]) -> dict:
    """Build system rows from (second of day, cents) and bank rows from cents, with index IDs."""
    midnight = datetime(DAY.year, DAY.month, DAY.day)
    return {
        "system_trx": [
            (
                str(n),
                Decimal(cents) / 100,
                "CREDIT",
                midnight + timedelta(seconds=second),
                "1.csv",
            )
            for n, (second, cents) in enumerate(transactions)
        ],
        "bank_trx": [
            (str(n), Decimal(cents) / 100, "CREDIT", "ZINTARA", DAY, "1.csv")
            for n, cents in enumerate(totals)
        ],
    }


def make_high_volume_day(size: int) -> tuple[dict, set[frozenset[int]]]:
    """Generate a batch of 2, 3 or 6 and an unrelated statement row for every 25 transactions."""
    rng = Random(size)
    transactions = sorted(
        (rng.uniform(0, 86_399), rng.randrange(100, 10**7)) for _ in range(size)
    )
    offsets = [(0, 3), (0, 1, 2), range(6)]
    batches = [
        {i + offset for offset in offsets[i // 25 % 3]} for i in range(0, size, 25)
    ]
    totals = [sum(transactions[i][1] for i in batch) for batch in batches]
    totals += [rng.randrange(100, 3 * 10**7) for _ in batches]
    return tables(transactions, totals), set(map(frozenset, batches))


def make_day_with_timed_pairs(size: int) -> tuple[dict, set[frozenset[int]]]:
    """Generate 30 pairs with gaps of 1 minute, 30 minutes or 6 hours, and `size` unrelated rows."""
    rng = Random(size)
    transactions = []
    for gap in [60, 1800, 21_600] * 10:
        start = rng.uniform(0, 86_399 - gap)
        transactions += [
            (second, rng.randrange(100, 10**11)) for second in (start, start + gap)
        ]
    batches = [(i, i + 1) for i in range(0, len(transactions), 2)]
    totals = [sum(transactions[i][1] for i in batch) for batch in batches]
    transactions += [
        (rng.uniform(0, 86_399), rng.randrange(100, 10**11)) for _ in range(size)
    ]
    return tables(transactions, totals), set(map(frozenset, batches))


def collect_batches(
    spark, folder, rows, doubtful=False, **parameters
) -> dict[frozenset[int], float]:
    """Map each trusted batch (or each doubtful one, if `doubtful`) to its coincidence probability."""
    folder.mkdir(exist_ok=True)
    matches_df = match_batch_settlements(
        spark, write_tables(folder, rows), **parameters
    )
    members = matches_df.filter(matches_df.doubtful == doubtful).collect()
    batches = group_by_key(members, lambda member: member.uniqueidentifier).values()
    return {
        frozenset(int(row.trxid) for row in batch): batch[0].chance for batch in batches
    }


@pytest.mark.parametrize(("size", "least"), [(200, 1.0), (20_000, 0.97)])
def test_finds_known_batches_with_high_recall_and_precision(
    spark, tmp_path, size, least
):
    rows, expected = make_high_volume_day(size)
    actual = collect_batches(spark, tmp_path, rows).keys()
    assert len(actual & expected) >= least * len(expected)
    assert len(actual & expected) >= least * len(actual)


@pytest.mark.parametrize("size", [200, 2000, 8000])
def test_finds_pairs_regardless_of_row_distance(spark, tmp_path, size):
    rows, expected = make_day_with_timed_pairs(size)
    assert collect_batches(spark, tmp_path, rows).keys() == expected


def test_finds_long_run_without_surrounding_time_gaps(spark, tmp_path):
    rng = Random(2)
    transactions = [(60 * minute, rng.randrange(100, 10**7)) for minute in range(600)]
    rows = tables(transactions, [sum(cents for _, cents in transactions[490:530])])
    assert collect_batches(spark, tmp_path, rows).keys() == {frozenset(range(490, 530))}


def test_finds_sparse_runs_duplicate_totals_and_long_bursts(any_spark, tmp_path):
    sparse_run = [
        (3600 * hour, cents) for hour, cents in enumerate([10_001, 20_013, 40_107])
    ]
    equal_amounts = [(second, 777_777) for second in (20_000, 20_001)]
    burst = [(40_000 + n, 1_000_003 * 3 ** (n % 7) + n**3) for n in range(90)]
    duplicate_total = [(70_000, 555_555), (70_001, 999_999)]
    batches = [sparse_run, equal_amounts, burst, duplicate_total]
    rows = tables(
        sum(batches, []), [sum(cents for _, cents in batch) for batch in batches]
    )
    expected = [range(3), range(3, 5), range(5, 95), range(95, 97)]
    assert collect_batches(any_spark, tmp_path, rows).keys() == set(
        map(frozenset, expected)
    )


def test_max_chance_filters_coincidental_matches_of_round_amounts(spark, tmp_path):
    rng = Random(1)
    transactions = [
        (rng.uniform(0, 86_399), rng.randrange(1, 10_000) * 10**5) for _ in range(3000)
    ]
    rows = tables(transactions, [rng.randrange(1, 20_000) * 10**5 for _ in range(300)])
    assert len(collect_batches(spark, tmp_path, rows, reach=2)) <= 1
    false_positives = collect_batches(spark, tmp_path, rows, reach=2, max_chance=1.0)
    assert len(false_positives) > 40 and sum(false_positives.values()) > 0.8 * len(
        false_positives
    )


def test_returns_doubtful_batch_unless_it_overlaps_a_likelier_one(spark, tmp_path):
    transactions = [
        (0, 1 * 10**5),
        (60, 2 * 10**5),
        (7200, 20 * 10**5),
        (7260, 30 * 10**5),
    ]
    transactions.append((9000, 12_345_678))
    batch_totals = [3 * 10**5, 50 * 10**5, 30 * 10**5 + 12_345_678]
    unrelated_totals = [thousands * 10**5 for thousands in range(33, 50)]
    rows = tables(transactions, batch_totals + unrelated_totals)
    assert collect_batches(spark, tmp_path / "trusted", rows).keys() == {
        frozenset({3, 4})
    }
    doubtful_batches = collect_batches(spark, tmp_path / "doubted", rows, doubtful=True)
    assert (
        doubtful_batches.keys() == {frozenset({0, 1})}
        and min(doubtful_batches.values()) > 0.25
    )


def test_work_scales_linearly_with_row_count(spark, tmp_path):
    rows_processed = []
    for size in (2000, 4000):
        with counting_work(spark) as metrics:
            collect_batches(spark, tmp_path / str(size), make_high_volume_day(size)[0])
        rows_processed.append(
            metrics.rows_scanned + metrics.rows_shuffled + metrics.rows_written
        )
    assert rows_processed[1] < 2.1 * rows_processed[0]


def test_repeated_amount_matches_are_counted_instead_of_shuffled(spark, tmp_path):
    size = 1500
    transactions = [(50 * n + n**2 / 1000, 4_999) for n in range(size)]
    with counting_work(spark) as metrics:
        batches = collect_batches(
            spark, tmp_path, tables(transactions, [2 * 4_999] * 3)
        )
    assert sorted(map(len, batches)) == [2, 2, 2]
    assert metrics.rows_shuffled + metrics.rows_written < 20 * size
