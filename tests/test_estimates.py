"""Test that sketches and samples stay within their stated error bounds of the exact results."""

from statistics import fmean

import pytest

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import to_multiset, read_table
from tieout.queries import monitoring, reconciliation


@pytest.fixture(scope="module")
def results(case):
    return case.run(
        [
            monitoring.approx_amount_quantiles,
            monitoring.approx_distinct_keys,
            reconciliation.sample_pairs_per_bank,
        ]
    )


def test_quantile_rank_error_is_within_half_a_percent(case, results):
    system_items, bank_items = brute_force.read_items(case.folder)
    matched_ids = set(brute_force.match_by_key(system_items, bank_items).values())
    groups = group_by_key(
        (b for b in bank_items if b.amount is not None),
        lambda b: (b.bank, b.id in matched_ids),
    )
    for row in results["approx_amount_quantiles"].result().to_pylist():
        amounts = [b.amount for b in groups.pop((row["bank"], row["matched"]))]
        assert row["bank_rows"] == len(amounts)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in amounts
            assert sum(a <= row[column] for a in amounts) >= (quantile - 0.005) * len(
                amounts
            )
            assert sum(a < row[column] for a in amounts) <= (quantile + 0.005) * len(
                amounts
            )
    assert not groups


def test_approx_distinct_counts_are_within_five_percent(case, results):
    system_feed, bank_feed = (
        read_table(case.folder, name) for name in ("system_feed", "bank_feed")
    )
    rows = [("system", r["filename"], r["trxid"]) for r in system_feed]
    rows += [("bank", r["reconcilefile"], r["uniqueidentifier"]) for r in bank_feed]
    rows_by_file = group_by_key(rows, lambda row: row[:2])
    for side, file, row_count, distinct_count, cumulative_count in to_multiset(
        results["approx_distinct_keys"].result()
    ):
        file_rows = rows_by_file.pop((side, file))
        seen_keys = {key for s, f, key in rows if s == side and f <= file}
        assert row_count == len(file_rows)
        assert (distinct_count, cumulative_count) == pytest.approx(
            (len(set(file_rows)), len(seen_keys)), rel=0.05, abs=3
        )
    assert not rows_by_file


def test_audit_sample_is_representative_of_pairs_per_bank(case, results):
    system_items, bank_items = brute_force.read_items(case.folder)
    items_by_id = {b.id: b for b in bank_items}
    pairs = [
        (
            system_id,
            bank_id,
            items_by_id[bank_id].bank,
            items_by_id[bank_id].day,
            items_by_id[bank_id].amount,
        )
        for system_id, bank_id in brute_force.match_by_key(
            system_items, bank_items
        ).items()
    ]
    samples_by_bank = group_by_key(
        to_multiset(results["sample_pairs_per_bank"].result()).elements(),
        lambda row: row[2],
    )
    for bank, population in group_by_key(pairs, lambda pair: pair[2]).items():
        sample = samples_by_bank.pop(bank)
        assert len(sample) == len(set(sample)) == min(100, len(population))
        assert set(sample) <= {(*pair, len(population)) for pair in population}
        for column_index in (0, 3, 4):
            for threshold in {row[column_index] for row in sample}:
                fractions_below = [
                    fmean(r[column_index] < threshold for r in rows)
                    for rows in (sample, population)
                ]
                assert fractions_below[0] == pytest.approx(fractions_below[1], abs=0.25)
    assert not samples_by_bank
