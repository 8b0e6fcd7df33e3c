"""Test the jobs that match open items against brute-force reference implementations."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import to_multiset, write_tables
from tieout.plans import second_chance
from tieout.plans.second_chance import MatchRule
from tieout.queries import leftovers, map_upkeep
from tieout.queries.inputs import load_all_items


@pytest.fixture(scope="module")
def results(case):
    return case.run(
        [
            leftovers.match_batch_settlements,
            leftovers.match_waterfall,
            leftovers.match_posting_lag,
            leftovers.match_within_tolerance,
            leftovers.discrepancy_least_total,
            map_upkeep.map_conflict_chains,
        ]
    )


def group_unmatched_amounts(folder):
    """Group unmatched system and bank amounts by (file, day, type), for keys on both sides."""
    sides = brute_force.get_non_null_unmatched_items(folder)
    system, bank = (
        group_by_key(side, lambda i: (i.file, i.day, i.type)) for side in sides
    )
    return {
        key: ([s.amount for s in system[key]], [b.amount for b in bank[key]])
        for key in system.keys() & bank.keys()
    }


def test_waterfall_matches_brute_force(case, results):
    assert to_multiset(results["match_waterfall"].result()) == to_multiset(
        brute_force.match_waterfall(case.folder)
    )


def test_waterfall_applies_custom_rules(spark, messy_tables):
    unmatched = brute_force.get_non_null_unmatched_items(messy_tables)
    pairs = brute_force.match_by_key(
        *unmatched,
        lambda s: (s.day - timedelta(1), s.type, s.amount),
        lambda b: (b.day, b.type, b.amount),
    )
    result_df = second_chance.waterfall_match(
        load_all_items(spark, messy_tables), (MatchRule("early", days_later=-1),)
    )
    assert pairs and to_multiset(
        result_df.filter("rule = 'early'").drop("rule")
    ) == to_multiset(pairs.items())


def test_posting_lag_matches_brute_force(case, results):
    expected = brute_force.match_late_postings(case.folder, most_days=3)
    assert to_multiset(results["match_posting_lag"].result()) == to_multiset(expected)


def test_conflict_cases_match_brute_force(case, results):
    expected = brute_force.conflict_cases(case.folder)
    assert to_multiset(results["map_conflict_chains"].result()) == to_multiset(expected)


def test_min_total_discrepancy_matches_brute_force(case, results):
    expected = [
        (
            *key,
            len(s),
            len(b),
            min(len(s), len(b)),
            brute_force.min_assignment_cost(s, b),
        )
        for key, (s, b) in group_unmatched_amounts(case.folder).items()
    ]
    assert to_multiset(results["discrepancy_least_total"].result()) == to_multiset(
        expected
    )


def test_tolerance_pairs_form_valid_maximum_matching(case, results):
    def is_within_tolerance(system_amount, bank_amount):
        return abs(system_amount - bank_amount) <= abs(system_amount) * Decimal("0.02")

    system, bank = (
        {i.id: i for i in side}
        for side in brute_force.get_non_null_unmatched_items(case.folder)
    )
    counts = Counter()
    for pair in results["match_within_tolerance"].result().to_pylist():
        group = pair["file"], pair["day"], pair["type"]
        assert brute_force.cell(system.pop(pair["trxid"])) == (
            *group,
            pair["system_amount"],
        )
        assert brute_force.cell(bank.pop(pair["uniqueidentifier"])) == (
            *group,
            pair["bank_amount"],
        )
        assert is_within_tolerance(pair["system_amount"], pair["bank_amount"])
        counts[group] += 1
    groups = group_unmatched_amounts(case.folder).items()
    assert counts == Counter(
        {
            key: brute_force.max_matching_size(*sides, is_within_tolerance)
            for key, sides in groups
        }
    )


def test_batches_sum_exactly_and_do_not_reuse_open_items(case, results):
    system, bank = (
        {i.id: i for i in side}
        for side in brute_force.get_non_null_unmatched_items(case.folder)
    )
    members = results["match_batch_settlements"].result().to_pylist()
    for key, batch in group_by_key(
        members, lambda member: member["uniqueidentifier"]
    ).items():
        settlement, items = bank.pop(key), [
            system.pop(member["trxid"]) for member in batch
        ]
        assert sum(item.amount for item in items) == settlement.amount
        assert {(item.day, item.type) for item in items} == {
            (settlement.day, settlement.type)
        }
        assert {member["parts"] for member in batch} == {len(items)} != {1}


def test_only_unambiguous_batches_are_matched(spark, tmp_path):
    transactions = {
        "burst-1": (1001, 9, 0),
        "burst-2": (2002, 9, 1),
        "burst-3": (4004, 9, 2),
        "pair-1": (130, 10, 0),
        "pair-2": (570, 10, 40),
        "twin-1": (45, 12, 0),
        "twin-2": (45, 12, 30),
        "either-1": (10_000, 14, 0),
        "either-2": (40_000, 14, 10),
        "or-1": (20_000, 14, 20),
        "or-2": (30_000, 14, 30),
    }
    totals = {
        "burst": 7007,
        "pair": 700,
        "twin": 90,
        "ambiguous": 50_000,
        "double": 260,
    }
    tables = {
        "system_trx": [
            (
                key,
                Decimal(amount),
                "CREDIT",
                datetime(2025, 3, 4, hour, minute),
                "1.csv",
            )
            for key, (amount, hour, minute) in transactions.items()
        ],
        "bank_trx": [
            (key, Decimal(amount), "CREDIT", "ZINTARA", date(2025, 3, 4), "1.csv")
            for key, amount in totals.items()
        ],
    }
    result_df = leftovers.match_batch_settlements(spark, write_tables(tmp_path, tables))
    expected = [
        (key.split("-")[0], key) for key in transactions if key.split("-")[0] in totals
    ]
    assert to_multiset(result_df.select("uniqueidentifier", "trxid")) == to_multiset(
        expected
    )
