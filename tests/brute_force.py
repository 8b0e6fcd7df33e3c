"""Brute-force reference implementations of the matching rules that can't be expressed in SQL."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

from tests.support import read_table


class Item(NamedTuple):
    id: str
    file: str
    day: date | None
    type: str | None
    amount: Decimal | None
    bank: str | None = None


def read_items(folder: str) -> tuple[list[Item], list[Item]]:
    system = [
        Item(
            r["trxid"],
            r["filename"],
            timestamp and timestamp.date(),
            r["type"],
            r["amount"],
        )
        for r in read_table(folder, "system_trx")
        for timestamp in [r["transactiontime"]]
    ]
    columns = ["uniqueidentifier", "reconcilefile", "date", "type", "amount", "bank"]
    return system, [
        Item(*map(row.get, columns)) for row in read_table(folder, "bank_trx")
    ]


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def cell(item: Item) -> tuple:
    return item.file, item.day, item.type, item.amount


def match_by_key(
    system: list[Item], bank: list[Item], system_key=cell, bank_key=cell
) -> dict[str, str]:
    """Match system and bank items one-to-one in id order where `system_key` equals `bank_key`."""
    bank_groups = group_by_key(sorted(bank), bank_key)
    return {
        left.id: right.id
        for key, system_group in group_by_key(sorted(system), system_key).items()
        if None not in key
        for left, right in zip(system_group, bank_groups[key], strict=False)
    }


def get_unmatched_items(
    system: list[Item], bank: list[Item], pairs: dict
) -> tuple[list[Item], list[Item]]:
    matched_bank_ids = set(pairs.values())
    return [s for s in system if s.id not in pairs], [
        b for b in bank if b.id not in matched_bank_ids
    ]


def get_non_null_unmatched_items(folder: str) -> list[list[Item]]:
    system, bank = read_items(folder)
    sides = get_unmatched_items(system, bank, match_by_key(system, bank))
    return [[item for item in side if None not in cell(item)] for side in sides]


def match_waterfall(folder: str) -> list[tuple]:
    system, bank = read_items(folder)
    matches = {s: (b, "exact") for s, b in match_by_key(system, bank).items()}
    opposite_type = {"DEBIT": "CREDIT", "CREDIT": "DEBIT"}
    key_by_rule = {
        "other_file": lambda s: (s.day, s.type, s.amount),
        "lag_1": lambda s: (s.day + timedelta(1), s.type, s.amount),
        "lag_2": lambda s: (s.day + timedelta(2), s.type, s.amount),
        "lag_3": lambda s: (s.day + timedelta(3), s.type, s.amount),
        "flipped": lambda s: (s.day, opposite_type.get(s.type), s.amount),
    }
    unmatched = get_non_null_unmatched_items(folder)
    for rule, key in key_by_rule.items():
        pairs = match_by_key(*unmatched, key, lambda b: (b.day, b.type, b.amount))
        matches |= {s: (b, rule) for s, b in pairs.items()}
        unmatched = get_unmatched_items(*unmatched, pairs)
    return [(s.id, *matches.get(s.id, (None, "open"))) for s in system]


def match_late_postings(folder: str, most_days: int) -> list[tuple]:
    system, bank = (
        sorted(s, key=lambda i: (i.day, i.id))
        for s in get_non_null_unmatched_items(folder)
    )
    unmatched_bank = group_by_key(bank, lambda b: (b.type, b.amount))
    pairs = []
    for s in system:
        candidates = unmatched_bank[s.type, s.amount]
        if b := next(
            (b for b in candidates if 0 <= (b.day - s.day).days <= most_days), None
        ):
            candidates.remove(b)
            pairs.append((s.id, b.id, s.amount, s.day, (b.day - s.day).days))
    return pairs


def max_matching_size(left: list, right: list, can_match: Callable) -> int:
    """Return the size of a maximum bipartite matching, using augmenting paths."""
    right_to_left = {}

    def augment(left_idx: int, visited: set) -> bool:
        for right_idx in range(len(right)):
            if right_idx not in visited and can_match(left[left_idx], right[right_idx]):
                visited.add(right_idx)
                if right_idx not in right_to_left or augment(
                    right_to_left[right_idx], visited
                ):
                    right_to_left[right_idx] = left_idx
                    return True
        return False

    return sum(augment(left_idx, set()) for left_idx in range(len(left)))


def min_assignment_cost(left: list, right: list):
    """Return the minimum total distance of a one-to-one assignment, using dynamic programming."""
    shorter, longer = sorted([sorted(left), sorted(right)], key=len)
    min_costs = [0] * (len(longer) + 1)
    for value in shorter:
        row = [Decimal("Infinity")]
        for index, candidate in enumerate(longer):
            row.append(min(row[-1], min_costs[index] + abs(value - candidate)))
        min_costs = row
    return min_costs[-1]


def connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the set of nodes in each connected component."""
    components: dict[object, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        larger |= smaller
        components |= dict.fromkeys(smaller, larger)
    return list({id(nodes): nodes for nodes in components.values()}.values())


def conflict_cases(folder: str) -> list[tuple]:
    stored = [
        (r["trxid"], r["uniqueidentifier"])
        for r in read_table(folder, "reconciliation_map")
    ]
    pairs = [*stored, *match_by_key(*read_items(folder)).items()]
    rows = []
    for nodes in connected_components(
        (("system", s), ("bank", b)) for s, b in pairs if b is not None
    ):
        ids = [key for side, key in nodes if side == "system"]
        rows += [
            (key, min(ids), len(ids), len(nodes) - len(ids))
            for key in ids
            if len(nodes) > 2
        ]
    return rows
