"""The general operators, with the plans for small inputs and with those for large, skewed ones."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import to_multiset, frame
from tieout.operators.assignment import min_total_distance
from tieout.operators.chains import chain_ends
from tieout.operators.firsts import top_n_per_group, first_row_per_key
from tieout.operators.hot_groups import BUCKET_ID, HotGroups
from tieout.operators.joins import lookup_join, prefilter_by_keys
from tieout.operators.nearest import nearest_join
from tieout.operators.pairing import (
    with_match_flag,
    with_match_flag_against,
    with_partner,
)
from tieout.operators.reach import pair_within_range
from tieout.operators.sizes import (
    ROWS_PER_TASK_SETTING,
    can_broadcast,
    is_small,
    source_bytes,
)
from tieout.operators.windows import (
    with_window_aggregates,
    overall,
    position,
    preceding,
    remaining,
    running,
)
from tieout.sources.paths import SharedPath
from tieout.sources.scratch import save

SKEWED_SCHEMA = "a string, b string, at int, id int, value int"


def make_skewed_rows(count=300):
    """Two groups are hot, and they share their hash because hashing skips nulls."""
    random = Random(0)
    keys = [("hot", None)] * 4 + [(None, "hot")] * 2 + [(None, None), ("cold", "x")]
    return [
        (
            *(random.choice(keys) if number % 4 else (f"rare-{number // 8}", "x")),
            random.choice([None, *range(9)]),
            number,
            random.choice([None, *range(-5, 6)]),
        )
        for number in range(count)
    ]


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[2] is not None, row[2], row[3]))


def test_measures_equal_a_walk_through_each_group(any_spark):
    def fold(function, values):
        known = [value for value in values if value is not None]
        return function(known) if known else None

    folds = {sum: F.sum, min: F.min, max: F.max}
    measures = {
        f"{part.__name__}_{plain.__name__}": part(column, F.col("value"))
        for part in (running, preceding, remaining, overall)
        for plain, column in folds.items()
    }
    expected = []
    for group in group_by_key(
        sort_rows(make_skewed_rows()), lambda row: row[:2]
    ).values():
        values = [row[-1] for row in group]
        for i, row in enumerate(group):
            parts = values[: i + 1], values[:i], values[i:], values
            expected.append(
                (*row, i + 1, *(fold(f, part) for part in parts for f in folds))
            )
    rows = frame(any_spark, make_skewed_rows(), SKEWED_SCHEMA)
    measured = with_window_aggregates(
        rows, ["a", "b"], ["at", "id"], position=position(), **measures
    )
    assert to_multiset(measured) == to_multiset(expected)


def test_rows_without_keys_are_one_group(any_spark):
    numbered = with_window_aggregates(
        frame(any_spark, make_skewed_rows(), SKEWED_SCHEMA),
        [],
        ["id"],
        place=position(),
    )
    assert to_multiset(numbered.select("id", "place")) == to_multiset(
        (n, n + 1) for n in range(300)
    )


def test_a_hot_group_is_cut_into_bounded_ordered_pieces(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 8000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
    rows = session.range(90_000).withColumn("key", key)
    hot = HotGroups.find(rows, ["key"], ["id"])
    pieces = (
        hot.hot_rows(rows)
        .groupBy("key", BUCKET_ID)
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    keys, _, lows, highs, sizes = zip(*sorted(pieces.collect()), strict=True)
    assert set(keys) == {-1} and sum(sizes) == 30_000 and max(sizes) < 2000
    assert all(high < low for high, low in zip(highs, lows[1:], strict=False))
    assert (
        hot.scattered(rows)
        .groupBy("key", BUCKET_ID)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )
    assert HotGroups.find(rows.filter("key >= 0"), ["key"], ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_one(splitting, how):
    names = {None: 0, "hot": 1, **{f"rare-{number}": number for number in range(5, 60)}}
    found = [(*row, names[row[0]]) for row in make_skewed_rows() if row[0] in names]
    missing = [row for row in make_skewed_rows() if row[0] not in names]
    expected = {
        "left": found + [(*row, None) for row in missing],
        "inner": found,
        "left_semi": [row[:-1] for row in found],
        "left_anti": missing,
    }
    table = frame(splitting, names.items(), "a string, name int")
    rows = frame(splitting, make_skewed_rows(), SKEWED_SCHEMA)
    assert to_multiset(lookup_join(rows, table, ["a"], how)) == to_multiset(
        expected[how]
    )


def test_a_large_table_is_narrowed_to_the_keys_asked_for(splitting):
    table = splitting.range(500)
    asking = splitting.range(498, 503)
    assert to_multiset(prefilter_by_keys(table, asking, ["id"])) == to_multiset(
        [(498,), (499,)]
    )

    many = splitting.range(0, 3_000_000, 10)
    passed = prefilter_by_keys(splitting.range(3_000_000), many, ["id"])
    wanted, total = passed.agg(F.count_if(F.col("id") % 10 == 0), F.count("*")).first()
    assert wanted == 300_000 and total < 303_000

    keyed = table.select(
        F.nullif("id", F.lit(0)).alias("id"), F.col("id").alias("value")
    )
    assert lookup_join(
        frame(splitting, [(None,)], "id long"), keyed, ["id"]
    ).collect() == [(None, 0)]


def test_sizes_are_those_of_the_sources(spark, tmp_path):
    stored = save(spark.range(1000), SharedPath(spark, tmp_path / "rows")).filter(
        "id < 3"
    )
    assert source_bytes(stored) == sum(
        p.stat().st_size for p in tmp_path.glob("rows/*.parquet")
    )
    assert can_broadcast(stored) and not can_broadcast(
        spark.range(10**7).filter("id < 3")
    )
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long"))


def test_pairing_keeps_the_diagonal_of_all_candidates(any_spark):
    rows = frame(any_spark, make_skewed_rows(), SKEWED_SCHEMA)
    is_left = F.col("id") % 3 == 0
    expected = dict.fromkeys(range(300))
    for key, group in group_by_key(
        sort_rows(make_skewed_rows()), lambda row: row[0]
    ).items():
        sides = group_by_key((row[3] for row in group), lambda number: number % 3 == 0)
        for i, left in enumerate(sides[True]):
            for j, right in enumerate(sides[False]):
                if i == j and key is not None:
                    expected |= {left: right, right: left}
    partners = with_partner(rows, ["a"], ["at", "id"], is_left, ["id"]).select(
        "id", "partner_id"
    )
    flags = with_match_flag(rows, ["a"], ["at", "id"], is_left).select("id", "matched")
    assert to_multiset(partners) == to_multiset(expected.items())
    assert to_multiset(flags) == to_multiset(
        (key, partner is not None) for key, partner in expected.items()
    )
    right = with_match_flag_against(
        rows.filter(~is_left), rows.filter(is_left), ["a"], ["at", "id"]
    )
    assert to_multiset(right.select("id", "matched")) == to_multiset(
        flags.filter(~is_left)
    )


def test_the_first_row_wins_whole(spark):
    rows = frame(
        spark, [("k", 2, 5), ("k", 1, None), ("k", 1, None)], "key string, n int, v int"
    )
    assert to_multiset(first_row_per_key(rows, "key", ["n"])) == to_multiset(
        [("k", 1, None)]
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_first_rows_of_each_group(splitting, count):
    rows = splitting.range(1300).withColumn("key", F.col("id") < 2)
    expected = [
        (0, True, 1),
        (1, True, 2),
        *((n + 1, False, n) for n in range(1, count + 1)),
    ]
    assert to_multiset(top_n_per_group(rows, ["key"], ["id"], count)) == to_multiset(
        expected
    )


def make_two_sided_rows(largest=12):
    """Rows of (group, left, value, id) in many small groups and one large, with many ties."""
    random = Random(3)
    groups = [0] * 150 + [
        group for group in range(1, 120) for _ in range(random.randint(1, 9))
    ]
    return [
        (g, random.random() < 0.5, random.randint(1, largest), n)
        for n, g in enumerate(groups)
    ]


TWO_SIDED_SCHEMA = "group int, left boolean, value long, id int"
VALUE_COUNTS_SCHEMA = "group int, left boolean, value long, copies long"


def make_value_counts_df(spark, rows):
    return frame(
        spark,
        [(*key, n) for key, n in Counter(row[:3] for row in rows).items()],
        VALUE_COUNTS_SCHEMA,
    )


def split_groups_by_side(rows):
    for group, members in group_by_key(
        sorted(rows, key=lambda r: r[2:]), lambda r: r[0]
    ).items():
        yield group, [r[2:] for r in members if r[1]], [
            r[2:] for r in members if not r[1]
        ]


def test_reach_serves_seekers_in_order_with_the_first_free_offer(any_spark):
    expected = []
    for _, seekers, offers in split_groups_by_side(make_two_sided_rows()):
        for value, seeker in seekers:
            if offer := next(
                (o for o in offers if value - 1 <= o[0] <= value + 2), None
            ):
                offers.remove(offer)
                expected.append((seeker, offer[1]))
    pairs = pair_within_range(
        frame(any_spark, make_two_sided_rows(), TWO_SIDED_SCHEMA),
        ["group"],
        is_seeker=F.col("left"),
        low=F.col("value") - 1,
        high=F.col("value") + 2,
        point=F.col("value"),
        tiebreak="id",
        take=["id"],
    )
    assert to_multiset(pairs.select("id", "partner_id")) == to_multiset(expected)


def test_least_total_distance_is_the_minimum_over_all_assignments(any_spark):
    expected = []
    for group, *sides in split_groups_by_side(make_two_sided_rows(largest=40)):
        left, right = ([value for value, _ in side] for side in sides)
        few, many = sorted([left, right], key=len)
        if not few:
            continue
        least = brute_force.min_assignment_cost(left, right)
        if len(many) < 10:
            choices = permutations(many, len(few))
            assert least == min(
                sum(map(lambda a, b: abs(a - b), few, c)) for c in choices
            )
        expected.append((group, len(left), len(right), least))
    assert to_multiset(
        compute_min_total_distances(
            make_value_counts_df(any_spark, make_two_sided_rows(largest=40))
        )
    ) == to_multiset(expected)


def test_least_total_distance_of_much_repeated_numbers(spark):
    rows = [(0, True, 10, 250_000), (0, False, 9, 100_001), (0, False, 13, 200_000)]
    expected = [(0, 250_000, 300_001, 100_001 * 1 + 149_999 * 3)]
    assert (
        compute_min_total_distances(frame(spark, rows, VALUE_COUNTS_SCHEMA)).collect()
        == expected
    )


def compute_min_total_distances(rows):
    return min_total_distance(
        rows, ["group"], is_left=F.col("left"), value="value", copies=F.col("copies")
    )


def test_nearest_offer_prefers_the_lower_value_then_the_lower_id(any_spark):
    expected = [
        (
            seeker,
            min(offers, key=lambda o: (abs(o[0] - value), o), default=(None, None))[1],
        )
        for _, seekers, offers in split_groups_by_side(make_two_sided_rows(largest=200))
        for value, seeker in seekers
    ]
    rows = frame(any_spark, make_two_sided_rows(largest=200), TWO_SIDED_SCHEMA)
    found = nearest_join(
        rows, ["group"], is_seeker=F.col("left"), value="value", tiebreak="id"
    )
    assert to_multiset(found.select("id", "nearest.id")) == to_multiset(expected)


def test_chain_ends_tell_long_chains_loops_and_stars_apart(any_spark):
    nodes = Random(5).sample(range(1000), 400)
    chain = nodes[:130]
    loop = nodes[130:167]
    tail = nodes[167:230]
    star = nodes[230:398]
    links = dict(zip(chain, chain[1:], strict=False))
    links |= dict(zip(tail + loop, tail[1:] + loop + loop[:1], strict=True))
    links |= dict.fromkeys(star, -1) | {
        nodes[398]: nodes[399],
        nodes[399]: nodes[398],
        -2: -2,
    }
    expected = [(node, chain[-1], False) for node in chain[:-1]]
    expected += [(node, min(loop), True) for node in tail + loop]
    expected += [(node, -1, False) for node in star]
    expected += [(node, min(nodes[398:]), True) for node in nodes[398:]] + [
        (-2, -2, True)
    ]
    ends = chain_ends(frame(any_spark, links.items(), "node int, target int"))
    assert to_multiset(ends) == to_multiset(expected)
