"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import counting_work, frame
from tieout.operators.reach import pair_within_range
from tieout.operators.sizes import ROWS_PER_TASK_SETTING
from tieout.operators.windows import with_window_aggregates, position
from tieout.plans.importing import new_system_rows
from tieout.queries import leftovers, reconciliation
from tieout.schemas import SYSTEM_FEED
from tieout.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}$", plan, re.MULTILINE))


def test_pairing_shuffles_once_and_pushes_down_filters(spark, messy_tables, plan_of):
    plan = plan_of(reconciliation.match_pairs(spark, messy_tables))
    assert count_plan_nodes(plan, "Exchange") == 1 and "Join" not in plan
    system_filters, bank_filters = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(filename," in system_filters
        and "GreaterThanOrEqual(transactiontime," in system_filters
    )
    assert (
        "EqualTo(reconcilefile," in bank_filters
        and "LessThanOrEqual(date," in bank_filters
    )


def test_summary_prunes_id_columns_and_avoids_sort(spark, messy_tables, plan_of):
    plan = plan_of(reconciliation.reconcile_summary(spark, messy_tables))
    assert not re.search("trxid|uniqueidentifier|Sort", plan)


def test_hot_key_ranking_is_partitioned_by_bucket(splitting, messy_tables, plan_of):
    plan = plan_of(leftovers.open_item_aging(splitting, messy_tables))
    id_windows = re.findall(r"windowspecdefinition\([^)]*\bid#", plan)
    assert id_windows and all("_piece" in window for window in id_windows)


def test_hot_key_pairing_rescans_each_source_at_most_once(
    splitting, messy_tables, plan_of
):
    plan = plan_of(reconciliation.match_pairs(splitting, messy_tables))
    assert "_piece" in plan and plan.count("system_trx.parquet") == 1


def test_single_hot_group_avoids_nested_loop_join(splitting, plan_of):
    plan = plan_of(
        with_window_aggregates(splitting.range(500), [], ["id"], place=position())
    )
    assert "_piece" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_range_pairing_samples_and_shuffles_unskewed_groups_once(spark, plan_of):
    session = spark.newSession()
    count = 100_000
    id_col = F.col("id")
    session.conf.set(ROWS_PER_TASK_SETTING, 2000)
    df = materialize(session.range(count).withColumn("key", id_col % 1001))
    range_args = {
        "is_seeker": id_col % 2 == 0,
        "low": id_col,
        "high": id_col + 1001,
        "point": id_col,
    }
    with counting_work(session) as metrics:
        pairs_df = pair_within_range(
            df, ["key"], **range_args, tiebreak="id", take=["id"]
        )
    assert (metrics.rows_scanned, metrics.rows_written) == (count, 0)
    assert count_plan_nodes(plan_of(pairs_df), "Exchange") == 1
    assert pairs_df.filter("partner_id = id + 1001").count() == (count - 1000) // 2


def test_small_feed_does_not_shuffle_large_ledger(spark, plan_of):
    ledger_df = spark.range(5_000_000).selectExpr("string(id) AS trxid")
    feed_df = materialize(
        frame(spark, [("7", None, None, None, "1.csv", 2)], SYSTEM_FEED)
    )
    new_rows_df = new_system_rows(feed_df, ledger_df)
    assert (
        "BroadcastHashJoin LeftSemi" in plan_of(new_rows_df) and new_rows_df.isEmpty()
    )


def test_bank_report_prunes_transaction_id(spark, messy_tables, plan_of):
    assert "trxid" not in plan_of(
        reconciliation.missing_bank_totals(spark, messy_tables)
    )


def test_largest_open_items_applies_group_limit_before_shuffle(
    spark, messy_tables, plan_of
):
    plan = plan_of(leftovers.largest_open_items(spark, messy_tables))
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "job",
    [
        leftovers.discrepancy_least_total,
        leftovers.match_posting_lag,
        leftovers.match_within_tolerance,
        leftovers.discrepancy_nearest_amount,
        reconciliation.match_ambiguous_cells,
    ],
)
def test_matching_jobs_avoid_candidate_pair_joins(spark, messy_tables, plan_of, job):
    assert not re.search("Join|Cartesian", plan_of(job(spark, messy_tables)))
