"""Test model accuracy on held-out data and check for leakage past the training cutoff."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from statistics import mean

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute_force, messy
from tests.brute_force import group_by_key
from tests.support import (
    Case,
    to_multiset,
    frame,
    read_table,
    run_concurrently,
    write_tables,
)
from tieout.learning.pair_scores import build_pair_features
from tieout.queries import predictions
from tieout.queries.defaults import FORECAST_CUTOFF, REVIEW_CUTOFF, RISK_CUTOFF

# Job name -> (prediction column, key columns).
PREDICTION_COLUMNS = {
    "learn_pair_scores": ("score", ["review_id"]),
    "learn_bank_fees": ("expected_fee", ["review_id"]),
    "learn_open_risk": ("risk", ["trxid"]),
    "learn_statement_volume": ("expected_rows", ["bank", "date"]),
    "learn_unusual_open_items": ("score", ["side", "id"]),
    "match_net_of_fees": ("fee", ["trxid"]),
}
JOBS = [getattr(predictions, name) for name in PREDICTION_COLUMNS]


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def held_out(spark, large):
    results = Case(spark, large).run(JOBS)
    return lambda name: results[name].result().to_pylist()


def roc_auc(scores_and_labels):
    """Return the probability that a positive outranks a negative, given (score, label) pairs."""
    samples = pd.DataFrame(scores_and_labels, columns=["score", "truth"])
    n_pos = samples.truth.sum()
    return (samples.score.rank()[samples.truth].mean() - (n_pos + 1) / 2) / (
        len(samples) - n_pos
    )


def test_pair_scores_meet_auc_threshold_on_held_out_reviews(held_out, large):
    test_reviews = [
        r
        for r in read_table(large, "pair_reviews")
        if r["proposed_at"] >= REVIEW_CUTOFF
    ]
    scores = {row["review_id"]: row["score"] for row in held_out("learn_pair_scores")}
    assert scores.keys() == {review["review_id"] for review in test_reviews}
    labeled = [r for r in test_reviews if r["same_payment"] is not None]
    assert (
        roc_auc([(scores[r["review_id"]], r["same_payment"]) for r in labeled]) >= 0.88
    )


def test_most_fee_predictions_are_within_tolerance(held_out):
    rows = held_out("learn_bank_fees")
    assert (
        mean(abs(row["expected_fee"] / float(row["fee"]) - 1) <= 0.05 for row in rows)
        >= 0.75
    )


def test_open_risk_outperforms_hour_of_day_baseline(held_out, large):
    matched = brute_force.match_by_key(*brute_force.read_items(large))
    times = {r["trxid"]: r["transactiontime"] for r in read_table(large, "system_trx")}
    train_ids = {
        key for key, time in times.items() if time and time.date() < RISK_CUTOFF
    }
    by_hour = group_by_key(train_ids, lambda key: times[key].hour)
    unmatched_rates = {
        hour: mean(key not in matched for key in keys) for hour, keys in by_hour.items()
    }
    rows = held_out("learn_open_risk")
    labels = {
        key: key not in matched
        for key, time in times.items()
        if time and key not in train_ids
    }
    assert {row["trxid"]: row["unmatched"] for row in rows} == labels
    baseline = roc_auc(
        [(unmatched_rates[times[key].hour], label) for key, label in labels.items()]
    )
    assert roc_auc([(row["risk"], row["unmatched"]) for row in rows]) >= baseline + 0.02


def test_volume_forecast_error_is_within_tolerance(held_out, large):
    row_counts = to_multiset(
        (row["bank"], row["date"]) for row in read_table(large, "bank_trx")
    )
    rows = held_out("learn_statement_volume")
    assert len(rows) == 7 * len(
        {bank for bank, day in row_counts if day and day < FORECAST_CUTOFF}
    )
    assert all(
        row["actual_rows"] == row_counts[row["bank"], row["date"]] for row in rows
    )
    error = sum(abs(row["expected_rows"] - row["actual_rows"]) for row in rows)
    assert error <= 0.12 * sum(row["actual_rows"] for row in rows)


def test_net_of_fee_matches_use_open_items_and_agree_with_held_out_labels(
    spark, large, tmp_path
):
    reviews = pq.read_table(f"{large}/pair_reviews.parquet")
    is_train = pc.field("review_id").isin(reviews["review_id"].to_pylist()[::4])
    pq.write_table(reviews.filter(is_train), tmp_path / "pair_reviews.parquet")
    for name in ("system_trx.parquet", "bank_trx.parquet"):
        shutil.copy(f"{large}/{name}", tmp_path)
    matches_df = predictions.match_net_of_fees(spark, str(tmp_path))
    pairs = set(to_multiset(matches_df.select("trxid", "uniqueidentifier")))

    system, bank = (
        {item.id for item in side}
        for side in brute_force.get_non_null_unmatched_items(large)
    )
    for trxid, identifier in pairs:
        system.remove(trxid)
        bank.remove(identifier)
    held_out_pairs = pairs - set(
        to_multiset(reviews.filter(is_train).select(["trxid", "uniqueidentifier"]))
    )
    labels = [
        review["same_payment"]
        for review in reviews.to_pylist()
        if (review["trxid"], review["uniqueidentifier"]) in held_out_pairs
    ]
    assert labels.count(True) > max(1000, 15 * labels.count(False))


def test_lag_feature_is_clipped_and_null_for_missing_date(spark):
    days = [(None,), (date(2025, 1, 1),), (date(2025, 3, 5),), (date(2025, 12, 1),)]
    pairs = [((date(2025, 3, 4),), day) for day in days]
    df = frame(spark, pairs, "system struct<day: date>, statement struct<day: date>")
    assert to_multiset(df.select(build_pair_features()["lag"])) == to_multiset(
        [(None,), (-2,), (1,), (8,)]
    )


def test_predictions_have_unique_keys_and_bounded_values(case):
    for name, future in case.run(JOBS).items():
        prediction_col, key_cols = PREDICTION_COLUMNS[name]
        table = future.result()
        assert len(to_multiset(table.select(key_cols))) == len(table)
        assert all(0 <= value < 1e12 for value in table[prediction_col].to_pylist())


def test_post_cutoff_data_does_not_leak_into_predictions(spark, messy_tables, tmp_path):
    tables = messy.tables()
    flipped = [
        (*r[:4], r[4] if r[3] < REVIEW_CUTOFF else not r[4])
        for r in tables["pair_reviews"]
    ]

    def get_statements_before(cutoff):
        return {
            "bank_trx": [
                row for row in tables["bank_trx"] if row[4] and row[4] < cutoff
            ]
        }

    # Confirmed reviews after the cutoff must not affect the fee model, regardless of volume.
    confirmed = [r for r in tables["pair_reviews"] if r[3] >= REVIEW_CUTOFF and r[4]]
    duplicates = [(-1 - i, *review[1:]) for i, review in enumerate(confirmed * 20)]
    overrides = {
        "learn_pair_scores": {"pair_reviews": flipped},
        "learn_bank_fees": {"pair_reviews": tables["pair_reviews"] + duplicates},
        "learn_open_risk": get_statements_before(RISK_CUTOFF),
        "learn_statement_volume": get_statements_before(FORECAST_CUTOFF),
    }

    def predict_on_original_and_modified(name):
        (tmp_path / name).mkdir()
        prediction_col, key_cols = PREDICTION_COLUMNS[name]
        folders = messy_tables, write_tables(tmp_path / name, tables | overrides[name])
        return [
            to_multiset(
                getattr(predictions, name)(spark, f).select(*key_cols, prediction_col)
            )
            for f in folders
        ]

    for name, future in run_concurrently(
        predict_on_original_and_modified, overrides
    ).items():
        before, after = future.result()
        if name == "learn_bank_fees":
            after = to_multiset(row for row in after.elements() if row[0] >= 0)
        assert before and before == after, name


def test_net_of_fee_matching_learns_fee_schedule_despite_outliers(spark, tmp_path):
    system, bank, reviews = [], [], []
    for i in range(40):
        amount = Decimal(1000 + 137 * i)
        trx_type = ["DEBIT", "CREDIT"][i % 2]
        fee = 5 + amount / 100 if i % 10 else Decimal("333.33")
        posted_amount = amount + fee if trx_type == "DEBIT" else amount - fee
        system.append((f"t{i}", amount, trx_type, datetime(2025, 3, 1, 9), "1.csv"))
        bank.append(
            (f"b{i}", posted_amount, trx_type, "ZINTARA", date(2025, 3, 1), "1.csv")
        )
        reviews.append((i, f"t{i}", f"b{i}", datetime(2025, 3, 2), True))
    tables = {"system_trx": system, "bank_trx": bank, "pair_reviews": reviews[:25]}
    pairs_df = predictions.match_net_of_fees(spark, write_tables(tmp_path, tables))
    expected = [(f"t{i}", f"b{i}") for i in range(40) if i % 10]
    assert to_multiset(pairs_df.select("trxid", "uniqueidentifier")) == to_multiset(
        expected
    )


def test_most_anomalous_open_item_ranks_first(any_spark, tmp_path):
    def make_system_row(trxid, amount, hour):
        return trxid, Decimal(amount), "CREDIT", datetime(2025, 3, 4, hour), "1.csv"

    system = [make_system_row(f"t{i}", 100, 10) for i in range(9)]
    system += [
        make_system_row("night", 100, 3),
        make_system_row("odd", "7654321.09", 3),
        make_system_row("u", 100, 10),
    ]
    bank = [
        (f"b{n}", Decimal(100), "CREDIT", "A", date(2025, 3, 4), "1.csv")
        for n in range(10)
    ]
    folder = write_tables(tmp_path, {"system_trx": system, "bank_trx": bank})
    ranked = (
        predictions.learn_unusual_open_items(any_spark, folder)
        .orderBy("position")
        .collect()
    )
    assert [(row.id, row.position) for row in ranked] == [("odd", 1), ("u", 2)]
    assert ranked[0].score > 5 and ranked[1].score == 0
