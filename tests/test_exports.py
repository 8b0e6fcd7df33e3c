"""Tests for export/import round trips and for unbiased, reproducible sampling."""

from collections import Counter
from datetime import datetime
from uuid import UUID

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import to_multiset, frame, read_csv, read_table, write_files
from tieout import schemas
from tieout.functions.money import signed_amount
from tieout.functions.names import seeded_hash
from tieout.operators.sampling import exact_sample
from tieout.plans.exports import (
    SAMPLE_BANKS,
    export_bank,
    export_system,
    generate_synthetic_transactions,
)
from tieout.plans.importing import import_bank_files, import_system_files
from tieout.plans.run import import_and_reconcile
from tieout.queries import exports
from tieout.queries.defaults import WEEK_END, WEEK_START
from tieout.sources.books import Books
from tieout.sources.csv_in import Delivery
from tieout.sources.dataset import Dataset
from tieout.sources.paths import SharedPath


def test_ledger_export_import_round_trip(case, tmp_path):
    write_files(tmp_path / "out", {"1.csv": ["earlier,1,,"]})
    ledger_rows = to_multiset(Dataset(case.spark, case.folder).system.drop("filename"))
    assert (
        to_multiset(
            exports.export_system_csv(case.spark, case.folder, str(tmp_path / "out"))
        )
        == ledger_rows
    )

    books = Books(case.spark, tmp_path / "books")
    import_system_files(books, Delivery(case.spark, tmp_path / "out"))
    [export_file] = (tmp_path / "out").glob("*.csv")
    assert to_multiset(books.system) == to_multiset(
        (*row, export_file.name) for row in ledger_rows.elements()
    )


def test_reconciliation_is_independent_of_export_partition_count(
    spark, messy_tables, tmp_path
):
    dataset = Dataset(spark, messy_tables)
    summaries = []
    for num_partitions in (1, 8):
        system_path, bank_path, books_path = (
            SharedPath(spark, tmp_path / f"{prefix}{num_partitions}")
            for prefix in "abc"
        )
        export_system(dataset.system.repartition(num_partitions), system_path, 100)
        export_bank(dataset.bank.repartition(num_partitions), bank_path, 100)
        assert (
            system_path.names() == ["100.csv"]
            and len((system_path / "100.csv").names()) == num_partitions
        )
        run = import_and_reconcile(
            Books(spark, books_path), system_path, bank_path, "2000-01-01", "2100-01-01"
        )
        summaries.append(run.summary.first())
    assert summaries[0] == summaries[1] and summaries[0].matched > 0
    assert (
        summaries[0].processed
        == dataset.system.dropna(subset="transactiontime").count()
    )


def test_export_rejects_newline_and_preserves_previous_export(spark, tmp_path):
    def export_row(trxid, unix_time):
        df = frame(spark, [(trxid, None, None, None)], schemas.SYSTEM_CSV)
        return export_system(df, SharedPath(spark, tmp_path), unix_time)

    previous_export_df = export_row("a\rb", 1)
    with pytest.raises(ValueError, match="line break"):
        export_row("a\nb", 2)
    assert [path.name for path in tmp_path.iterdir()] == ["1.csv"]
    assert previous_export_df.first().trxid == "a\rb"


def test_manually_edited_export_can_be_imported(spark, tmp_path):
    df = frame(spark, [("typo", None, None, None)], schemas.SYSTEM_CSV)
    export_system(df, SharedPath(spark, tmp_path / "out"), 1)
    [part_file] = tmp_path.glob("out/1.csv/part-*")
    part_file.write_text(part_file.read_text().replace("typo", "fine"))
    books = Books(spark, tmp_path / "books")
    import_system_files(books, Delivery(spark, tmp_path / "out/1.csv"))
    assert books.system.collect() == [("fine", None, None, None, "1.csv")]


def test_bank_statement_export_import_round_trip(case, tmp_path):
    stored_rows = read_table(case.folder, "bank_trx")
    signed_rows = [
        (key, -amount if amount and trx_type == "DEBIT" else amount, day, bank)
        for key, amount, trx_type, bank, day, _ in map(dict.values, stored_rows)
    ]
    folder = tmp_path / "out"
    assert to_multiset(
        exports.export_bank_csv_signed(case.spark, case.folder, str(folder))
    ) == to_multiset(signed_rows)

    books = Books(case.spark, tmp_path / "books")
    import_bank_files(books, Delivery(case.spark, folder), "1.csv")
    reimported_df = books.bank.withColumn(
        "amount", signed_amount(F.col("amount"), F.col("type"))
    )
    assert to_multiset(
        reimported_df.select(*schemas.BANK_CSV.names, "bank")
    ) == to_multiset(signed_rows)


def relative_frequencies(values):
    counts = Counter(values)
    return {value: count / counts.total() for value, count in counts.items()}


def test_system_and_bank_samples_are_unbiased_and_independent(
    spark, data_dir, tmp_path
):
    folder = str(data_dir / "sf0.1")
    population = {
        row["trxid"]: row
        for row in read_table(folder, "system_trx")
        if (row["amount"] or 0) > 0
        and WEEK_START <= (row["transactiontime"] or datetime.min) <= WEEK_END
    }
    sampled_rows = exports.export_sample_files(spark, folder, str(tmp_path)).collect()
    system_sample, bank_sample = (
        {r.trxid: r for r in sampled_rows if r.side == side}
        for side in ("system", "bank")
    )
    population_day_freqs = relative_frequencies(
        row["transactiontime"].date() for row in population.values()
    )
    for sample in (system_sample, bank_sample):
        assert len(sample) == 10_000 and sample.keys() <= population.keys()
        sample_day_freqs = relative_frequencies(row.day for row in sample.values())
        assert {
            day: sample_day_freqs.get(day, 0) for day in population_day_freqs
        } == approx(population_day_freqs, abs=0.03)
    assert len(system_sample.keys() & bank_sample.keys()) / 10_000 == approx(
        10_000 / len(population), abs=0.03
    )
    assert relative_frequencies(r.bank for r in bank_sample.values()) == approx(
        relative_frequencies(SAMPLE_BANKS), abs=0.03
    )
    for trxid, row in bank_sample.items():
        prefix, _, uuid_text = row.uniqueidentifier.partition("-")
        assert prefix == row.bank.lower() and UUID(uuid_text).version == 4
        source_row = population[trxid]
        assert row.amount == source_row["amount"] * (
            -1 if source_row["type"] == "DEBIT" else 1
        )

    [system_file] = (tmp_path / "system_trx").glob("*.csv")
    assert {row["trxid"] for row in read_csv(system_file)} == system_sample.keys()
    for bank in SAMPLE_BANKS:
        exported_rows = read_csv(*(tmp_path / "bank_trx").glob(f"{bank.lower()}_*.csv"))
        expected_ids = [
            r.uniqueidentifier
            for r in bank_sample.values()
            if r.bank == bank != SAMPLE_BANKS[-1]
        ]
        assert sorted(row["uniqueidentifier"] for row in exported_rows) == sorted(
            expected_ids
        )


def test_small_population_is_sampled_in_full(spark, messy_tables, empty_tables):
    sample_df = exports.export_sample_files(spark, messy_tables)
    system_ids, bank_ids = (
        to_multiset(sample_df.filter(sample_df.side == s).select("trxid"))
        for s in ("system", "bank")
    )
    assert system_ids and system_ids == bank_ids
    assert exports.export_sample_files(spark, empty_tables).isEmpty()


def test_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample(df, seed):
        return to_multiset(exact_sample(df, 50, seeded_hash(seed, "test", F.col("id"))))

    df = spark.range(5000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(3), 1)
        != collect_sample(df, 2)
    )


def test_generates_one_synthetic_transaction_per_second(spark):
    start_time = datetime(2025, 3, 9, 1, 30)
    end_time = datetime(2025, 3, 9, 3, 30)
    rows = generate_synthetic_transactions(
        spark, start_time, end_time, seed=1
    ).collect()
    timestamps = {row.transactiontime for row in rows}
    assert len(rows) == len(timestamps) == len({row.trxid for row in rows}) == 7201
    assert (min(timestamps), max(timestamps)) == (start_time, end_time)
    assert {row.amount for row in rows} <= set(range(0, 1_000_000, 1000))
    assert relative_frequencies(row.type for row in rows) == approx(
        {"DEBIT": 0.5, "CREDIT": 0.5}, abs=0.03
    )
