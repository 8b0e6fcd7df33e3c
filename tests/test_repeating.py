"""Test that jobs that write data persist what they return and are idempotent."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests import messy
from tests.support import to_multiset, write_tables
from tieout.plans import importing, pair_map
from tieout.queries import intake, reconciliation
from tieout.queries.defaults import FROM_DATE, TO_DATE
from tieout.queries.inputs import load_latest_run_items
from tieout.sources.books import PAIR_MAP
from tieout.sources.dataset import Dataset
from tieout.sources.scratch import materialize


@pytest.fixture
def data(spark, messy_tables):
    return Dataset(spark, messy_tables)


def test_feed_merge_is_idempotent(data):
    books = data.books
    new_system = to_multiset(importing.merge_system_feed(books, data.system_feed))
    new_bank = to_multiset(importing.merge_bank_feed(books, data.bank_feed))
    assert new_system and importing.merge_system_feed(books, data.system_feed).isEmpty()
    assert new_bank and importing.merge_bank_feed(books, data.bank_feed).isEmpty()
    assert to_multiset(books.system) == to_multiset(data.system) + new_system
    assert to_multiset(books.bank) == to_multiset(data.bank) + new_bank


@pytest.mark.parametrize("update", [pair_map.upsert_pairs, pair_map.rebuild])
def test_pair_map_update_is_idempotent(data, update):
    books = data.books
    items = load_latest_run_items(data, FROM_DATE, TO_DATE)
    first_run, second_run = (
        to_multiset(update(books, items).select(pair_map.ENTRY_COLUMNS))
        for _ in range(2)
    )
    assert (
        to_multiset(data.pair_map)
        != first_run
        == second_run
        == to_multiset(books.pair_map)
    )
    assert books.table(PAIR_MAP).version == 1


def test_incremental_pairing_preserves_stored_pairs(data):
    first_df = pair_map.pair_incrementally(data.system, data.bank, data.pair_map).drop(
        "origin"
    )
    second_df = pair_map.pair_incrementally(
        data.system, data.bank, materialize(first_df)
    )
    assert to_multiset(second_df) == to_multiset(
        (*pair, "stored") for pair in first_df.collect()
    )


def test_audit_sample_depends_on_seed_not_row_order(spark, messy_tables, tmp_path):
    def sample(folder, seed):
        return to_multiset(
            reconciliation.sample_pairs_per_bank(spark, folder, size=5, seed=seed)
        )

    reversed_tables = write_tables(
        tmp_path, {name: rows[::-1] for name, rows in messy.tables().items()}
    )
    assert (
        sample(messy_tables, 1) == sample(reversed_tables, 1) != sample(messy_tables, 2)
    )


@pytest.mark.parametrize(
    "job", [intake.quarantine_bad_lines, reconciliation.match_status_ledger]
)
def test_written_output_matches_result_and_is_not_overwritten(data, tmp_path, job):
    arguments = data.spark, str(data.folder), str(tmp_path / "out")
    result = to_multiset(job(*arguments))
    with pytest.raises(AnalysisException, match="already exists"):
        job(*arguments)
    assert result and to_multiset(pq.read_table(tmp_path / "out")) == result
