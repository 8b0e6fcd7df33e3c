"""Jobs that update the persisted pair map and check its integrity."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import pair_map
from tieout.queries.defaults import FROM_DATE, TO_DATE
from tieout.queries.inputs import load_all_items, load_latest_run_items
from tieout.sources.dataset import Dataset


def reconcile_map_upsert(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Upsert the latest run's pairs; return all map entries as 'inserted', 'updated' or 'kept'."""
    dataset = Dataset(spark, sf_dir)
    return pair_map.upsert_pairs(
        dataset.books, load_latest_run_items(dataset, from_date, to_date)
    )


def map_rebuild_scope(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Replace a period's map entries, including stale and duplicate ones, with recomputed pairs."""
    dataset = Dataset(spark, sf_dir)
    return pair_map.rebuild(
        dataset.books, load_latest_run_items(dataset, from_date, to_date)
    )


def match_keep_stored_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match incrementally: preserve stored pairs that are still valid and match only the rest."""
    dataset = Dataset(spark, sf_dir)
    return pair_map.pair_incrementally(dataset.system, dataset.bank, dataset.pair_map)


def map_stale_pairs(
    spark: SparkSession, sf_dir: str, from_date: str = FROM_DATE, to_date: str = TO_DATE
) -> DataFrame:
    """Find transactions unmatched in the summary but hidden from reports by a stale map entry."""
    dataset = Dataset(spark, sf_dir)
    return pair_map.stale_entries(
        load_latest_run_items(dataset, from_date, to_date), dataset.pair_map
    )


def map_duplicate_bank_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find statement rows mapped to more than one transaction, with the amounts affected."""
    dataset = Dataset(spark, sf_dir)
    return pair_map.duplicate_bank_ids(dataset.system, dataset.bank, dataset.pair_map)


def map_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find map entries whose referenced rows are missing or differ in file, day, type or amount."""
    dataset = Dataset(spark, sf_dir)
    return pair_map.find_invalid_entries(dataset.system, dataset.bank, dataset.pair_map)


def map_conflict_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group conflicts between stored and recomputed pairs into cases to approve as a unit."""
    return pair_map.conflict_cases(
        load_all_items(spark, sf_dir), Dataset(spark, sf_dir).pair_map
    )
