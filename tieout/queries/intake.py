"""Ingestion jobs: parse input files, merge staged feeds, and audit rejected or dropped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.names import bank_from_filename
from tieout.plans import delivery_audit, importing
from tieout.session import run_concurrently
from tieout.sources.csv_in import (
    BANK_LAYOUT,
    SYSTEM_LAYOUT,
    bad_lines,
    select_valid_rows,
    parse_lines,
    rejected_files,
)
from tieout.sources.dataset import Dataset
from tieout.sources.scratch import save, work_folder


def parse_system_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid system CSV lines into typed rows, before file rejection and deduplication."""
    return select_valid_rows(
        parse_lines(Dataset(spark, sf_dir).system_lines, SYSTEM_LAYOUT)
    )


def parse_bank_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid statement CSV lines into typed rows with a signed amount and a bank name."""
    rows = select_valid_rows(
        parse_lines(Dataset(spark, sf_dir).bank_lines, BANK_LAYOUT)
    )
    return rows.withColumn("bank", bank_from_filename(F.col("filename")))


def quarantine_bad_lines(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine lines that cause a file rejection, with the reason, for the sender to correct."""
    return save(
        _bad_lines(Dataset(spark, sf_dir)), work_folder(spark, "quarantine", folder)
    )


def import_rejected_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files an import would reject, each with the line and reason of its first error."""
    return rejected_files(_bad_lines(Dataset(spark, sf_dir)))


def import_file_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each input file's status (ignored, rejected or loaded) and how many rows it adds."""
    dataset = Dataset(spark, sf_dir)
    system_log, bank_log = run_concurrently(
        spark,
        lambda: delivery_audit.file_log(
            dataset.system_lines, SYSTEM_LAYOUT, dataset.system
        ),
        lambda: delivery_audit.file_log(dataset.bank_lines, BANK_LAYOUT, dataset.bank),
    )
    return system_log.unionByName(bank_log)


def merge_system_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert staged transactions with new ids into the ledger and return the inserted rows."""
    dataset = Dataset(spark, sf_dir)
    return importing.merge_system_feed(dataset.books, dataset.system_feed)


def merge_bank_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert staged statement rows with new ids and return the inserted rows."""
    dataset = Dataset(spark, sf_dir)
    return importing.merge_bank_feed(dataset.books, dataset.bank_feed)


def system_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find corrections that an import drops because their transaction id is a duplicate."""
    dataset = Dataset(spark, sf_dir)
    return delivery_audit.system_conflicts(dataset.system_feed, dataset.system)


def bank_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find statement rows dropped on import whose id exists with another bank, value or run."""
    dataset = Dataset(spark, sf_dir)
    return delivery_audit.bank_conflicts(dataset.bank_feed, dataset.bank)


def _bad_lines(dataset: Dataset) -> DataFrame:
    system = bad_lines(parse_lines(dataset.system_lines, SYSTEM_LAYOUT), SYSTEM_LAYOUT)
    return system.unionByName(
        bad_lines(parse_lines(dataset.bank_lines, BANK_LAYOUT), BANK_LAYOUT)
    )
