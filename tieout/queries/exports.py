"""Jobs that export stored rows as CSV files in the import format."""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.times import time_literal
from tieout.plans import exports
from tieout.queries.defaults import SEED, WEEK_END, WEEK_START
from tieout.sources.dataset import Dataset
from tieout.sources.scratch import work_folder


def export_system_csv(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the full ledger as CSV files and return their contents."""
    target = work_folder(spark, "system-export", folder)
    return exports.export_system(
        Dataset(spark, sf_dir).system, target, int(time.time())
    )


def export_bank_csv_signed(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all statement rows as CSV files per bank (debits negative); return their contents."""
    target = work_folder(spark, "bank-export", folder)
    return exports.export_bank(Dataset(spark, sf_dir).bank, target, int(time.time()))


def export_sample_files(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    first: datetime = WEEK_START,
    last: datetime = WEEK_END,
    seed: int = SEED,
) -> DataFrame:
    """Write system and bank folders sampled from one week of the ledger, for test runs."""
    in_week = F.col("transactiontime").between(time_literal(first), time_literal(last))
    week_rows = Dataset(spark, sf_dir).system.filter(in_week)
    target = work_folder(spark, "samples", folder)
    return exports.export_samples(week_rows, target, int(time.time()), seed)
