"""Export the books, or samples of them, in the same CSV format as the input files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schemas
from tieout.functions.money import signed_amount
from tieout.functions.names import seeded_hash, seeded_choice, seeded_uuid
from tieout.functions.times import add_seconds, time_literal
from tieout.operators.sampling import exact_sample
from tieout.session import run_concurrently
from tieout.sources.csv_out import DeliveryNames, publish_csv
from tieout.sources.paths import SharedPath
from tieout.sources.scratch import materialize

SAMPLE_SIZE = 10_000
# Fictional banks for sample statements. By default the last sends none, so some rows stay open.
SAMPLE_BANKS = ("QUORVEL", "ZINTARA", "HALVREK", "MIRESTAN", "TOVANIK")
SENDING_BANKS = SAMPLE_BANKS[:-1]
SYSTEM_SAMPLES = "system_trx"
BANK_SAMPLES = "bank_trx"


def export_system(
    system_df: DataFrame, output_dir: SharedPath, unix_time: int
) -> DataFrame:
    """Replace the directory's CSV files with one transaction file and return its contents."""
    return publish_csv(
        system_df, output_dir, schemas.SYSTEM_CSV.names, DeliveryNames(unix_time)
    )


def export_bank(
    bank_df: DataFrame,
    output_dir: SharedPath,
    unix_time: int,
    required_banks: Sequence[str] = (),
) -> DataFrame:
    """Replace the directory's CSV files with one statement per bank and return their contents.

    Amounts are signed. Banks in `required_banks` get a file even if they have no rows.
    """
    signed_df = bank_df.withColumn(
        "amount", signed_amount(F.col("amount"), F.col("type"))
    )
    filenames = DeliveryNames(unix_time)
    return publish_csv(
        signed_df,
        output_dir,
        schemas.BANK_CSV.names,
        filenames,
        per="bank",
        groups=required_banks,
    )


def export_samples(
    transactions: DataFrame,
    output_dir: SharedPath,
    unix_time: int,
    seed: int,
    sample_size: int = SAMPLE_SIZE,
    banks: Sequence[str] = SENDING_BANKS,
) -> DataFrame:
    """Write system and bank sample directories for a trial run, and return both samples.

    The two sides are sampled independently from the transactions with a positive amount, so each
    has rows missing from the other. Statements are written only for `banks`.
    """
    trxid = F.col("trxid")
    population = transactions.filter(F.col("amount") > 0).select(
        *schemas.SYSTEM_CSV.names,
        F.col("transactiontime").cast(schemas.DAY).alias("date"),
    )

    def draw_sample(side: str) -> DataFrame:
        sample_df = exact_sample(
            population, sample_size, seeded_hash(seed, side, trxid)
        )
        return materialize(sample_df.withColumn("side", F.lit(side)))

    def export_system_sample() -> DataFrame:
        sample_df = draw_sample(schemas.SYSTEM)
        export_system(sample_df, output_dir / SYSTEM_SAMPLES, unix_time)
        return sample_df

    def export_bank_sample() -> DataFrame:
        prefix = seeded_choice(
            tuple(map(str.lower, SAMPLE_BANKS)), seed, "which bank", trxid
        )
        sample_df = draw_sample(schemas.BANK).withColumns(
            {
                "bank": seeded_choice(SAMPLE_BANKS, seed, "which bank", trxid),
                "uniqueidentifier": F.concat_ws(
                    "-", prefix, seeded_uuid(seed, "statement", trxid)
                ),
            }
        )
        export_bank(
            sample_df.filter(F.col("bank").isin(*banks)),
            output_dir / BANK_SAMPLES,
            unix_time,
            banks,
        )
        return sample_df.withColumn(
            "amount", signed_amount(F.col("amount"), F.col("type"))
        )

    system_df, bank_df = run_concurrently(
        output_dir.spark, export_system_sample, export_bank_sample
    )
    return system_df.unionByName(bank_df, allowMissingColumns=True).select(
        "side",
        "trxid",
        F.col("date").alias("day"),
        "amount",
        "bank",
        "uniqueidentifier",
    )


def generate_synthetic_transactions(
    spark: SparkSession,
    start_time: datetime,
    end_time: datetime,
    seed: int,
    rows_per_second: int = 1,
) -> DataFrame:
    """Generate synthetic transactions at a constant rate, for sampling when no ledger exists yet.

    Amounts are multiples of 1,000 below one million. Debits and credits are equally likely.
    """
    row_id = F.col("id")
    num_seconds = int((end_time - start_time).total_seconds()) + 1
    return spark.range(num_seconds * rows_per_second).select(
        seeded_uuid(seed, "transaction", row_id).alias("trxid"),
        (F.pmod(seeded_hash(seed, "amount", row_id), 1000) * 1000)
        .cast(schemas.MONEY)
        .alias("amount"),
        seeded_choice((schemas.DEBIT, schemas.CREDIT), seed, "type", row_id).alias(
            "type"
        ),
        add_seconds(time_literal(start_time), F.floor(row_id / rows_per_second)).alias(
            "transactiontime"
        ),
    )
