"""Predefined corpus jobs over a folder with the Parquet tables `documents`, `labels` and `pages`.

`sql/` contains DuckDB reference queries for the output columns that plain SQL can compute. The
tests validate the jobs against those queries.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import exact_dedup, mixing, sentence_pieces, simhash
from tieout.llm.licenses import scan_licenses
from tieout.llm.site_templates import extract_main_text
from tieout.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tieout.sources.paths import SharedPath

# Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (1, 2, 3)
FOLDS, HELD_OUT_FOLD = 3, 1


def read_reference_sql(
    name: str, folder: Path = Path(__file__).with_name("sql")
) -> str:
    return (folder / f"{name}.sql").read_text("utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(SharedPath(spark, folder).glob(f"{name}.parquet"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, excluding the held-out evaluation fold."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count for a mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and phrase match positions."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("matches")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among duplicates that differ only in whitespace."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their hashes are within a Hamming distance of four.
    """
    return simhash.near_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    docs = read_table(spark, folder, "documents")
    return sentence_pieces.encode(docs, sentence_pieces.read_model(spark), verify=True)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template."""
    return extract_main_text(read_table(spark, folder, "pages"))


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)
