"""From raw documents to token ids: drop toxic texts and duplicates, mix the sources, encode.

Each stage takes the session, the previous stage's output, and the input table directory. Its result
is written to Parquet before the next stage starts, so executor loss recomputes at most one stage.

All stages treat null text as empty, never truncate text, and return empty output for empty input.
All but the last preserve the input columns, regardless of their names and values.
"""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import exact_dedup, mixing, queries, sentence_pieces, simhash, toxicity
from tieout.session import build_session
from tieout.sources.paths import Location, OwnFolder, SharedPath
from tieout.sources.scratch import save, scratch_scope, shared_folder

INPUT_TABLES = ("documents.parquet", "labels.parquet")
# Marker file in the output directory that records the input version of its checkpoints.
INPUT_VERSION_MARKER = "_input"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on `sf_dir` labels. Identical texts score the same."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, with up to three exact copies per row. Null counts as a source."""
    return mixing.mix(docs, mixing.cyclic_weights(docs, queries.WEIGHT_CYCLE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `ids`, `n_tokens` and `round_trip` per row, keeping duplicates."""
    model = sentence_pieces.read_model(spark)
    return sentence_pieces.encode(docs, model, keep=("doc_id", "source"), verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all STAGES to the folder's `documents`. The result stays in `spark.checkpoint.dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = OwnFolder(shared_folder(spark), name)
        with scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), stage_dir / "rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: Location
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage to `output/<stage name>`.

    A checkpoint directory appears only once complete, so a rerun after an application failure
    resumes from the last checkpoint. `output` must be new, empty, or the output of a previous run
    on the same input files. Returns each stage's DataFrame, keyed by stage name.
    """
    output_dir = SharedPath(spark, output)
    _ensure_same_input_version(output_dir, _input_version(SharedPath(spark, sf_dir)))
    docs = queries.read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with scratch_scope(spark), OwnFolder(output_dir, "_draft") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(str(staging_dir / name))
                (staging_dir / name).move_to(output_dir / name)
        docs = results[name] = spark.read.parquet((output_dir / name).escaped)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help=f"the folder with {' and '.join(INPUT_TABLES)}")
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run to finish"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        results = run_with_checkpoints(spark, args.tables, args.output)
    except (FileExistsError, AnalysisException) as error:
        parser.error(str(error))
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


def _input_version(tables: SharedPath) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    reader = tables.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(tables.exactly(INPUT_TABLES))
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def _ensure_same_input_version(output_dir: SharedPath, version: str) -> None:
    """Record the input version in an empty directory; raise if the marker is missing or differs."""
    marker = output_dir / INPUT_VERSION_MARKER
    if all(name.startswith(("_", ".")) for name in output_dir.names()):
        marker.create_once(version)
    if not marker.exists() or marker.read_text() != version:
        raise FileExistsError(
            f"{output_dir} is neither empty nor the output of these input files"
        )


if __name__ == "__main__":
    main()
