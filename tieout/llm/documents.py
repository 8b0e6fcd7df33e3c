"""Read document columns and join per-document decisions back to the full rows.

Operators compute decisions on narrow projections keyed by ROW_KEY (document ID and text hash), so
rows with duplicate or null IDs still get separate decisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import join_null_safe
from tieout.operators.sizes import can_broadcast
from tieout.sources.scratch import materialize

ROW_KEY = ["doc_id", "text_hash"]
WHITE_SPACE = " \t\n\v\f\r"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def text_hash() -> Column:
    return F.xxhash64(sanitize_text()).alias("text_hash")


def with_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ROW_KEY and `extra_cols`, nesting the input columns in `row` to avoid name collisions."""
    return docs.select(doc_id(), text_hash(), *extra_cols, F.struct("*").alias("row"))


def join_decisions(
    df: DataFrame, decisions: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join materialized `decisions` (one per key), broadcasting them if their measured size is small.

    Otherwise they are shuffled. Both sides are plain scans, so AQE can split skewed keys.
    """
    right_df = F.broadcast(decisions) if can_broadcast(decisions) else decisions
    return join_null_safe(df, right_df, join_keys, how)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the kept rows of `docs`, given `decisions` with ROW_KEY and `kept` for each row.

    Rows with the same ID and text are deduplicated. Only dropped or duplicated keys are joined to the
    documents, which avoids shuffling the text as long as there are few such keys.
    """
    key_stats = decisions.groupBy(ROW_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = materialize(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    kept_docs = join_decisions(
        with_row_key(docs), dropped_or_duplicated, ROW_KEY, "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicates = join_decisions(
            with_row_key(docs), duplicate_keys, ROW_KEY, "left_semi"
        )
        kept_docs = kept_docs.union(
            duplicates.groupBy(ROW_KEY).agg(F.min_by("row", F.to_json("row")))
        )
    return kept_docs.select("row.*")
