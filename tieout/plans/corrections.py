"""Apply the corrections that a regular import skips because their ids already exist."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import sum_or_zero
from tieout.operators.joins import prefilter_by_keys
from tieout.operators.pairing import all_not_null
from tieout.plans import importing
from tieout.plans.items import MATCH_KEYS, all_items, is_system, build_pairs
from tieout.schemas import COUNT, TEXT, schema
from tieout.session import run_concurrently
from tieout.sources.books import LEDGER, PAIR_MAP, STATEMENTS, Books
from tieout.sources.scratch import save, scratch_folder, scratch_scope
from tieout.sources.table import Table, TableSpec

# Exact pairs for the restated tables. The pair map that clerks have already seen is not modified.
RESTATED_PAIRS = TableSpec("restated_pairs", PAIR_MAP.schema, PAIR_MAP.key, "file")


def archive_table_spec(spec: TableSpec) -> TableSpec:
    """Return the archive spec for superseded rows, with the file and line that replaced each."""
    archive_schema = schema(*spec.schema, replaced_by=TEXT, replaced_by_line=COUNT)
    key = [*spec.key, "replaced_by", "replaced_by_line"]
    return TableSpec(f"replaced_{spec.name}", archive_schema, key, spec.partition_by)


@dataclass(frozen=True)
class _Restatement:
    """One side's `table` and `archive` after replacing `old` rows with corrected `new` rows."""

    table: Table
    archive: Table
    old: DataFrame
    new: DataFrame


def restate(books: Books, system_feed: DataFrame, bank_feed: DataFrame) -> DataFrame:
    """Upsert the feeds using the latest values for each id, then rerun matching.

    Corrected rows keep their original file, and a statement row can only be corrected by its own
    bank. The job is atomic and idempotent. Returns, per `file`, the corrected row count for each
    side, and the pair count and open ledger amount before and after.
    """
    output_path = scratch_folder(books.spark)
    ledger, statements, pairs = map(books.table, (LEDGER, STATEMENTS, RESTATED_PAIRS))

    def restate_system() -> _Restatement:
        table = ledger.appended(importing.new_system_rows(system_feed, ledger.read()))
        value_cols = ["amount", "type", "transactiontime"]
        return _apply_corrections(
            books, table, system_feed, ["trxid"], importing.SYSTEM_ORDER, value_cols
        )

    def restate_bank() -> _Restatement:
        table = statements.appended(
            importing.new_bank_rows(bank_feed, statements.read())
        )
        normalized_feed = importing.normalize_bank_feed(bank_feed)
        value_cols = ["amount", "type", "date"]
        key_cols = ["uniqueidentifier", "bank"]
        return _apply_corrections(
            books, table, normalized_feed, key_cols, importing.BANK_ORDER, value_cols
        )

    with scratch_scope(books.spark):
        system, bank = run_concurrently(books.spark, restate_system, restate_bank)
        items = all_items(system.table.read(), bank.table.read())
        impact_df = _restatement_impact(
            items, all_items(system.old, bank.old), all_items(system.new, bank.new)
        )
        restated_pairs, impact_df = run_concurrently(
            books.spark,
            lambda: pairs.restated(
                pairs.read(), build_pairs(items).hint("rebalance", "file")
            ),
            lambda: save(impact_df, output_path),
        )
    books.commit(system.table, bank.table, system.archive, bank.archive, restated_pairs)
    return impact_df


def _apply_corrections(
    books: Books,
    table: Table,
    feed: DataFrame,
    key_cols: list[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> _Restatement:
    lineage_cols = F.col("filename").alias("replaced_by"), F.col("line_no").alias(
        "replaced_by_line"
    )
    payload = F.struct(F.struct(*value_cols).alias("values"), *lineage_cols)
    latest_df = feed.groupBy(key_cols).agg(
        F.max_by(payload, F.struct(*order_cols)).alias("sent")
    )
    joined_df = prefilter_by_keys(table.read(), feed, table.spec.key).join(
        latest_df, key_cols
    )
    changed_df = joined_df.filter(F.struct(*value_cols) != F.col("sent.values"))
    old_df, partitions = table.located(changed_df.select("*", "sent.*").drop("sent"))
    new_df = old_df.drop(*value_cols).select("*", "values.*")
    archive = books.table(archive_table_spec(table.spec))
    return _Restatement(
        table.without(old_df, partitions).appended(new_df),
        archive.appended(old_df),
        old_df,
        new_df,
    )


def _restatement_impact(
    restated_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Compute per-file before and after metrics from a single aggregation over match groups.

    The before state is the restated rows, plus the old rows, minus the new rows.
    """

    def with_weights(df: DataFrame, before: int, after: int) -> DataFrame:
        return df.withColumns({"before": F.lit(before), "after": F.lit(after)})

    items = (
        with_weights(restated_df, 1, 1)
        .union(with_weights(old_df, 1, 0))
        .union(with_weights(new_df, -1, 0))
    )
    weights = {
        "before": F.col("before"),
        "after": F.col("after"),
        "corrected": (F.col("before") < 0).cast("int"),
    }
    group_counts = items.groupBy(MATCH_KEYS).agg(
        *(
            F.sum(F.when(side_filter, weight).otherwise(0)).alias(f"{side}_{name}")
            for side, side_filter in (("system", is_system()), ("bank", ~is_system()))
            for name, weight in weights.items()
        )
    )
    pair_counts = {
        state: F.when(
            all_not_null(MATCH_KEYS), F.least(f"system_{state}", f"bank_{state}")
        ).otherwise(0)
        for state in ("before", "after")
    }
    unmatched_counts = {
        state: F.col(f"system_{state}") - count for state, count in pair_counts.items()
    }
    return group_counts.groupBy("file").agg(
        *(F.sum(name).alias(name) for name in ("system_corrected", "bank_corrected")),
        *(
            F.sum(count).alias(f"matched_{state}")
            for state, count in pair_counts.items()
        ),
        *(
            sum_or_zero(F.col("amount") * count).alias(f"open_amount_{state}")
            for state, count in unmatched_counts.items()
        ),
    )
