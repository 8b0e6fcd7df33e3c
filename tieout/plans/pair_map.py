"""Update and validate the persistent map from transactions to statement rows.

The map is keyed by `trxid` alone and a normal run never deletes from it. Entries can therefore go
stale, and several transactions can end up mapped to one statement row. Any statement id may be a
hot key, so every join from the map's `uniqueidentifier` is guarded against skew.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tieout.operators.chains import chain_ends
from tieout.operators.joins import lookup_join, prefilter_by_keys
from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import with_window_aggregates, overall
from tieout.plans.items import (
    MATCH_KEYS,
    all_items,
    bank_items,
    is_system,
    build_pairs,
    attach_partners,
    system_items,
)
from tieout.schemas import TOTAL
from tieout.sources.books import PAIR_MAP, Books
from tieout.sources.scratch import materialize, scratch_scope

ENTRY_COLUMNS = ["trxid", "uniqueidentifier"]


def build_map_entries(items: DataFrame) -> DataFrame:
    """Return the items' exact pairs as map entries."""
    return build_pairs(items).select(ENTRY_COLUMNS)


def upsert_pairs(books: Books, items: DataFrame) -> DataFrame:
    """Upsert the items' exact pairs and return the full map with each entry's `change`.

    `change` is 'inserted', 'updated' or 'kept'. Only written entries are looked up in the old map.
    """
    previous_map = books.pair_map
    unchanged, written = upsert_entries(
        books, materialize(build_pairs(items).select(PAIR_MAP.schema.names))
    )
    updated_ids = prefilter_by_keys(previous_map, written, ["trxid"]).select(
        "trxid", F.lit("updated").alias("change")
    )
    changed = written.join(updated_ids, "trxid", "left").fillna("inserted", "change")
    return changed.unionByName(unchanged.withColumn("change", F.lit("kept"))).drop(
        "file"
    )


def upsert_entries(books: Books, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert `entries` by `trxid`. They must be materialized and include the `file` column.

    Returns the map's unchanged entries and the newly written ones. The map is scanned but not
    shuffled, and only partitions containing an updated entry are rewritten.
    """
    pair_map = books.table(PAIR_MAP)
    observation = Observation()
    existing = prefilter_by_keys(pair_map.read(), entries, ["trxid"])
    joined = entries.join(
        existing.select("trxid", F.struct("*").alias("old")), "trxid", "left"
    )
    changes = joined.filter(
        ~F.col("uniqueidentifier").eqNullSafe(F.col("old.uniqueidentifier"))
    )
    affected_files_metric = F.collect_set(
        F.when(F.isnotnull("old"), F.struct("old.file"))
    ).alias("losing")
    written = pair_map.appended(
        changes.observe(observation, affected_files_metric)
    ).apart_from(pair_map)
    affected_files = (
        {file for (file,) in observation.get["losing"]} if written.parts else set()
    )
    written_rows = written.read()
    unchanged = pair_map.without(written_rows, affected_files)
    books.commit(replace(unchanged, parts=unchanged.parts + written.parts))
    return unchanged.read(), written_rows


def rebuild(books: Books, items: DataFrame) -> DataFrame:
    """Replace all entries referencing the items with their exact pairs and return the full map."""
    pair_map = books.table(PAIR_MAP)
    with scratch_scope(books.spark):
        rows = materialize(
            attach_partners(items).select("side", "id", "partner_id", "file")
        )
        pairs = (
            rows.filter(is_system()).drop("side").dropna().toDF(*PAIR_MAP.schema.names)
        )
        books.commit(
            pair_map.restated(entries_referencing(rows, pair_map.read()), pairs)
        )
    return books.pair_map


def entries_referencing(items: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Return entries referencing any of the materialized `items`. The rest are only scanned."""
    transaction_ids = items.filter(is_system()).select(F.col("id").alias("trxid"))
    statement_ids = items.filter(~is_system()).select(
        F.col("id").alias("uniqueidentifier")
    )
    by_transaction, by_statement = (
        lookup_join(
            prefilter_by_keys(pair_map, ids, ids.columns), ids, ids.columns, "left_semi"
        )
        for ids in (transaction_ids, statement_ids)
    )
    return by_transaction.union(by_statement).distinct()


def stale_entries(items: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Return the open system items that a stale entry excludes from the report.

    `taken_by` is the transaction now matched to the entry's statement row, if any.
    """
    system = materialize_if_needed(
        attach_partners(items).filter(is_system()).select("id", "amount", "partner_id")
    )
    stale = (
        system.filter(F.col("partner_id").isNull())
        .select(F.col("id").alias("trxid"), "amount")
        .join(pair_map, "trxid")
        .withColumnRenamed("uniqueidentifier", "stored_uniqueidentifier")
    )
    current_matches = system.filter(F.col("partner_id").isNotNull()).select(
        F.col("partner_id").alias("stored_uniqueidentifier"),
        F.col("id").alias("taken_by"),
    )
    return lookup_join(
        materialize_if_needed(stale), current_matches, ["stored_uniqueidentifier"]
    )


def duplicate_bank_ids(
    system: DataFrame, bank: DataFrame, pair_map: DataFrame
) -> DataFrame:
    """Return statement ids with multiple entries and the total ledger amount mapped to each."""
    duplicates = (
        pair_map.filter(F.col("uniqueidentifier").isNotNull())
        .join(
            prefilter_by_keys(system.select("trxid", "amount"), pair_map, ["trxid"]),
            "trxid",
            "left",
        )
        .groupBy("uniqueidentifier")
        .agg(
            F.count("*").alias("entries"),
            F.min("trxid").alias("first_trxid"),
            F.max("trxid").alias("last_trxid"),
            F.sum("amount").cast(TOTAL).alias("claimed_amount"),
        )
        .filter(F.col("entries") > 1)
    )
    statements = bank.select(
        "uniqueidentifier", "bank", F.col("amount").alias("bank_amount")
    )
    return duplicates.join(statements, "uniqueidentifier", "left")


def with_referenced_rows(
    pairs: DataFrame, system: DataFrame, bank: DataFrame
) -> DataFrame:
    """Add each pair's referenced items as `system` and `statement` structs, null if missing.

    Either id may repeat in any number of pairs.
    """
    with_statement = materialize_if_needed(_with_statement(pairs, bank))
    return lookup_join(
        with_statement,
        _pack_item_struct(system_items(system), "trxid", "system"),
        ["trxid"],
    )


def _with_statement(pairs: DataFrame, bank: DataFrame) -> DataFrame:
    join_key = "uniqueidentifier"
    return lookup_join(
        pairs, _pack_item_struct(bank_items(bank), join_key, "statement"), [join_key]
    )


def _pack_item_struct(items: DataFrame, join_key: str, struct_name: str) -> DataFrame:
    return items.select("id", F.struct(*MATCH_KEYS, "bank", "transactiontime")).toDF(
        join_key, struct_name
    )


def _first_validation_error() -> Column:
    error = F.when(F.col("system").isNull(), "no_system_row")
    error = error.when(F.col("statement").isNull(), "no_bank_row")
    for key in MATCH_KEYS:
        is_equal = F.col("system")[key] == F.col("statement")[key]
        error = error.when(~F.coalesce(is_equal, F.lit(False)), key)
    return error


def find_invalid_entries(
    system: DataFrame, bank: DataFrame, pair_map: DataFrame
) -> DataFrame:
    """Return entries whose rows are missing or not in one match group, with the first `problem`."""
    transactions = prefilter_by_keys(
        _pack_item_struct(system_items(system), "trxid", "system"), pair_map, ["trxid"]
    )
    joined = _with_statement(pair_map, bank).join(transactions, "trxid", "left")
    return joined.select(
        *ENTRY_COLUMNS, _first_validation_error().alias("problem")
    ).filter(F.isnotnull("problem"))


def pair_incrementally(
    system: DataFrame, bank: DataFrame, pair_map: DataFrame
) -> DataFrame:
    """Keep still-valid entries and match only the remaining rows, labeling each pair's `origin`.

    This prevents new rows from changing approved pairs. If several valid entries reference one
    statement row, the entry with the lowest `trxid` is kept.
    """
    candidate_entries = (
        pair_map.join(system_items(system).withColumnRenamed("id", "trxid"), "trxid")
        .groupBy("uniqueidentifier", *MATCH_KEYS)
        .agg(F.min("trxid").alias("trxid"))
    )
    statements = bank_items(bank).withColumnRenamed("id", "uniqueidentifier")
    valid_entries = candidate_entries.join(
        statements, ["uniqueidentifier", *MATCH_KEYS], "left_semi"
    )
    retained = materialize(valid_entries.select(ENTRY_COLUMNS))
    remaining = all_items(
        system.join(retained.select("trxid"), "trxid", "left_anti"),
        bank.join(retained.select("uniqueidentifier"), "uniqueidentifier", "left_anti"),
    )
    new_entries = build_map_entries(materialize_if_needed(remaining)).withColumn(
        "origin", F.lit("new")
    )
    return retained.withColumn("origin", F.lit("stored")).unionByName(new_entries)


def conflict_cases(items: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Group transactions whose stored and recomputed pairs conflict into cases.

    A case is a connected component of ids linked by either kind of pair; only cases with more than
    two ids are returned. A statement row has at most one recomputed partner, which has at most one
    stored entry. Each conflict is thus an edge from the recomputed statement row to the stored one,
    and a case consists of all nodes that lead to the same chain end.
    """
    recomputed = build_map_entries(items).withColumnRenamed("uniqueidentifier", "fresh")
    stored = pair_map.select(
        "trxid", F.col("uniqueidentifier").alias("stored")
    ).dropna()
    is_conflict = F.coalesce(F.col("fresh") != F.col("stored"), F.lit(False)).alias(
        "links"
    )
    node = F.coalesce("stored", "fresh").alias("node")
    transaction_nodes = materialize(
        recomputed.join(stored, "trxid", "full").select(
            "trxid", "fresh", node, is_conflict
        )
    )
    edges = (
        transaction_nodes.filter("links").select("fresh", "node").toDF("node", "target")
    )
    components = lookup_join(transaction_nodes, chain_ends(edges), ["node"]).select(
        "trxid", "links", "in_loop", F.coalesce("end", "node").alias("end")
    )
    cases = with_window_aggregates(
        materialize_if_needed(components),
        ["end"],
        ["trxid"],
        case_id=overall(F.min, F.col("trxid")),
        system_ids=overall(F.sum, F.lit(1)),
        case_links=overall(F.sum, F.col("links").cast("int")),
    )
    # A component has one more statement row than it has edges, unless it contains a cycle.
    bank_id_count = F.col("case_links") + F.when(F.col("in_loop"), 0).otherwise(1)
    case_sizes = cases.select(
        "trxid", "case_id", "system_ids", bank_id_count.alias("bank_ids")
    )
    return case_sizes.filter(F.col("system_ids") + F.col("bank_ids") > 2)
