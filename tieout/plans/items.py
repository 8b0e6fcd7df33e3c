"""Convert ledger and statement rows to *items* with a common schema, and match them exactly.

Items with the same non-null file, day, type and amount form a *match group*. Within a group, the
i-th lowest transaction id is paired with the i-th lowest statement id, regardless of bank.
Unmatched items are *open*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.pairing import (
    all_not_null,
    with_match_flag,
    with_match_flag_against,
    with_partner,
)
from tieout.operators.sizes import materialize_if_needed
from tieout.schemas import (
    BANK,
    BANK_TRX,
    MATCH_GROUPS,
    DAY,
    SYSTEM,
    SYSTEM_TRX,
    TEXT,
    TIME,
)

MATCH_KEYS = MATCH_GROUPS.names
# Keys for comparing items across files.
CROSS_FILE_KEYS = ["day", "type", "amount"]


def is_system() -> Column:
    return F.col("side") == SYSTEM


def system_items(system_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    return system_df.select(
        F.lit(SYSTEM).alias("side"),
        F.col("trxid").alias("id"),
        F.col("filename").alias("file"),
        F.col("transactiontime").cast(DAY).alias("day"),
        "type",
        "amount",
        F.lit(None).cast(TEXT).alias("bank"),
        "transactiontime",
        *extra_cols,
    )


def bank_items(bank_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    return bank_df.select(
        F.lit(BANK).alias("side"),
        F.col("uniqueidentifier").alias("id"),
        F.col("reconcilefile").alias("file"),
        F.col("date").alias("day"),
        "type",
        "amount",
        "bank",
        F.lit(None).cast(TIME).alias("transactiontime"),
        *extra_cols,
    )


def as_transactions(items: DataFrame) -> DataFrame:
    """Convert the system items back to the ledger schema."""
    column_mapping = {"id": "trxid", "file": "filename"}
    return (
        items.filter(is_system())
        .withColumnsRenamed(column_mapping)
        .select(SYSTEM_TRX.names)
    )


def as_statements(items: DataFrame) -> DataFrame:
    """Convert the bank items back to the bank table schema."""
    column_mapping = {"id": "uniqueidentifier", "day": "date", "file": "reconcilefile"}
    return (
        items.filter(~is_system())
        .withColumnsRenamed(column_mapping)
        .select(BANK_TRX.names)
    )


def all_items(system_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    return system_items(system_df).unionByName(bank_items(bank_df))


def flag_matches(items: DataFrame) -> DataFrame:
    """Add each item's `matched` flag, `rank` in its match group and the group's `opposite_rows`."""
    return with_match_flag(items, MATCH_KEYS, ["id"], is_system())


def flag_matches_for_side(items: DataFrame, side: str) -> DataFrame:
    """Flag one side's items like `flag_matches`, without reading or sorting the other's ids."""
    side_filter = F.col("side") == side
    return with_match_flag_against(
        items.filter(side_filter), items.filter(~side_filter), MATCH_KEYS, ["id"]
    )


def attach_partners(
    items: DataFrame,
    partner_cols: Sequence[str] = ("id",),
    keys: Sequence[str] = tuple(MATCH_KEYS),
    order_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Add `partner_cols` from each item's partner. Override `keys` for a looser match."""
    return with_partner(items, keys, order_cols, is_system(), partner_cols)


def build_pairs(
    items: DataFrame,
    partner_cols: Sequence[str] = (),
    keys: Sequence[str] = tuple(MATCH_KEYS),
    order_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one row per matched pair.

    Each row is the system item, keyed by `trxid`, plus its partner's `uniqueidentifier` and
    `partner_cols`.
    """
    items_with_partners = attach_partners(
        items.filter(all_not_null(keys)), ["id", *partner_cols], keys, order_cols
    )
    pairs = items_with_partners.filter(is_system() & F.col("partner_id").isNotNull())
    return pairs.withColumnsRenamed({"id": "trxid", "partner_id": "uniqueidentifier"})


def pairs_and_open_items(
    items: DataFrame, partner_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Attach partners and keep all system items and open bank items, so each pair appears once."""
    return attach_partners(items, partner_cols).filter(
        is_system() | F.isnull("partner_id")
    )


def open_items(items: DataFrame) -> DataFrame:
    """Return the unmatched items."""
    return flag_matches(items).filter(~F.col("matched")).select(items.columns)


def open_transactions(items: DataFrame) -> DataFrame:
    """Return the unmatched system items."""
    return (
        flag_matches_for_side(items, SYSTEM)
        .filter(~F.col("matched"))
        .select(items.columns)
    )


def matchable_open_items(items: DataFrame) -> DataFrame:
    """Return the open items with non-null match keys, the input to every looser matching pass."""
    return materialize_if_needed(open_items(items.filter(all_not_null(MATCH_KEYS))))


def match_group_sizes(items: DataFrame) -> DataFrame:
    """Count `system_rows` and `bank_rows` per match group, including groups with null keys.

    Counting needs no ids or ranks, and partial aggregation reduces even the largest group to a
    few rows before the shuffle.
    """
    return items.groupBy(*MATCH_KEYS).agg(
        F.count_if(is_system()).alias("system_rows"),
        F.count_if(~is_system()).alias("bank_rows"),
    )


def match_group_pair_count() -> Column:
    """Return the pair count for a row of `match_group_sizes`.

    This is the row count of the smaller side, or 0 if any match key is null.
    """
    return F.when(
        all_not_null(MATCH_KEYS), F.least("system_rows", "bank_rows")
    ).otherwise(0)
