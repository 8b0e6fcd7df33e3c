"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within each source, a cumulative sum of expected copies, shifted by a single random offset, assigns
each document an interval. A document is sampled once for every integer in its interval. Documents
are sorted by size, so a source's sampled word count differs from its target by less than the length
of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    doc_id,
    with_row_key,
    text_hash,
    sanitize_text,
    join_decisions,
)
from tieout.operators.joins import join_null_safe
from tieout.sources.scratch import materialize

# Number of salt buckets per source and document size. Each bucket is summed separately.
NUM_SALTS = 1024
# Rows with the same id, text and source are sampled together, in chunks of up to this size.
ROWS_PER_CHUNK = 10_000
SAMPLING_KEY = [*ROW_KEY, "source"]
# Decimal sums are exact, so results don't depend on task completion order.
COPIES_TYPE = "decimal(18,12)"
COPY_SUM_TYPE = "decimal(28,12)"
WEIGHT_TYPE = "decimal(38,18)"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, null last."""
    sources = (
        docs.select(_source_column())
        .distinct()
        .withColumn("nameless", F.isnull("source"))
    )
    order_by = ["nameless", "source"]
    levels = {"corpus": F.lit(0), "range": F.spark_partition_id()}
    materialized = materialize(
        sources.repartitionByRange(*order_by).withColumns(levels)
    )
    indexed = _prefix_sums(
        materialized.withColumn("expected", F.lit(1)), list(levels), order_by
    )
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("before") % len(cycle)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of `docs` (`doc_id`, `text`, `source`).

    A budget of `share` times the total word count is allocated to sources by `weights` (`source`,
    `weight`). Each target is capped at `max_copies` times the source's size, and any excess is
    redistributed to the other sources by weight. Returns ROW_KEY, `source`, `size` in words,
    `source_size`, `target`, `copies` and the sampled word count `taken`.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    or blank text has size 0 and is sampled like the rest of its source. Duplicate rows and rows
    with a null id are sampled individually, and ties in size are broken by hash. Empty input
    returns an empty result. The same rows and `seed` give the same mix regardless of partitioning.
    """
    chunks = materialize(_build_chunks(docs))
    sources = chunks.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    targets = _capped_targets(sources, weights, share, max_copies)

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        COPIES_TYPE
    )
    salt = F.pmod(
        F.xxhash64(F.lit(seed), *ROW_KEY) % NUM_SALTS + F.col("lot"), F.lit(NUM_SALTS)
    )
    salted_chunks = join_decisions(chunks, targets, ["source"], "inner").withColumns(
        {"expected": (sampling_rate * F.col("rows")).cast(COPY_SUM_TYPE), "salt": salt}
    )
    intervals = _prefix_sums(
        salted_chunks, ["source", "size", "salt"], [*ROW_KEY, "lot"]
    )

    source_hash = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30))
    start = F.col("before") + (source_hash / (1 << 30)).cast(COPIES_TYPE)
    return (
        intervals.withColumn(
            "copies", F.floor(start + F.col("expected")) - F.floor(start)
        )
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
        .select(
            *SAMPLING_KEY,
            "size",
            "source_size",
            "target",
            _copies_per_row().alias("copies"),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `plan_mix` samples it."""
    plan = plan_mix(docs, weights, share, max_copies, seed)
    counts = plan.groupBy(SAMPLING_KEY).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    counts = materialize(counts.filter("copies > 0"))
    sampled = join_decisions(
        with_row_key(docs, _source_column()), counts, SAMPLING_KEY, "inner"
    )
    indexed = sampled.filter("rows = 1").withColumn("turn", F.lit(0))
    if not counts.filter("rows > 1").isEmpty():
        indexed = indexed.unionByName(_with_duplicate_index(sampled.filter("rows > 1")))
    return indexed.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies_per_row()))
    ).select("row.*")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _build_chunks(docs: DataFrame) -> DataFrame:
    """Split each (SAMPLING_KEY, `size`) group into chunks with index `lot` and row count `rows`."""
    size = (
        F.regexp_count(sanitize_text(), F.lit(f"[^{WHITE_SPACE}]+"))
        .cast("long")
        .alias("size")
    )
    counts = (
        docs.select(doc_id(), text_hash(), _source_column(), size)
        .groupBy(*SAMPLING_KEY, "size")
        .count()
    )
    chunk_index = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("count") - 1) / ROWS_PER_CHUNK))
    )
    n_rows = F.least(
        F.col("count") - F.col("lot") * ROWS_PER_CHUNK, F.lit(ROWS_PER_CHUNK)
    ).cast("int")
    return (
        counts.withColumn("lot", chunk_index).withColumn("rows", n_rows).drop("count")
    )


def _copies_per_row() -> Column:
    """Distribute `copies` evenly across `rows` and return the count for the row at index `turn`."""
    return F.ceil((F.col("copies") - F.col("turn")) / F.col("rows")).cast("int")


def _with_duplicate_index(duplicates: DataFrame) -> DataFrame:
    """Add `turn`, a zero-based row index within each SAMPLING_KEY group, ordered by hash.

    Fully identical rows are counted separately for each partition that materialized them.
    """
    row_hash = F.xxhash64(F.to_json("row"))
    levels = {
        "draw": F.struct(*SAMPLING_KEY),
        "salt": row_hash % NUM_SALTS,
        "variant": row_hash,
        "task": F.spark_partition_id(),
    }
    materialized = materialize(duplicates.withColumns(levels)).withColumn(
        "expected", F.lit(1)
    )
    indexed = _prefix_sums(materialized, list(levels), ["task"])
    return indexed.select(
        *duplicates.columns, F.col("before").cast("long").alias("turn")
    )


def _capped_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` word count: its weight times a common scale, up to its cap.

    Uses water-filling: each iteration aggregates over the sources and increases the scale to
    redistribute the excess from capped sources. An iteration halves either that excess or the total
    uncapped weight, so it converges quickly even with very many sources.
    """
    source_weights = weights.groupBy(_source_column()).agg(
        F.max("weight").cast(WEIGHT_TYPE).alias("weight")
    )
    cap = F.col("source_size") * max_copies
    weight = F.greatest("weight", F.lit(0).cast(WEIGHT_TYPE))
    sources = materialize(join_null_safe(sources, source_weights, ["source"], "left"))

    def compute_next_scale(scale: float) -> float:
        is_capped = cap <= scale * weight
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        return (
            sources.agg(
                F.try_divide(remaining_words.cast("double"), uncapped_weight)
            ).first()[0]
            or 0.0
        )

    scale = 0.0
    while (next_scale := compute_next_scale(scale)) > scale:
        scale = next_scale
    return sources.select(
        "source", "source_size", F.least(cap, scale * weight).alias("target")
    )


def _prefix_sums(df: DataFrame, levels: list[str], order_by: list[str]) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `expected` within each `levels[0]` group.

    Rows are ordered by the remaining levels, then by `order_by`. Each window spans only one group
    of all `levels`; group offsets are computed recursively from the group totals, one level up.
    """
    window = (
        Window.partitionBy(levels)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum("expected").over(window), F.lit(0)).cast(COPY_SUM_TYPE)
    if len(levels) == 1:
        return df.withColumn("before", local_sum)
    group_totals = df.groupBy(levels).agg(
        F.sum("expected").cast(COPY_SUM_TYPE).alias("expected")
    )
    offsets = _prefix_sums(group_totals, levels[:-1], levels[-1:])
    offsets = offsets.select(*levels, F.col("before").alias("start"))
    joined = join_null_safe(
        df.withColumn("before", local_sum), offsets, levels, "inner"
    )
    prefix_sum = (F.col("start") + F.col("before")).cast(COPY_SUM_TYPE)
    return joined.withColumn("before", prefix_sum).drop("start")
