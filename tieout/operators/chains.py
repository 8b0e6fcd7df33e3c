"""Connected components of a graph in which every node has at most one outgoing edge."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import lookup_join
from tieout.operators.sizes import materialize_if_needed
from tieout.sources.scratch import materialize, stores_only_result


@stores_only_result
def chain_ends(links: DataFrame) -> DataFrame:
    """Return `node`, `end` and `in_loop` for `links` (`node`, `target`) with unique nodes.

    `end` is the terminal node of the path or, if the path enters a cycle, the minimum node of that
    cycle. Two nodes are connected if and only if they have the same `end`.

    Uses pointer jumping: each iteration doubles the distance a pointer spans, so a chain of n links
    takes about log2(n) iterations, and resolved nodes are not advanced again. Each node also tracks
    the minimum node on its path segment; consecutive segments can only share it in a cycle.
    """
    unresolved = materialize_if_needed(
        links.select(
            "node",
            "target",
            F.col("node").alias("lowest"),
            F.lit(False).alias("arrived"),
            F.lit(False).alias("in_loop"),
        )
    )
    resolved = [unresolved.filter("arrived")]
    while not unresolved.isEmpty():
        advanced = materialize(
            _advance_pointers(unresolved, reduce(DataFrame.union, resolved, unresolved))
        )
        resolved.append(advanced.filter("arrived"))
        unresolved = advanced.filter(~F.col("arrived"))
    ends = reduce(DataFrame.union, resolved)
    return ends.select("node", F.col("target").alias("end"), "in_loop")


def _advance_pointers(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    targets = nodes.select(
        F.col("node").alias("target"), F.struct(*nodes.columns).alias("ahead")
    )
    is_terminal = F.col("ahead").isNull()
    is_cycle = ~F.col("ahead.arrived") & (F.col("ahead.lowest") == F.col("lowest"))
    return lookup_join(unresolved, targets, ["target"]).select(
        "node",
        F.when(is_terminal, F.col("target"))
        .when(is_cycle, F.col("lowest"))
        .otherwise(F.col("ahead.target"))
        .alias("target"),
        F.least("lowest", "ahead.lowest").alias("lowest"),
        (is_terminal | is_cycle | F.col("ahead.arrived")).alias("arrived"),
        (~is_terminal & (is_cycle | F.col("ahead.in_loop"))).alias("in_loop"),
    )
