"""Connected components, computed across the cluster or locally within a batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tieout.llm.batches import Columns, map_slices
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import estimated_rows, rows_per_task
from tieout.sources.paths import OwnFolder
from tieout.sources.scratch import materialize, save, scratch_folder

EDGES_SCHEMA = "node long, root long"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given EDGES_SCHEMA rows with `node` > `root`.

    The minimum node itself has no output row. Each iteration redirects the edge to a node's minimum
    neighbour to that neighbour's own minimum, and connects the node's other neighbours to its minimum
    neighbour instead. The edge count never grows, and long paths halve in length. The root of a large
    component is only used as a key in a partial min aggregation or a salted join, so no single task
    receives all of its members.
    """
    spark = edges.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    edges = materialize(edges)
    scratch_root = scratch_folder(spark)
    previous_folder = None
    while True:
        observation = Observation()
        folder = OwnFolder(scratch_root, "pass")
        propagated = _propagate_min_roots(edges).observe(
            observation, F.count_if("moved").alias("moves")
        )
        num_tasks = parallelism + estimated_rows(edges) // rows_per_task(spark)
        distinct_edges = (
            propagated.select("node", "root").distinct().coalesce(num_tasks)
        )
        merged = map_slices(
            distinct_edges.sortWithinPartitions("root"), _merge_batch, EDGES_SCHEMA
        )
        edges = save(merged, folder / "links")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        if edges.isEmpty() or not observation.get["moves"]:
            return edges


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its component's minimum, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _merge_batch(batch: pa.RecordBatch) -> Columns:
    return build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())


def _propagate_min_roots(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    next_roots = min_roots.select(
        F.col("node").alias("root"), F.col("lowest").alias("onward")
    )
    is_min_edge = F.col("root") == F.col("lowest")
    return lookup_join(
        lookup_join(edges, next_roots, ["root"]), min_roots, ["node"], "inner"
    ).select(
        F.when(is_min_edge, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.coalesce(F.when(is_min_edge, F.col("onward")), "lowest").alias("root"),
        (~is_min_edge | F.col("onward").isNotNull()).alias("moved"),
    )
