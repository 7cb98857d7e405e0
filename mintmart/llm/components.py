"""Distributed connected components for graphs too large for a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.session import materialized

_ROWS_PER_FILE = 1_000_000


def materialize_sized(df: DataFrame, label: str, estimated_rows: int) -> DataFrame:
    """Materialize a narrow DataFrame as one file per core, or per million rows if that is more."""
    n_files = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // _ROWS_PER_FILE,
    )
    return materialized(df.coalesce(n_files), label)


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges `src[i]`-`dst[i]` and the smallest node reachable from each.

    This preserves connectivity with one edge per node, so a task emits a star instead of a clique.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return nodes, nodes[root]


def find_roots(links: DataFrame, n_nodes: int = 0) -> DataFrame:
    """Map each non-root `node` in `links` (`node`, `other`) to its smallest reachable node, `root`.

    Edges point from the larger node to the smaller. In each iteration a node keeps only the edge to
    its smallest neighbor and reattaches the others to that neighbor, and every edge advances one
    hop (pointer jumping). The edge count never grows, and path lengths halve. Both sides of each
    join are materialized, so Spark can split the skewed partition of a large component's root and
    recompute an iteration after losing an executor. `n_nodes` only controls the file count.
    """
    edges = _materialize_edges(
        links, F.col("node"), F.col("other"), F.lit(True), n_nodes
    )
    while not edges.filter("moved").isEmpty():
        min_neighbors = materialize_sized(
            edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest", n_nodes
        )
        joined = edges.join(min_neighbors, "node").join(
            min_neighbors.toDF("root", "ahead"), "root", "left"
        )
        is_min_edge = F.col("root") == F.col("lowest")
        edges = _materialize_edges(
            joined,
            F.when(is_min_edge, F.col("node")).otherwise(F.col("lowest")),
            F.coalesce("ahead", "root"),
            ~is_min_edge | F.col("ahead").isNotNull(),
            n_nodes,
        )
    return edges.drop("moved")


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's component `root` and `component_id`, the component's minimum `first_id`.

    `nodes` must have one row per `node`. An isolated node forms its own component.
    """
    n_nodes = nodes.count()
    node_roots = nodes.join(find_roots(links, n_nodes), "node", "left")
    node_roots = materialize_sized(
        node_roots.withColumn("root", F.coalesce("root", "node")), "rooted", n_nodes
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return node_roots.join(
        materialize_sized(component_ids, "components", n_nodes), "root"
    )


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column, estimated_rows: int
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    edges = (
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(changed).alias("moved"))
    )
    return materialize_sized(edges, "edges", estimated_rows)
