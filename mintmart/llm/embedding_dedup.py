"""Find near-duplicate embeddings with an epsilon grid order join.

Unit vectors with cosine similarity of at least `c` are within `epsilon = sqrt(2 - 2c)` of each
other, as are their projections onto any orthonormal axes. Vectors are sorted by their cell in a
grid of width epsilon over the leading principal axes. Two intervals of this sequence are joined by
recursive bisection, and pruned once the bounding boxes of their projections are more than epsilon
apart.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.llm.batches import to_list_array, offsets, owners, places
from mintmart.llm.block_tree import NodeBound, block_pairs
from mintmart.llm.components import find_local_roots, with_components
from mintmart.operators.lookup import Dimension
from mintmart.session import materialized

# PCA uses only this many leading dimensions, which caps the size of the covariance matrix.
_COVARIANCE_WIDTH = 1024

# Intervals up to this length are compared with a single matrix multiplication.
_LEAF_ROWS = 256

# Added to epsilon so that rounding error in a projection can't prune a pair at the threshold.
_MARGIN = 1e-6

_MEMBERS = ("group", "node", "copies", "point", "embedding")


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    grid_axes: int = 8,
    block_rows: int = 2048,
) -> DataFrame:
    """Link rows that have the same label and a cosine similarity of at least `min_cosine`.

    Expects `vec_id`, `embedding` and `label`. Returns `vec_id`, `n_links` (number of other rows
    directly linked), `component_id` (minimum id in the connected component) and `kept` (whether the
    row has that id). The join is exact in double precision; `grid_axes` and `block_rows` only
    affect performance. Identical vectors are deduplicated and counted before the join. Pruning
    improves with the variance captured by the grid axes; in the worst case, every pair of blocks
    within a label is compared.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never link. Returns one row per input row, and
    duplicate rows link to each other. Rows with null ids are included, but `component_id` is null
    only if all ids in the component are. Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1 or grid_axes < 1:
        raise ValueError("min_cosine must be from -1 to 1, and grid_axes positive")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    group = F.concat(
        F.size(vector).cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, group).alias("group"), vector
    )
    valid_df = df.filter(F.col("group").isNotNull())

    nodes = valid_df.groupBy("group", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialized(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    edges = materialized(
        _grid_order_join(nodes, min_cosine, grid_axes, block_rows), "links"
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_components(nodes.select("node", "first_id"), edges)
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    results = nodes.join(components.join(degrees, "node", "left"), "node")
    results = results.select("group", "embedding", n_links, "component_id")

    enriched_df = Dimension(results, ["group", "embedding"]).enrich(
        valid_df, stored=True
    )
    invalid_df = df.filter(F.col("group").isNull()).select("vec_id", F.lit(0), "vec_id")
    return (
        enriched_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def compute_principal_axes(
    vectors: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and top `count` principal axes (as columns) of the normalized embeddings."""
    n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_rows:
        return np.zeros(1), np.ones((1, 1))
    width = min(max_length, _COVARIANCE_WIDTH)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width))
        for batch in batches:
            normalized = _normalize_vectors(batch["embedding"], width)
            sums += np.vstack([normalized.sum(axis=0), normalized.T @ normalized])
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.flat[cells]})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "cell long, total double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    means = np.zeros((width + 1, width))
    means.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy() / n_rows
    axes = np.linalg.eigh(means[1:] - np.outer(means[0], means[0])).eigenvectors
    return means[0], axes[:, ::-1][:, :count].copy()


def _grid_order_join(
    nodes: DataFrame, min_cosine: float, grid_axes: int, block_rows: int
) -> DataFrame:
    """Return each linked `node`, its local root (`other`) and degree (`links`) per block pair."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + _MARGIN
    mean, axes = compute_principal_axes(nodes, grid_axes)
    dimensions = range(axes.shape[1])

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = (_normalize_vectors(vectors, len(axes)) - mean) @ axes
        return to_list_array(points.ravel(), np.full(len(points), len(dimensions)))

    def is_candidate(a: Column, b: Column) -> Column:
        gaps = [
            F.greatest(
                F.lit(0),
                a[f"low{dim}"] - b[f"high{dim}"],
                b[f"low{dim}"] - a[f"high{dim}"],
            )
            for dim in dimensions
        ]
        within_epsilon = sum(gap * gap for gap in gaps) <= epsilon**2
        return within_epsilon & (b["first_group"] <= a["last_group"])

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, is_self_join in enumerate(batch["is_same"].to_pylist()):
                left = _split_block_by_group(batch, row, "left")
                right = (
                    left if is_self_join else _split_block_by_group(batch, row, "right")
                )
                for group in left.keys() & right.keys():
                    leaf_results = list(
                        _join(left[group], right[group], epsilon, min_cosine)
                    )
                    if leaf_results:
                        yield _aggregate_leaf_results(
                            *map(np.concatenate, zip(*leaf_results))
                        )

    bounds = {
        "first_group": NodeBound(F.min, F.col("group")),
        "last_group": NodeBound(F.max, F.col("group")),
    }
    for dim in dimensions:
        bounds[f"low{dim}"] = NodeBound(F.min, F.col("point")[dim])
        bounds[f"high{dim}"] = NodeBound(F.max, F.col("point")[dim])
    projected = materialized(nodes.withColumn("point", project("embedding")), "points")
    gridded = projected.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / epsilon))
    )
    pairs = block_pairs(
        gridded, ["group", "cell", "node"], _MEMBERS, bounds, is_candidate, block_rows
    )
    return pairs.mapInArrow(join_blocks, "node long, other long, links long")


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to `width` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = offsets(lengths)[:-1]
    row = owners(lengths)
    column = places(lengths)
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Scale by the largest absolute value first so the squares don't overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), starts)[row]
    values /= np.sqrt(np.add.reduceat(values * values, starts))[row]
    normalized = np.zeros((len(vectors), width))
    in_bounds = column < width
    normalized[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return normalized


class _Interval(NamedTuple):
    """Consecutive vectors of one group in grid order."""

    nodes: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    vectors: np.ndarray

    def halves(self) -> list["_Interval"]:
        return [
            _Interval(*half)
            for half in zip(*(np.array_split(field, 2) for field in self))
        ]


def _split_block_by_group(
    batch: pa.RecordBatch, row: int, side: str
) -> dict[str, _Interval]:
    """Split one side of a block pair into one interval per group."""
    groups, nodes, copies, points, vectors = (
        batch[f"{side}_{n}"][row].values for n in _MEMBERS
    )
    runs = pc.run_end_encode(groups)
    ends = runs.run_ends.to_pylist()
    return {
        group: _Interval(
            nodes[start:end].to_numpy(),
            copies[start:end].to_numpy(),
            points[start:end].flatten().to_numpy().reshape(end - start, -1),
            _normalize_vectors(vectors[start:end], len(vectors[start])),
        )
        for group, start, end in zip(runs.values.to_pylist(), [0, *ends], ends)
    }


def _join(
    a: _Interval, b: _Interval, epsilon: float, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Recursively join two intervals, yielding (nodes, roots, degrees) per matching leaf pair."""
    gaps = np.maximum(
        a.points.min(0) - b.points.max(0), b.points.min(0) - a.points.max(0)
    )
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    if len(a.nodes) < len(b.nodes):
        a, b = b, a
    if len(a.nodes) > _LEAF_ROWS:
        low, high = a.halves()
        for pair in (
            [(low, low), (low, high), (high, high)] if a is b else [(low, b), (high, b)]
        ):
            yield from _join(*pair, epsilon, min_cosine)
        return

    is_linked = a.vectors @ b.vectors.T >= min_cosine
    a_idx, b_idx = np.nonzero(np.triu(is_linked, 1) if a is b else is_linked)
    if len(a_idx):
        nodes, roots = find_local_roots(a.nodes[a_idx], b.nodes[b_idx])
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, np.searchsorted(nodes, a.nodes)[a_idx], b.copies[b_idx])
        np.add.at(degrees, np.searchsorted(nodes, b.nodes)[b_idx], a.copies[a_idx])
        yield nodes, roots, degrees


def _aggregate_leaf_results(
    nodes: np.ndarray, roots: np.ndarray, links: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the results of multiple leaf pairs into one row per node."""
    unique_nodes, merged_roots = find_local_roots(nodes, roots)
    degrees = np.zeros(len(unique_nodes), np.int64)
    np.add.at(degrees, np.searchsorted(unique_nodes, nodes), links)
    return pa.record_batch(
        {"node": unique_nodes, "other": merged_roots, "links": degrees}
    )
