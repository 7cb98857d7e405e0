"""Generate candidate block pairs for a self-join over sorted rows using tree-based pruning."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.session import materialized

# Each node of the tree has 2 ** _FANOUT_BITS children.
_FANOUT_BITS = 3

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


class NodeBound(NamedTuple):
    """An aggregate over all rows under a node. `combine` must also merge its partial results."""

    combine: Callable[[Column], Column]
    value: Column


def block_pairs(
    df: DataFrame,
    order: Sequence[str],
    members: Sequence[str],
    bounds: Mapping[str, NodeBound],
    may_link: Callable[[Column, Column], Column],
    block_rows: int,
) -> DataFrame:
    """Sort `df`, split it into blocks, and return the block pairs not pruned by `may_link`.

    `order` must be a unique sort key, so that retried tasks produce the same blocks and rows tied
    on all but its last column still spread across blocks. Contiguous ranges of blocks form the
    nodes of a tree. From the root down, each node pair is expanded into the child pairs that
    satisfy `may_link`, which receives each node's `bounds` as a struct.

    Returns each unordered pair once: `is_same`, and for each of `members` the arrays `left_<name>`
    and `right_<name>`, in sort order and with at most `block_rows` values.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    blocks = _materialize_blocks(df, order, members, bounds, block_rows)
    max_partition_id, max_block_index = (
        blocks.agg(F.max("part"), F.max("run")).fillna(0).first()
    )
    blocks = blocks.withColumn(
        "number", F.col("part") * (max_block_index + 1) + F.col("run")
    )
    block_id_bits = (
        max_partition_id * (max_block_index + 1) + max_block_index
    ).bit_length()

    node_bounds = F.struct(
        *(bound.combine(F.col(name)).alias(name) for name, bound in bounds.items())
    )
    pairs = df.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    for shift in reversed(range(0, block_id_bits, _FANOUT_BITS)):
        nodes = (
            blocks.groupBy(F.shiftright("number", shift))
            .agg(node_bounds)
            .toDF("node", "known")
        )
        children = nodes.select(F.shiftright("node", _FANOUT_BITS), "node", "known")
        pairs = (
            pairs.join(children.toDF("left", "a", "a_known"), "left")
            .join(children.toDF("right", "b", "b_known"), "right")
            .filter(
                (F.col("a") <= F.col("b"))
                & may_link(F.col("a_known"), F.col("b_known"))
            )
            .select(F.col("a").alias("left"), F.col("b").alias("right"))
        )

    pairs = materialized(pairs, "block-pairs")
    for side in ("left", "right"):
        prefixed_columns = [f"{side}_{name}" for name in members]
        pairs = pairs.join(
            blocks.select("number", *members).toDF(side, *prefixed_columns), side
        )
    return pairs.withColumn("is_same", F.col("left") == F.col("right")).drop(
        "left", "right"
    )


def _materialize_blocks(
    df: DataFrame,
    order: Sequence[str],
    members: Sequence[str],
    bounds: Mapping[str, NodeBound],
    block_rows: int,
) -> DataFrame:
    """Materialize one row per block of up to `block_rows` sorted rows.

    Blocks are keyed by partition id (`part`) and block index within the partition (`run`).
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    partition_id = F.shiftright("place", _ROW_BITS).alias("part")
    block_index = F.floor(F.col("place") % (1 << _ROW_BITS) / block_rows).alias("run")
    blocks = indexed_df.groupBy(partition_id, block_index).agg(
        F.sort_array(F.collect_list(F.struct("place", *members))).alias("rows"),
        *(bound.combine(bound.value).alias(name) for name, bound in bounds.items()),
    )
    member_arrays = [F.col("rows")[name].alias(name) for name in members]
    return materialized(blocks.select("part", "run", *bounds, *member_arrays), "blocks")
