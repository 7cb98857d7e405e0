"""SimHash near-duplicate detection, using a similarity join over a Gray-ordered tree index.

Adjacent fingerprints in Gray code order share most of their high bits, even at boundaries where
binary order flips many. The bits common to a run of fingerprints are therefore stored once, as a
pattern and mask in the parent node. The Hamming distance between two nodes' masked patterns is a
lower bound for all their descendants, so whole subtrees are pruned once it exceeds the threshold.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.llm.block_tree import NodeBound, block_pairs
from mintmart.llm.components import find_local_roots, materialize_sized, with_components
from mintmart.llm.documents import (
    document_key,
    deduplicate_by_key,
    select_texts,
    unique_column_name,
)
from mintmart.operators.lookup import Dimension
from mintmart.session import materialized

_SEED = 42

# Number of shingle hashes per batch when counting bits.
_SHINGLES = 1 << 16

# Children per node within a block, and number of node pairs expanded per batch.
_FANOUT, _NODE_PAIRS = 4, 1 << 12


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` is a single shingle; null or text without words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def simhash(encoded_texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text.as_py() or b"", shingle_words) for text in encoded_texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, `document` (the document key), `fingerprint`, `root` (the component's minimum
    fingerprint) and `component_id` (its minimum `doc_id`). Fingerprints are deduplicated before
    the join, so exact duplicates add no join cost. No match is missed, regardless of `block_rows`.

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    There is one output row per input row, including duplicates. Null ids are included, but
    `component_id` is null only if all ids in the component are. Empty input returns no rows.
    Other columns are ignored.
    """
    fingerprint_column = fingerprint(F.col("text"), shingle_words).alias("node")
    fingerprints = materialized(
        select_texts(docs).select(document_key().alias("document"), fingerprint_column),
        "fingerprints",
    )
    nodes = fingerprints.groupBy("node").agg(F.min("document.doc_id").alias("first_id"))
    nodes = materialize_sized(nodes, "distinct-fingerprints", fingerprints.count())
    components = with_components(
        nodes, find_hamming_edges(nodes, max_distance, block_rows)
    )
    return (
        Dimension(components.drop("first_id"), ["node"])
        .enrich(fingerprints, stored=True)
        .withColumnRenamed("node", "fingerprint")
        .select("document.doc_id", "document", "fingerprint", "root", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row of `docs` per `near_duplicates` group, preserving all columns.

    The row with the lowest `doc_id` is kept, with nulls sorted last and ties broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept. Texts without words all belong
    to the same group.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    key_column = unique_column_name(docs, "document")
    members = groups.groupBy("root", "document").agg(F.count("*").alias("copies"))
    first_member = F.min(
        F.struct(F.isnull("document.doc_id"), "document", "copies")
    ).alias("first")
    representatives = (
        members.groupBy("root")
        .agg(first_member)
        .select("first.document", "first.copies")
    )
    representatives = materialized(representatives.toDF(key_column, "copies"), "kept")
    return deduplicate_by_key(
        docs.withColumn(key_column, document_key()), representatives, key_column
    ).drop(key_column)


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return (`node`, `other`) edges with the connectivity of all pairs within `max_distance` bits.

    `nodes` holds distinct fingerprints in its `node` column. Spark traverses the index down to
    blocks of `block_rows` fingerprints, and tasks continue the traversal within each block pair.
    """

    def may_link(left: Column, right: Column) -> Column:
        differing_bits = (
            left["ones"]
            .bitwiseAND(right["zeros"])
            .bitwiseOR(left["zeros"].bitwiseAND(right["ones"]))
        )
        return F.bit_count(differing_bits) <= max_distance

    def find_block_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, is_same_block in zip(
                batch["left_node"], batch["right_node"], batch["is_same"]
            ):
                blocks = left.values.to_numpy(), right.values.to_numpy()
                for matches in _iter_pairs_within_distance(
                    *blocks, is_same_block.as_py(), max_distance
                ):
                    node, root = find_local_roots(*matches)
                    yield pa.record_batch({"node": node, "other": root}).filter(
                        node != root
                    )

    node = F.col("node")
    candidate_pairs = block_pairs(
        nodes.select(node, gray_rank(node).alias("rank")),
        order=["rank"],
        members=["node"],
        bounds={
            "ones": NodeBound(F.bit_and, node),
            "zeros": NodeBound(F.bit_and, F.bitwise_not(node)),
        },
        may_link=may_link,
        block_rows=block_rows,
    )
    return candidate_pairs.mapInArrow(find_block_edges, "node long, other long")


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit reflected Gray code, minus 2**63 so it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def _build_index_levels(
    fingerprints: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Build (patterns, masks, node count) per level, leaves first, with one column per parent."""
    patterns = fingerprints.view(np.uint64)
    masks = ~np.zeros_like(patterns)
    levels = []
    for _ in range(depth):
        size = len(patterns)
        padded_indices = np.minimum(np.arange(size + -size % _FANOUT), size - 1)
        sibling_indices = padded_indices.reshape(-1, _FANOUT).T.copy()
        patterns = patterns[sibling_indices]
        masks = masks[sibling_indices]
        levels.append((patterns, masks, size))
        patterns, masks = patterns[0], np.bitwise_and.reduce(
            masks & ~(patterns ^ patterns[0])
        )
    return levels


def _iter_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, is_same_block: bool, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs from two blocks within `max_distance` bits, in bounded batches."""
    depth = 1
    while _FANOUT**depth < max(len(left), len(right)):
        depth += 1
    levels = list(
        zip(_build_index_levels(left, depth), _build_index_levels(right, depth))
    )
    stack = [(depth - 1, np.array([0]), np.array([0]))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_patterns, left_masks, left_size), (
            right_patterns,
            right_masks,
            right_size,
        ) = levels[level]
        differing_bits = left_patterns.take(left_idx, axis=1)[
            :, None
        ] ^ right_patterns.take(right_idx, axis=1)
        differing_bits &= left_masks.take(left_idx, axis=1)[:, None]
        differing_bits &= right_masks.take(right_idx, axis=1)
        matches = np.flatnonzero(np.bitwise_count(differing_bits) <= max_distance)
        left_child, right_child, pair_idx = np.unravel_index(
            matches, differing_bits.shape
        )
        left_idx = left_idx[pair_idx] * _FANOUT + left_child
        right_idx = right_idx[pair_idx] * _FANOUT + right_child
        is_valid = (
            (left_idx < left_size)
            & (right_idx < right_size)
            & ((left_idx <= right_idx) | (not is_same_block))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        if level:
            for start in range(0, len(left_idx), _NODE_PAIRS):
                stack.append(
                    (
                        level - 1,
                        left_idx[start : start + _NODE_PAIRS],
                        right_idx[start : start + _NODE_PAIRS],
                    )
                )
        elif len(left_idx):
            yield left[left_idx], right[right_idx]
