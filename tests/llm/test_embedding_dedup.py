"""Tests that the grid order join matches an all-pairs comparison and prunes distant blocks."""

import math

import numpy as np
import pytest

from mintmart.llm import embedding_dedup, queries
from mintmart.llm.block_tree import block_pairs
from mintmart.session import create_literal_df
from tests.llm.support import (
    row_multiset,
    reference_components,
    min_non_null,
    with_clashing_columns,
)


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_clashing_columns(create_literal_df(spark, rows, schema))


def reference_dedup(rows, min_cosine=0.93):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_components(
        len(rows), np.argwhere(np.triu(adjacency)).tolist()
    )
    canonical_ids = [
        min_non_null(ids[list(component)].tolist()) for component in components
    ]
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            canonical_ids,
            (ids == canonical_ids).tolist(),
        )
    )


def make_clustered_embeddings(count, dim, noise):
    """Generate clusters near the similarity threshold, with a third of all rows sharing one vector."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(40, dim))
    vectors = centroids[rng.integers(40, size=count)] + noise * rng.normal(
        size=(count, dim)
    )
    vectors[::3] = vectors[0]
    labels = rng.choice(3, count, p=[0.8, 0.15, 0.05])
    return list(zip(rng.permutation(count).tolist(), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize(
    "width, min_cosine, block_rows", [(3, 0.995, 20), (48, 0.93, 2048)]
)
def test_similarity_join_matches_brute_force(spark, width, min_cosine, block_rows):
    rows = make_clustered_embeddings(1500, width, noise=0.3)
    result_df = embedding_dedup.find_near_duplicates(
        embeddings(spark, rows), min_cosine, 4, block_rows
    )
    assert row_multiset(result_df) == row_multiset(reference_dedup(rows, min_cosine))


def test_distant_block_pairs_are_pruned(spark, monkeypatch, as_if_large):
    self_pair_flags = []

    def block_pairs_spy(*args):
        pairs_df = block_pairs(*args)
        self_pair_flags.extend(
            row.is_same for row in pairs_df.select("is_same").collect()
        )
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "block_pairs", block_pairs_spy)
    plane_basis = np.linalg.qr(np.random.default_rng(0).normal(size=(32, 2))).Q
    angles = np.linspace(0, 6, 2000)
    circle_points = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane_basis.T
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(circle_points.tolist())]
    result_df = embedding_dedup.find_near_duplicates(
        embeddings(spark, rows), 0.999, block_rows=25
    )
    assert row_multiset(result_df) == row_multiset(reference_dedup(rows, 0.999))
    assert len(self_pair_flags) < 0.15 * math.comb(sum(self_pair_flags) + 1, 2)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singletons = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (4, [1.0], 1),
    ]
    near_duplicates = [(7, [1.0, 0.0], 1)] * 2 + [
        (8, [1e300, 1e299], 1),
        (None, [1e-300, -0.0], 1),
    ]
    result_df = embedding_dedup.find_near_duplicates(
        embeddings(spark, singletons + near_duplicates)
    )
    assert row_multiset(result_df) == row_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 3, 7, vec_id == 7) for vec_id, _, _ in near_duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.find_near_duplicates(embeddings(spark, [])).collect() == []


def test_sample_matches_reference(spark, sample, sample_rows):
    rows = sample_rows("embeddings", "vec_id", "embedding", "label")
    assert row_multiset(queries.embedding_groups(spark, sample)) == row_multiset(
        reference_dedup(rows)
    )
