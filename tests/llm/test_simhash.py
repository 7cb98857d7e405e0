"""Tests that the Gray-order SimHash index finds the same groups as an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from mintmart.llm import queries, simhash
from mintmart.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    reference_components,
    min_non_null,
    get_executed_plan,
    generate_text,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest()
        for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_groups(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return reference_components(len(fingerprints), edges)


def reference_near_duplicates(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return [
        (doc_id, fingerprint, min_non_null(rows[member][0] for member in group))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, reference_hamming_groups(fingerprints, 2)
        )
    ]


@pytest.fixture(scope="module")
def corpus():
    long_text = generate_text(150_000, 1)
    near_duplicates = [(20 + i, f"{generate_text(3000, 2)} tail{i}") for i in range(10)]
    return [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (1, long_text),
        (2, long_text.swapcase()[:-40]),
        (3, "two words"),
    ]


def test_gray_order_flips_one_bit_at_a_time(spark):
    codes_df = create_literal_df(
        spark, [(to_signed_int64(prefix << 58),) for prefix in range(64)], "code long"
    )
    sorted_codes = [
        row.code % 2**64
        for row in codes_df.orderBy(simhash.gray_rank(codes_df.code)).collect()
    ]
    assert sorted_codes[0] == 0
    assert all((a ^ b).bit_count() == 1 for a, b in pairwise(sorted_codes))


@pytest.mark.parametrize("distance, block_rows", [(2, 7), (4, 1000)])
def test_index_components_match_brute_force(spark, as_if_large, distance, block_rows):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    node_to_index = {
        to_signed_int64(fingerprint): i
        for i, fingerprint in enumerate(set(fingerprints))
    }
    nodes_df = create_literal_df(
        spark, [(node,) for node in node_to_index], "node long"
    )
    edges = simhash.find_hamming_edges(nodes_df, distance, block_rows).collect()
    actual = reference_components(
        len(node_to_index), [(node_to_index[a], node_to_index[b]) for a, b in edges]
    )
    assert actual == reference_hamming_groups(
        [node % 2**64 for node in node_to_index], distance
    )


def test_groups_match_reference_on_edge_cases(spark, corpus):
    groups_df = simhash.near_duplicates(documents(spark, corpus))
    assert row_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == row_multiset(
        (doc_id, to_signed_int64(fingerprint), component)
        for doc_id, fingerprint, component in reference_near_duplicates(corpus)
    )


def test_dedup_keeps_one_row_per_group_with_one_shuffle_per_join_side(
    spark, corpus, as_if_large
):
    docs = documents(spark, corpus)
    deduped_df = simhash.drop_near_duplicates(docs)
    groups = set(
        map(
            frozenset,
            reference_hamming_groups(
                [
                    fingerprint
                    for _, fingerprint, _ in reference_near_duplicates(corpus)
                ],
                2,
            ),
        )
    )
    assert deduped_df.columns == docs.columns
    assert get_executed_plan(deduped_df).count("Exchange") == 2
    assert row_multiset(deduped_df.select("doc_id")) == row_multiset(
        (min_non_null(corpus[member][0] for member in group),) for group in groups
    )


def test_dedup_handles_exact_duplicates_and_empty_input(spark):
    assert (
        simhash.drop_near_duplicates(documents(spark, [(1, "the same")] * 50)).count()
        == 1
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_groups_match_reference_on_sample(spark, sample, sample_rows):
    expected = reference_near_duplicates(sample_rows("documents", "doc_id", "text"))
    assert row_multiset(queries.simhash_groups(spark, sample)) == row_multiset(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )
