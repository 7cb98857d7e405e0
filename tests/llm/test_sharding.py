"""Tests that sharding produces exact shard sizes and a uniformly random row order."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mintmart.llm import queries
from mintmart.llm.sharding import (
    sample_transfer_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    get_executed_plan,
    generate_text,
)


def make_duplicate_docs(spark, count):
    return spark.range(count).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_transfer_matrix_has_exact_marginals_for_large_counts():
    source_sizes = [3 * 10**10, 0, 7, 10**10 - 7]
    target_sizes = [10**10] * 4
    matrix = sample_transfer_matrix(
        source_sizes, target_sizes, np.random.default_rng(0)
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes,
        target_sizes,
    )


def test_transfer_matrix_cell_follows_hypergeometric_distribution():
    rng, num_draws = np.random.default_rng(1), 10_000
    observed = Counter(
        sample_transfer_matrix([4, 5, 3], [2, 4, 6], rng)[1, 1]
        for _ in range(num_draws)
    )
    for count in range(5):
        probability = math.comb(4, count) * math.comb(8, 5 - count) / math.comb(12, 5)
        assert observed[count] / num_draws == pytest.approx(probability, abs=0.015)


def test_shuffle_is_uniform_and_independent_of_partitioning(spark, as_if_large):
    docs = make_duplicate_docs(spark, 20_003)
    rows = sorted(shuffle_into_shards(docs, 7).collect())
    assert_balanced_and_contiguous(rows, 7)
    positions = [row.shard + row.slot / 2858 for row in rows]
    bin_counts = np.histogram2d(range(len(rows)), positions, bins=20)[0]
    # Chi-square with 361 degrees of freedom, within four standard deviations.
    assert 253 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 469
    assert sorted(shuffle_into_shards(docs.repartition(3), 7).collect()) == rows
    assert sorted(shuffle_into_shards(docs, 7, seed=1).collect()) != rows


@pytest.mark.parametrize("shards", [1, 4, 2000])
def test_preserves_all_columns_of_edge_case_rows(spark, shards):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS * 3, (1, generate_text(200_000, 1))])
    rows = shuffle_into_shards(docs.withColumn("shard", F.lit("old")), shards).collect()
    assert_balanced_and_contiguous(rows, shards)
    assert row_multiset(row[:-2] for row in rows) == row_multiset(docs)


def test_duplicate_rows_do_not_skew_shards_or_tasks(spark, as_if_large):
    id_col = F.col("id")
    docs = spark.range(30_000, numPartitions=6).select(
        F.when(id_col % 3 > 0, id_col).alias("doc_id"),
        F.lit("same").alias("text"),
        F.when(id_col < 60, id_col).alias("note"),
    )
    sharded_df = shuffle_into_shards(docs, 5).withColumn("task", F.spark_partition_id())
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 5)
    duplicates = [row for row in rows if row.doc_id is None]
    for name in ("shard", "task"):
        assert (
            max(Counter(row[name] for row in duplicates).values()) < len(duplicates) / 4
        )
    assert row_multiset(shuffle_into_shards(docs.repartition(4), 5)) == row_multiset(
        row[:-1] for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []


def test_shard_files_are_written_in_slot_order(spark, tmp_path, as_if_large):
    write_shards(
        shuffle_into_shards(make_duplicate_docs(spark, 900), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(300))


def test_shards_sample_without_python_udfs(spark, sample, sample_rows):
    sharded_df = queries.shuffled_shards(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(sharded_df)
    )
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = dict(sample_rows("documents", "doc_id", "text"))
    expected_sizes = {doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == expected_sizes
