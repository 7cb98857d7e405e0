"""Tests that deduplicating by key does not shuffle all duplicates of a hot key to one task."""

from pyspark.sql import functions as F

from mintmart.llm.documents import deduplicate_by_key
from mintmart.session import create_literal_df
from tests.llm.support import row_multiset, get_executed_plan


def fetch_from_skewed_rows(spark, key_counts):
    """Return one row per requested key from 900 rows, the first 300 of which share key 0."""
    key = F.when(F.col("id") < 300, 0).otherwise(F.col("id"))
    skewed_df = spark.range(900).select(
        key.alias("key"), key.cast("string").alias("text")
    )
    return deduplicate_by_key(
        skewed_df, create_literal_df(spark, key_counts, "key long, copies long"), "key"
    )


def test_duplicates_are_dropped_before_shuffle(spark, as_if_large):
    deduped_df = fetch_from_skewed_rows(spark, [(0, 300), (500, 1)])
    _, map_side_plan, _ = get_executed_plan(deduped_df).split("Exchange")
    assert "partial_first" in map_side_plan
    assert row_multiset(deduped_df) == row_multiset([(0, "0"), (500, "500")])


def test_skips_aggregation_without_duplicates(spark):
    deduped_df = fetch_from_skewed_rows(spark, [(500, 1)])
    assert "Aggregate" not in get_executed_plan(deduped_df)
    assert row_multiset(deduped_df) == row_multiset([(500, "500")])
