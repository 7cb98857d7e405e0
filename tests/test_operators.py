"""Test operators against brute-force results on random data skewed toward one hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintmart.operators.as_of import as_of_join
from mintmart.operators.compare import COUNT_DIFF_COLUMN, diff_rows
from mintmart.operators.latest import (
    RecencyOrder,
    latest_per_key,
    latest_per_key_repartitioned,
)
from mintmart.operators.lookup import Dimension
from mintmart.operators.ordered import (
    SLICE_COLUMN,
    slice_hot_keys,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from mintmart.operators.percentile import exact_percentile
from mintmart.operators.rolling import with_rolling_deviation
from mintmart.operators.sieve import BloomFilter, probe_bloom_filter
from mintmart.session import checkpointed, create_literal_df
from tests.support import (
    assert_same_rows,
    column,
    to_dicts,
    max_rows_per_task,
    shuffle_write_bytes,
)


def skewed_keys(count: int, seed: int) -> list:
    return random.Random(seed).choices(
        ["hot", None, *"abcdefghij"], [20, 4, *[1] * 10], k=count
    )


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        column(df.select(F.spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_latest_per_key_prefers_null_time_then_latest_time_then_highest_tiebreaker(
    spark,
):
    rows = [
        ("undated", 9, "z", 1),
        ("undated", None, None, 2),
        ("later", 1, "z", 3),
        ("later", 2, "a", 4),
        (None, 1, "é", 5),
        (None, 1, "z", 6),
        (None, 1, None, 7),
    ]
    df = create_literal_df(spark, rows, "key string, time int, tie string, number int")
    latest_df = latest_per_key(
        df, ["key"], RecencyOrder("time", ("tie",)), count_as="copies"
    )
    actual = {row["key"]: (row["number"], row["copies"]) for row in to_dicts(latest_df)}
    assert actual == {"undated": (2, 2), "later": (4, 2), None: (5, 3)}


def test_latest_per_key_repartitioned_limits_shuffle_and_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr("mintmart.operators.latest._ROWS_PER_TASK", 40)
    keys = [*skewed_keys(3000, seed=4), *(f"rare-{n % 600}" for n in range(800))]
    # Use random bytes as tiebreakers so the shuffle can't compress them.
    rows = [
        (key, n % 7 or None, random.Random(n).randbytes(2000))
        for n, key in enumerate(keys)
    ]
    df = create_literal_df(spark, rows, "key string, time int, tie binary")
    bytes_before = shuffle_write_bytes(spark)
    latest_df = checkpointed(
        latest_per_key_repartitioned(df, ["key"], RecencyOrder("time", ("tie",)))
    )
    assert shuffle_write_bytes(spark) - bytes_before < len(rows) * 2000 / 2
    assert max_rows_per_task(latest_df) <= 40
    ranked = sorted(rows, key=lambda row: (row[1] is None, row[1], row[2]))
    expected = {row[0]: dict(zip(df.columns, row)) for row in ranked}
    assert_same_rows(latest_df, expected.values())


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "salted"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_preserves_fact_cardinality(spark, settings, limit, match_nulls):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    keys = skewed_keys(500, seed=1)
    facts_df = create_literal_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    labels = {"hot": "H", "a": "A", None: "N", "unused": "U"}
    labels_df = create_literal_df(spark, labels.items(), "key string, label string")
    dimension = Dimension(labels_df, ["key"], match_nulls)
    if not match_nulls:
        del labels[None]

    expected = [
        {"key": key, "n": n % 7, "label": labels.get(key)} for n, key in enumerate(keys)
    ]
    assert_same_rows(dimension.enrich(facts_df), expected)
    assert Counter(column(dimension.matching(facts_df), "key")) == Counter(
        k for k in keys if k in labels
    )
    assert Counter(column(dimension.orphans(facts_df), "key")) == Counter(
        k for k in keys if k not in labels
    )


def test_lookup_salts_hot_key_when_dimension_is_too_large_to_broadcast(
    spark, as_if_large
):
    facts_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") < 15_000, 0).otherwise(F.col("id"))
    )
    dimension = Dimension(
        spark.range(20_000).select(F.col("id").alias("key"), F.lit(1).alias("x")),
        ["key"],
    )
    assert max_partition_fraction(dimension.enrich(facts_df)) < 0.3


def test_running_aggregates_span_slice_boundaries(spark, as_if_large):
    rows = [
        (key, time, time % 5 or None)
        for time, key in enumerate(skewed_keys(600, seed=2))
    ]
    sliced_df = slice_hot_keys(
        create_literal_df(spark, rows, "key string, time int, value int"),
        ["key"],
        ["time"],
    )
    assert max_partition_fraction(sliced_df) < 0.2

    value_col = F.col("value")
    result_df = with_running_aggregates(
        sliced_df,
        ["key"],
        ["time"],
        total=sum_before(value_col),
        high=max_before(value_col),
        low=min_after(value_col),
    )
    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        following = [v for k, t, v in rows if k == key and t > time and v is not None]
        aggregates = {
            "total": sum(preceding),
            "high": max(preceding, default=None),
            "low": min(following, default=None),
        }
        expected.append({"key": key, "time": time, "value": value, **aggregates})
    assert_same_rows(result_df.drop(SLICE_COLUMN), expected)


def test_salting_and_slicing_give_same_results_after_shuffle_output_loss(
    spark, as_if_large
):
    keys = skewed_keys(600, seed=6)
    df = create_literal_df(spark, zip(keys, range(len(keys))), "key string, time int")
    weights = Dimension(
        create_literal_df(spark, [("hot", 2)], "key string, weight int"), ["key"]
    )
    sliced_df = slice_hot_keys(df, ["key"], ["time"])
    result_df = weights.enrich(
        with_running_aggregates(sliced_df, ["key"], ["time"], rank=sum_before(F.lit(1)))
    )
    expected = Counter(result_df.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == expected
    assert expected.total() == len(keys)


def test_as_of_join_finds_nearest_previous_and_following_rows(spark, as_if_large):
    rng = random.Random(3)
    left_rows = [
        (key, rng.choice([None, 20, *range(40)]), n)
        for n, key in enumerate(skewed_keys(400, seed=3))
    ]
    right_rows = [
        (key, rng.randrange(40), n) for n, key in enumerate(skewed_keys(60, seed=4))
    ]
    joined_df = as_of_join(
        create_literal_df(spark, left_rows, "key string, time int, n int"),
        create_literal_df(spark, right_rows, "key string, since int, mark int"),
        keys=["key"],
        row_time="time",
        mark_time="since",
    )
    expected = []
    for key, time, n in left_rows:
        candidates = [
            (t, m) for k, t, m in right_rows if k == key and None not in (key, time)
        ]
        previous = max(
            (row for row in candidates if row[0] <= time), default=(None, None)
        )
        following = min(
            (row for row in candidates if row[0] > time), default=(None, None)
        )
        expected.append({"n": n, "previous": previous[1], "following": following[1]})
    match_cols = (F.col(name)["mark"].alias(name) for name in ("previous", "following"))
    assert_same_rows(joined_df.select("n", *match_cols), expected)


@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_exact_percentile(spark, as_if_large, percent):
    rng = random.Random(5)
    rows = [(key, float(rng.randrange(150))) for key in skewed_keys(500, seed=5)]
    rows += [("single", 7.0), ("single", None), ("only null", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = [
        {
            "key": key,
            "samples": len(values),
            "percentile": float(np.percentile(values, percent)),
        }
        for key, values in groups.items()
    ]
    df = create_literal_df(spark, rows, "key string, value double")
    assert_same_rows(exact_percentile(df, ["key"], "value", percent), expected)


def test_rolling_deviation_uses_row_window_and_allows_exact_threshold(spark):
    daily_counts = [(1, 3), (2, 3), (9, 4), (10, 5), (11, 7), (None, 1)]
    flagged_df = with_rolling_deviation(
        create_literal_df(spark, daily_counts, "day int, n bigint"), "day", "n", 0.5, 3
    )
    assert column(flagged_df, "rolling_avg") == pytest.approx(
        [None, 3, 3, 10 / 3, 4, 16 / 3]
    )
    assert column(flagged_df, "is_anomaly") == [False, False, False, False, True, True]


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    old_df = create_literal_df(
        spark, [(None,), ("same",), ("fewer",), ("fewer",), ("gone",)], "v string"
    )
    new_df = create_literal_df(
        spark, [(None,), ("same",), ("fewer",), ("new",), ("new",)], "v string"
    )
    actual = {
        row["v"]: row[COUNT_DIFF_COLUMN] for row in to_dicts(diff_rows(old_df, new_df))
    }
    assert actual == {"fewer": -1, "gone": -1, "new": 2}


@pytest.mark.parametrize(("max_words", "most"), [(1, 20_000), (1 << 19, 1300)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most):
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter(
        df.filter("id < 1000"), F.col("hash"), max_words=max_words
    )
    positives, negatives = (
        dict(split_df.collect()) for split_df in bloom_filter.split(df, F.col("hash"))
    )
    assert sorted([*positives, *negatives]) == list(range(20_000))
    assert positives.keys() >= set(range(1000)) and len(positives) <= most
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert set(probe_bloom_filter(hashes, bloom_filter.words()).view(np.int64)) == set(
        positives.values()
    )
