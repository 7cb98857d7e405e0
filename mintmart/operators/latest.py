"""Deduplicate by keeping the latest row per key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.operators.compare import union_all
from mintmart.session import checkpointed, shuffle_partitions

_ROWS_PER_TASK = 250_000

# Rows are counted per key hash bucket. Use enough buckets that few keys share one with a hot key.
_SLOTS_PER_TASK = 256


@dataclass(frozen=True)
class RecencyOrder:
    """Sort order used to pick the latest row.

    Rows are ordered by `time`, with null counting as latest. Ties go to the greater value of each
    tie-break column in turn (byte order, null lowest), so the result is independent of row order.
    """

    time: str
    tie_breaks: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.time, *self.tie_breaks)

    def rank(self, *extra_columns: str) -> Column:
        """Build a struct that sorts rows from earliest to latest, with `extra_columns` appended."""
        return F.struct(
            F.col(self.time).isNull().alias("_undated"), *self.columns, *extra_columns
        )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency: RecencyOrder,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key, including null keys; `count_as` adds the key's row count.

    Uses an aggregate instead of a window: partial aggregation emits one row per key per task, so
    a hot key costs no more to shuffle than any other.
    """
    extra_columns = [
        name for name in df.columns if name not in (*keys, *recency.columns)
    ]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest_df = df.groupBy(*keys).agg(
        F.max(recency.rank(*extra_columns)).alias("_latest"), *count_exprs
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return latest_df.select(*columns, *([count_as] if count_as else []))


def latest_per_key_repartitioned(
    df: DataFrame, keys: Sequence[str], recency: RecencyOrder
) -> DataFrame:
    """Like `latest_per_key`, but use more partitions than the session default for large inputs.

    The input is counted first and must not change between passes. An explicit repartition shuffles
    every duplicate, so hot keys bypass it and are still partially aggregated before their shuffle.
    A hot bucket has over a quarter of a task's rows, so fewer than four per task are broadcast.
    """
    num_partitions = math.ceil(df.count() / _ROWS_PER_TASK)
    if num_partitions <= shuffle_partitions(df.sparkSession):
        return latest_per_key(df, keys, recency)
    bucket = F.pmod(F.xxhash64(*keys), num_partitions * _SLOTS_PER_TASK)
    counts_df = df.groupBy(bucket.alias("_slot")).count()
    hot_buckets_df = F.broadcast(
        checkpointed(counts_df.filter(F.col("count") > _ROWS_PER_TASK / 4))
    )
    hot_df = df.join(hot_buckets_df, bucket == F.col("_slot"), "left_semi")
    remaining_df = df.join(
        hot_buckets_df, bucket == F.col("_slot"), "left_anti"
    ).repartition(num_partitions, *keys)
    return union_all(
        latest_per_key(subset_df, keys, recency) for subset_df in (remaining_df, hot_df)
    )
