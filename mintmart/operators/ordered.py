"""Skew-aware running aggregates over the ordered rows of each key.

A window partitioned by key sorts all rows of a hot key in one task. To avoid this, rows are counted
per key and, if any key is hot, range-partitioned by key and sort order into roughly equal slices.
Each slice computes its own window, and a small table carries aggregates across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmart.session import checkpointed, shuffle_partitions

SLICE_COLUMN = "_slice"
_KEY_COLUMN = "_sliced_key"

# A key is hot if its row count exceeds both this setting and half an average shuffle partition.
HOT_KEY_SETTING = "spark.mintmart.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over all preceding or all following rows with the same key."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_back: bool

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply the aggregate to `value` as a window function."""
        # Reverse the sort order to aggregate following rows; Spark takes quadratic time for a
        # frame that extends to the end of the partition.
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the key's preceding rows; 0 for its first row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_back=True)


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the key's following rows; 0 for its last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_back=False)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over the key's preceding rows."""
    return RunningAggregate(value, F.max, F.greatest, looks_back=True)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum non-null value over the key's following rows."""
    return RunningAggregate(value, F.min, F.least, looks_back=False)


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """If any key is hot, range-partition and add `SLICE_COLUMN` for `with_running_aggregates`.

    Range boundaries come from sampling, so the result is checkpointed: all readers must see the
    same boundaries, even after an executor is lost.
    """
    spark, df = df.sparkSession, checkpointed(df)
    max_key_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    if not total_rows or max_key_rows <= max(
        threshold, total_rows / shuffle_partitions(spark) / 2
    ):
        return df
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return checkpointed(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to the output of `slice_hot_keys`, or to any subset of its rows."""
    if SLICE_COLUMN not in sliced_df.columns:
        return sliced_df.withColumns(
            {
                name: agg.combine(F.lit(None), agg.over(agg.value, keys, order_by))
                for name, agg in aggregates.items()
            }
        )

    keyed_df = sliced_df.withColumn(_KEY_COLUMN, F.struct(*keys))
    partition_by = [SLICE_COLUMN, _KEY_COLUMN]
    slice_totals_df = keyed_df.groupBy(*partition_by).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover_df = slice_totals_df.select(
        *partition_by,
        F.count("*").over(Window.partitionBy(_KEY_COLUMN)).alias("_slices"),
        *(
            agg.over(F.col(name), [_KEY_COLUMN], [SLICE_COLUMN]).alias(
                f"_carried_{name}"
            )
            for name, agg in aggregates.items()
        ),
    )
    # Only a slice's first and last keys can span slices, so at most two rows each are broadcast.
    boundaries_df = F.broadcast(
        carryover_df.filter(F.col("_slices") > 1).drop("_slices")
    )
    results = {
        name: agg.combine(
            F.col(f"_carried_{name}"), agg.over(agg.value, partition_by, order_by)
        )
        for name, agg in aggregates.items()
    }
    return (
        keyed_df.join(boundaries_df, partition_by, "left")
        .withColumns(results)
        .select(*sliced_df.columns, *aggregates)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
