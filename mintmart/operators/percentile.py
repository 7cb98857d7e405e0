"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.operators.ordered import (
    slice_hot_keys,
    sum_after,
    sum_before,
    with_running_aggregates,
)


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_column: str, percent: int
) -> DataFrame:
    """Return each group's non-null count (`samples`) and linearly interpolated `percentile`.

    Spark's `percentile` collects each group's values in one task. This ranks the distinct values
    across tasks using cumulative counts and keeps only the one or two around the target position.
    """
    counts_df = (
        df.filter(F.col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    count = F.col("count")
    count_below = F.col("_below")
    count_above = F.col("_above")
    ranked_df = with_running_aggregates(
        slice_hot_keys(counts_df, keys, [value_column]),
        keys,
        [value_column],
        _below=sum_before(count),
        _above=sum_after(count),
    ).withColumn("samples", count_below + count + count_above)

    # Positions are zero-based and scaled by 100 so that they stay integers.
    position = (F.col("samples") - 1) * percent
    is_adjacent = (position > (count_below - 1) * 100) & (
        position < (count_below + count) * 100
    )
    low = F.min(value_column)
    high = F.max(value_column)
    return (
        ranked_df.filter(is_adjacent)
        .groupBy(*keys, "samples")
        .agg((low + (high - low) * (position % 100 / 100)).alias("percentile"))
    )
