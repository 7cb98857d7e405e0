"""Detect anomalies in a daily metric using a rolling average."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rolling_deviation(
    daily_df: DataFrame,
    date_column: str,
    metric_column: str,
    max_deviation: float,
    lookback_days: int,
) -> DataFrame:
    """Add `rolling_avg` and `is_anomaly` to a table with one row per day.

    The average covers the preceding `lookback_days` rows: missing dates are not filled in, and a
    null date sorts last. A day is an anomaly if the average is positive and the relative deviation
    strictly exceeds `max_deviation`. The window runs in one task, but daily grain keeps it small.
    """
    window = Window.orderBy(F.asc_nulls_last(date_column)).rowsBetween(
        -lookback_days, -1
    )
    total = F.sum(metric_column).over(window)
    num_days = F.count(metric_column).over(window)
    # Cross-multiply so that division rounding cannot flag a count exactly at the threshold.
    exceeds_threshold = (
        F.abs(F.col(metric_column) * num_days - total) > total * max_deviation
    )
    return daily_df.withColumns(
        {
            "rolling_avg": F.try_divide(total, num_days),
            "is_anomaly": F.coalesce((total > 0) & exceeds_threshold, F.lit(False)),
        }
    )
