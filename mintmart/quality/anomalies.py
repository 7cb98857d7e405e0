"""Detect anomalies in daily volume, revenue and defect rate against a rolling average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.typed import try_sum_integers
from mintmart.operators.rolling import with_rolling_deviation
from mintmart.thresholds import DEFAULT_HEALTH, HealthThresholds


def daily_volume(
    rows: DataFrame,
    time_column: str = "inserted_at",
    thresholds: HealthThresholds = DEFAULT_HEALTH,
) -> DataFrame:
    """Return daily row counts with their rolling average.

    Rows with a null timestamp are grouped as a separate day that sorts last.
    """
    daily = rows.groupBy(F.to_date(time_column).alias("event_date")).agg(
        F.count("*").alias("event_count")
    )
    return _with_anomalies(daily, "event_date", "event_count", thresholds)


def find_volume_anomalies(
    rows: DataFrame,
    time_column: str = "inserted_at",
    thresholds: HealthThresholds = DEFAULT_HEALTH,
) -> DataFrame:
    """Return the days with a volume spike or drop, ignoring rows with a null timestamp."""
    daily = daily_volume(rows.dropna(subset=time_column), time_column, thresholds)
    return daily.filter("is_anomaly").drop("is_anomaly")


def daily_revenue(
    orders: DataFrame, thresholds: HealthThresholds = DEFAULT_HEALTH
) -> DataFrame:
    """Return revenue per `order_ts` date with its rolling average."""
    daily = (
        orders.groupBy(F.to_date("order_ts").alias("order_date"))
        .agg(F.sum("order_total").alias("revenue"))
        .dropna()
    )
    return _with_anomalies(daily, "order_date", "revenue", thresholds)


def daily_defect_rate(
    batches: DataFrame, thresholds: HealthThresholds = DEFAULT_HEALTH
) -> DataFrame:
    """Return daily defects per unit produced with the rolling average, using only valid batches."""
    is_valid = (F.col("quantity_produced") > 0) & F.col("defect_rate_estimate").between(
        0, 1
    )
    daily = (
        batches.filter(is_valid & F.col("production_date").isNotNull())
        .groupBy("production_date")
        .agg(
            F.count("*").alias("batches"),
            (F.sum("estimated_defects") / try_sum_integers("quantity_produced")).alias(
                "defect_rate"
            ),
        )
    )
    return _with_anomalies(daily, "production_date", "defect_rate", thresholds)


def _with_anomalies(
    daily: DataFrame, date_column: str, metric_column: str, thresholds: HealthThresholds
) -> DataFrame:
    return with_rolling_deviation(
        daily,
        date_column,
        metric_column,
        thresholds.max_deviation,
        thresholds.lookback_days,
    )
