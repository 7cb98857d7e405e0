"""Error, throttle and duration alarms over consumer metrics, evaluated per period.

A period without samples never breaches. The aggregations support both streaming and batch input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmart.functions.periods import period_start
from mintmart.operators.percentile import exact_percentile
from mintmart.thresholds import DEFAULT_ALARMS, AlarmThresholds

COUNT_WINDOW_KEYS = ("function_name", "metric_name", "window_start")
DURATION_WINDOW_KEYS = ("function_name", "window_start")


def evaluate_count_alarms(
    metrics: DataFrame, limits: AlarmThresholds = DEFAULT_ALARMS
) -> DataFrame:
    """Sum 'Errors' and 'Throttles' separately per period and set the state to 'ALARM' or 'OK'."""
    threshold = F.when(F.col("metric_name") == "Errors", limits.errors).otherwise(
        limits.throttles
    )
    return (
        _select_metric_samples(metrics, limits, "Errors", "Throttles")
        .groupBy(*COUNT_WINDOW_KEYS)
        .agg(F.sum("metric_value").alias("total"), F.count("*").alias("samples"))
        .withColumn("state", _state(F.col("total") > threshold))
    )


def evaluate_duration_alarms(
    metrics: DataFrame, limits: AlarmThresholds = DEFAULT_ALARMS
) -> DataFrame:
    """Compute the approximate p95 of 'Duration' and the alarm state for each period.

    Uses a bounded-size sketch per period, which can be kept as streaming state across batches.
    """
    return (
        _select_metric_samples(metrics, limits, "Duration")
        .groupBy(*DURATION_WINDOW_KEYS)
        .agg(
            F.count("*").alias("samples"),
            F.percentile_approx("metric_value", 0.95, 2000).alias("p95_ms"),
        )
        .withColumn("state", _state(F.col("p95_ms") > limits.duration_p95_ms))
    )


def count_breaches(
    metrics: DataFrame, limits: AlarmThresholds = DEFAULT_ALARMS
) -> DataFrame:
    """Return the periods in which a consumer exceeded the error or throttle threshold."""
    return (
        evaluate_count_alarms(metrics, limits)
        .filter(F.col("state") == "ALARM")
        .drop("state")
    )


def duration_breaches(
    metrics: DataFrame, limits: AlarmThresholds = DEFAULT_ALARMS
) -> DataFrame:
    """Return the periods in which the exact p95 of 'Duration' exceeded the threshold."""
    durations_df = _select_metric_samples(metrics, limits, "Duration")
    return (
        exact_percentile(durations_df, DURATION_WINDOW_KEYS, "metric_value", 95)
        .withColumnRenamed("percentile", "p95_ms")
        .filter(F.col("p95_ms") > limits.duration_p95_ms)
    )


def episodes(metrics: DataFrame, limits: AlarmThresholds = DEFAULT_ALARMS) -> DataFrame:
    """Merge consecutive breaching periods per consumer and alarm into one row per notification."""
    counts_df = count_breaches(metrics, limits).select(
        *DURATION_WINDOW_KEYS,
        F.lower("metric_name").alias("alarm"),
        F.col("total").alias("level")
    )
    durations_df = duration_breaches(metrics, limits).select(
        *DURATION_WINDOW_KEYS,
        F.lit("duration-p95").alias("alarm"),
        F.col("p95_ms").alias("level")
    )
    breaches_df = counts_df.unionByName(durations_df)
    # Gaps and islands: start - rank * period is constant across consecutive periods. The window
    # holds at most one row per period, regardless of the sample count.
    rank = F.row_number().over(
        Window.partitionBy("function_name", "alarm").orderBy("window_start")
    )
    start = F.unix_seconds("window_start")
    return (
        breaches_df.withColumn(
            "run", start - rank.cast("bigint") * limits.period_seconds
        )
        .groupBy("function_name", "alarm", "run")
        .agg(
            F.min("window_start").alias("started_at"),
            F.timestamp_seconds(F.max(start) + limits.period_seconds).alias("ended_at"),
            F.count("*").alias("periods"),
            F.max("level").alias("peak"),
        )
        .drop("run")
    )


def _select_metric_samples(
    metrics: DataFrame, limits: AlarmThresholds, *metric_names: str
) -> DataFrame:
    # Spark orders NaN above infinity, so this also filters out NaN.
    is_finite = F.abs("metric_value") < float("inf")
    return metrics.filter(
        F.col("metric_name").isin(*metric_names) & is_finite
    ).withColumn("window_start", period_start("recorded_at", limits.period_seconds))


def _state(is_breached: Column) -> Column:
    return F.when(is_breached, "ALARM").otherwise("OK")
