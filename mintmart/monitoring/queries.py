"""Queries that evaluate the alarms and alerts on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from mintmart.monitoring import alarms, tasks
from mintmart.sources.tables import read_table


def alarm_errors_and_throttles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-minute periods in which a consumer had errors or was throttled."""
    return alarms.count_breaches(read_table(spark, folder, "consumer_metrics"))


def alarm_duration_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-minute periods in which a consumer's p95 duration exceeded 25 seconds."""
    return alarms.duration_breaches(read_table(spark, folder, "consumer_metrics"))


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return episodes of consecutive breaching periods, one row per notification."""
    return alarms.episodes(read_table(spark, folder, "consumer_metrics"))


def task_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert record for each task that failed with no retries left."""
    return tasks.failure_alerts(read_table(spark, folder, "task_attempts"))


def task_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each scheduled task fails, succeeds on retry, or is blocked."""
    return tasks.reliability(read_table(spark, folder, "task_attempts"))
