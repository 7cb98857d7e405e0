"""Freshness checks based on the age of the latest event."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.periods import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    count_hour_boundaries,
    micros_between,
)
from mintmart.thresholds import DEFAULT_HEALTH, HealthThresholds


def source_freshness(
    raw: DataFrame,
    as_of_times: Sequence[datetime],
    thresholds: HealthThresholds = DEFAULT_HEALTH,
) -> DataFrame:
    """Return the freshness status ('pass', 'warn' or 'error') as of each timestamp.

    The status is based on the exact age of the latest event, and is 'error' if there are no events.
    """
    age_micros = micros_between("max_inserted_at", "as_of")
    status = (
        F.when(age_micros <= thresholds.warn_after_hours * MICROS_PER_HOUR, "pass")
        .when(age_micros <= thresholds.error_after_hours * MICROS_PER_HOUR, "warn")
        .otherwise("error")
    )
    return (
        raw.agg(F.max("inserted_at").alias("max_inserted_at"))
        .select(
            F.explode(F.array(*map(F.lit, as_of_times))).alias("as_of"),
            "max_inserted_at",
        )
        .withColumns({"age_seconds": age_micros / MICROS_PER_SECOND, "status": status})
    )


def freshness_by_source(
    raw: DataFrame, now: datetime, thresholds: HealthThresholds = DEFAULT_HEALTH
) -> DataFrame:
    """Report freshness and last-24-hour volume per source and event type to find stale sources."""
    inserted_at = F.col("inserted_at")
    in_last_24h = (inserted_at >= F.lit(now - timedelta(hours=24))) & (
        inserted_at < F.lit(now)
    )
    source_stats = raw.groupBy("source", "event_type").agg(
        F.max(inserted_at).alias("latest_event_ts"),
        F.count_if(in_last_24h).alias("rows_last_24h"),
    )
    return with_hours_since_latest(source_stats, now, thresholds).select(
        "source",
        "event_type",
        "latest_event_ts",
        "hours_since_latest_event",
        "freshness_violated",
        "rows_last_24h",
    )


def with_hours_since_latest(
    df: DataFrame, now: datetime, thresholds: HealthThresholds
) -> DataFrame:
    """Add the number of hour boundaries since `latest_event_ts` and a freshness violation flag.

    Unlike in `source_freshness`, a null timestamp passes.
    """
    hours = count_hour_boundaries("latest_event_ts", F.lit(now))
    is_stale = F.coalesce(hours > thresholds.error_after_hours, F.lit(False))
    return df.withColumns(
        {"hours_since_latest_event": hours, "freshness_violated": is_stale}
    )
