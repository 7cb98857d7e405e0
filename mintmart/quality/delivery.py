"""Event delivery metrics: duplicate rates, conflicting duplicates and latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmart.functions.periods import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from mintmart.ingest.records import is_valid_record, parse_records
from mintmart.quality.content import find_conflicting_duplicates

# Exclusive upper bounds of the order lag buckets, in microseconds.
_LAG_BUCKETS = {
    "negative": 0,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": MICROS_PER_HOUR,
    "day": 24 * MICROS_PER_HOUR,
}


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Count events and deliveries per event type and day.

    Duplicates are attributed to the date of the event's first delivery.
    """
    events = (
        raw.dropna(subset="event_id")
        .groupBy("event_type", "event_id")
        .agg(
            F.to_date(F.min("inserted_at")).alias("event_date"),
            F.count("*").alias("copies"),
        )
    )
    delivery_count = F.col("deliveries")
    return (
        events.groupBy("event_type", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.sum("copies").alias("deliveries"),
            F.count_if(F.col("copies") > 1).alias("repeated_events"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn(
            "duplicate_share", (delivery_count - F.col("events")) / delivery_count
        )
    )


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """Return the event ids whose duplicates differ in event type or canonical JSON payload."""
    return (
        find_conflicting_duplicates(raw.select("event_id", "event_type", "payload"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            # Wrap in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("event_type")).alias("type_count"),
            F.count_distinct(F.struct("content")).alias("content_count"),
        )
        .filter((F.col("type_count") > 1) | (F.col("content_count") > 1))
    )


def arrival_lateness(orders: DataFrame) -> DataFrame:
    """Count staged orders per source, bucketed by the lag from `order_ts` to `inserted_at`."""
    lag = F.col("lag")
    bucket = F.when(lag.isNull(), "unknown")
    for name, upper_bound in _LAG_BUCKETS.items():
        bucket = bucket.when(lag < upper_bound, name)
    return (
        orders.withColumn("lag", micros_between("order_ts", "inserted_at"))
        .groupBy("source", bucket.otherwise("longer").alias("lag_bucket"))
        .agg(
            F.count("*").alias("orders"),
            (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
        .withColumn(
            "share",
            F.col("orders") / F.sum("orders").over(Window.partitionBy("source")),
        )
    )


def compute_landing_latency(bronze_files: DataFrame) -> DataFrame:
    """Break down producer-to-Bronze latency per source and landing date.

    Queue latency runs from `inserted_at` to `ingested_at`, and write latency from `ingested_at` to
    the file's `landed_at`. Rising queue latency points to the broker; rising write latency points
    to the consumer or storage.
    """
    stages = {
        "queue": ("inserted_at", "ingested_at"),
        "write": ("ingested_at", "landed_at"),
    }
    metrics = [
        (agg_fn(micros_between(*time_columns)) / MICROS_PER_SECOND).alias(
            f"{stat}_{stage}_seconds"
        )
        for stage, time_columns in stages.items()
        for stat, agg_fn in (("mean", F.avg), ("max", F.max))
    ]
    return (
        parse_records(bronze_files.select("landed_at", "content"))
        .filter(is_valid_record())
        .groupBy("source", F.to_date("landed_at").alias("landed_date"))
        .agg(F.count("*").alias("records"), *metrics)
    )
