"""Trace each event from the broker through Bronze and the raw table to staging."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.periods import MICROS_PER_SECOND, micros_between
from mintmart.ingest.messages import canonical_events
from mintmart.ingest.records import is_valid_record, parse_records
from mintmart.models.staging import STAGING_MODELS
from mintmart.operators.compare import union_all


def trace_events(
    deliveries: DataFrame, files: DataFrame, raw: DataFrame, now: datetime
) -> DataFrame:
    """Return each event ID's row count per layer, furthest layer reached and wait time there.

    Wait time applies only to events that have not reached the raw table. Staging has a row for
    every ID of a modelled event type, so its IDs can be inferred without building it. All layers
    are aggregated in a single shuffle, with partial aggregation emitting one row per ID per task.
    """
    staged_types = [model.event_type for model in STAGING_MODELS.values()]
    broker_df = canonical_events(deliveries).select(
        F.col("carried_id").alias("event_id"), "ingested_at"
    )
    bronze_df = parse_records(files.select("landed_at", "content")).filter(
        is_valid_record()
    )
    layers = {
        "broker": broker_df,
        "bronze": bronze_df.select("event_id", "landed_at"),
        "raw": raw.select(
            "event_id", F.col("event_type").isin(staged_types).alias("is_staged")
        ),
    }
    all_layers_df = union_all(
        df.withColumn("layer", F.lit(name)) for name, df in layers.items()
    )
    layer_counts = {name: F.count_if(F.col("layer") == name) for name in layers}

    furthest_layer = F.when(F.bool_or("is_staged"), "staging")
    for name in reversed(layers):
        furthest_layer = furthest_layer.when(layer_counts[name] > 0, name)
    layer = F.col("furthest_layer")
    waiting_since = F.when(layer == "broker", F.col("first_received_at"))
    waiting_since = waiting_since.when(layer == "bronze", F.col("first_landed_at"))
    waiting_seconds = (
        micros_between(waiting_since, F.lit(now)).cast("decimal(19,0)")
        / MICROS_PER_SECOND
    )
    return (
        all_layers_df.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(
            *(count.alias(f"{name}_copies") for name, count in layer_counts.items()),
            furthest_layer.alias("furthest_layer"),
            F.min("ingested_at").alias("first_received_at"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumn("waiting_seconds", F.floor(waiting_seconds).cast("bigint"))
    )
