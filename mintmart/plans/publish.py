"""Publish the models to the session's catalog so other sessions can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.ingest.raw_table import TYPE_PARTITION_FILTER, RAW_EVENTS, read_events
from mintmart.models.graph import time_column
from mintmart.models.marts import MARTS
from mintmart.models.staging import STAGING_MODELS
from mintmart.models.views import staging_sql
from mintmart.operators.compare import union_all
from mintmart.plans.build import build_marts
from mintmart.sources.warehouse import Warehouse

RAW_TABLE_NAME = "raw.events"


def publish_models(source: Warehouse, target: Warehouse) -> None:
    """Build the marts in `target` from the raw table in `source`, and register all six models.

    `silver.<staging model>` is a view over the current raw table. `gold.<mart>` reads the table
    stored by the latest build. Later loads and builds keep these entries up to date. They last as
    long as the catalog does, so with a metastore they outlive the application.
    """
    build_marts(read_events(source.snapshot()), target)
    source.publish({RAW_EVENTS: RAW_TABLE_NAME})
    target.publish({name: f"gold.{name}" for name in MARTS})
    events_subquery = f"(SELECT * FROM {RAW_TABLE_NAME} WHERE {TYPE_PARTITION_FILTER})"
    for name, model in STAGING_MODELS.items():
        target.create_view(f"silver.{name}", staging_sql(model, events_subquery))


def summarize_published_models(spark: SparkSession) -> DataFrame:
    """Query each model by catalog name for its row count, key count and latest insert time."""
    key_columns = {("silver", name): "event_id" for name in STAGING_MODELS}
    key_columns |= {
        ("gold", name): mart.source.business_key for name, mart in MARTS.items()
    }
    return union_all(
        spark.sql(f"SELECT * FROM {layer}.{name}").agg(
            F.lit(name).alias("model"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.max(time_column(name)).alias("latest_inserted_at"),
        )
        for (layer, name), key in key_columns.items()
    )
