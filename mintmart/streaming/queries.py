"""Queries that run each streaming job on a directory of input tables, restarting it midway."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintmart.functions.json_values import with_json_fields
from mintmart.incremental import tables
from mintmart.incremental.maintained import IncrementalTable
from mintmart.ingest.live import read_quarantined_messages
from mintmart.ingest.load import LOAD_HISTORY
from mintmart.ingest.raw_table import EVENT_COLUMNS
from mintmart.ingest.records import read_landed_records
from mintmart.models.graph import RAW_TABLE
from mintmart.operators.compare import union_all
from mintmart.rehearsal import create_scratch_warehouse, stream_with_restart
from mintmart.session import new_scratch_path
from mintmart.sources.warehouse import Warehouse
from mintmart.streaming import jobs


def stream_ingest_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream broker deliveries into Bronze and return record counts per directory."""
    bronze_path = new_scratch_path(spark, "bronze")
    stream_with_restart(
        spark, folder, "broker_batches", jobs.ingest_stream, bronze=bronze_path
    )
    records_df = with_json_fields(
        read_landed_records(spark, bronze_path),
        "fields",
        F.col("payload"),
        ["_encoding"],
    )
    return records_df.groupBy("directory").agg(
        F.count("*").alias("records"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.count_if(F.col("fields._encoding") == "base64").alias("wrapped"),
    )


def stream_ingest_broker_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream broker JSON documents into Bronze and return the landed and quarantined records."""
    bronze_path = new_scratch_path(spark, "bronze")
    stream_with_restart(
        spark, folder, "broker_documents", jobs.ingest_stream, bronze=bronze_path
    )
    landed_df = read_landed_records(spark, bronze_path).select(
        "directory", *EVENT_COLUMNS, "ingested_at"
    )
    return union_all([landed_df, read_quarantined_messages(spark, bronze_path)])


def stream_load_bronze_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze files into a raw table and return its load history."""
    warehouse = _run_stream_job(spark, folder, "bronze_files", jobs.load_stream)
    return warehouse.read(LOAD_HISTORY).drop("loaded_at", "directory_day")


def stream_dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each event, regardless of arrival order."""
    return _run_merge_stream(spark, folder, tables.EVENTS)


def stream_revenue_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly revenue per SKU, with redelivered events deduplicated."""
    return _run_merge_stream(spark, folder, tables.HOURLY_SKU_REVENUE)


def stream_production_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily production output and defects per source."""
    return _run_merge_stream(spark, folder, tables.DAILY_PRODUCTION)


def stream_orders_with_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders enriched with the latest card attributes, including late-arriving cards."""
    return _run_merge_stream(spark, folder, tables.ORDERS_WITH_CARDS)


def stream_alarm_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error and throttle alarm states for each window."""
    warehouse = _run_stream_job(
        spark, folder, "consumer_metrics", jobs.count_alarm_stream
    )
    return warehouse.read(jobs.COUNT_ALARMS)


def stream_alarm_duration_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Return the p95 duration alarm state for each window."""
    warehouse = _run_stream_job(
        spark, folder, "consumer_metrics", jobs.duration_alarm_stream
    )
    return warehouse.read(jobs.DURATION_ALARMS)


def _run_merge_stream(
    spark: SparkSession, folder: str, table: IncrementalTable
) -> DataFrame:
    return _run_stream_job(
        spark, folder, RAW_TABLE, jobs.merge_stream, tables=[table.name]
    ).read(table.name)


def _run_stream_job(
    spark: SparkSession,
    folder: str,
    source_table: str,
    job: Callable[..., StreamingQuery],
    **job_kwargs
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    stream_with_restart(
        spark, folder, source_table, job, warehouse=warehouse, **job_kwargs
    )
    return warehouse
