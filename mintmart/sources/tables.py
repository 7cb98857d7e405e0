"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mintmart.session import configure

_HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
_MESSAGES_SCHEMA = (
    "array<struct<data: string, body: string, "
    f"basic_properties: struct<headers: {_HEADERS_SCHEMA}>, headers: {_HEADERS_SCHEMA}>>"
)

SCHEMAS = {
    "raw_events": (
        "event_id string, source string, event_type string, payload string, inserted_at timestamp"
    ),
    "broker_batches": (
        f"delivery_id bigint, received_at timestamp, messages {_MESSAGES_SCHEMA}, records {_MESSAGES_SCHEMA}"
    ),
    "broker_documents": "delivery_id bigint, received_at timestamp, content string",
    "bronze_files": "object_key string, landed_at timestamp, content string",
    "event_journal": (
        "journal_id bigint, event_id string, event_type string, payload string, "
        "inserted_at timestamp"
    ),
    "consumer_metrics": (
        "function_name string, metric_name string, recorded_at timestamp, metric_value double"
    ),
    "task_attempts": (
        "attempt_id bigint, dag_id string, task_id string, run_id string, "
        "execution_date timestamp, try_number int, state string, log_url string, exception string"
    ),
    "payload_fields": "event_type string, field_path string, json_type string, is_required boolean",
    "role_entitlements": (
        "role_name string, mart string, column_name string, access string, "
        "allowed_values array<string>"
    ),
}


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read Parquet from `path` using the declared schema for `table_name`."""
    return configure(spark).read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table from `<folder>/<table_name>.parquet`."""
    return read_input(spark, table_name, f"{folder}/{table_name}.parquet")


def stream_input(
    spark: SparkSession,
    table_name: str,
    input_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `input_path` using the schema for `table_name`."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_path)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, including late-arriving ones."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = configure(spark).readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
