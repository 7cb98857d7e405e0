"""Streaming commands. Each runs until it has caught up or, with --every, until it is stopped."""

from pyspark.sql import DataFrame

from mintmart.cli.options import ALARM_OPTIONS, CommandRegistry, Context
from mintmart.sources.files import stream_documents
from mintmart.sources.tables import stream_input
from mintmart.streaming import jobs

commands = CommandRegistry()

_STREAM_OPTIONS = ("checkpoint", "every", "files-per-batch")


@commands.add("stream-ingest", "inbox", "json", "bronze", "prefix", *_STREAM_OPTIONS)
def _ingest(job: Context) -> None:
    """Ingest broker deliveries into Bronze as they arrive."""
    args = job.args
    if args.json:
        deliveries = stream_documents(job.spark, args.inbox, args.files_per_batch)
    else:
        deliveries = _read_inbox_stream(job, "broker_batches")
    query = jobs.ingest_stream(
        deliveries, args.bronze, args.checkpoint, args.prefix, args.every
    )
    query.awaitTermination()


@commands.add("stream-load", "bronze", "warehouse", *_STREAM_OPTIONS)
def _load(job: Context) -> None:
    """Load Bronze files into the raw table as they land."""
    args = job.args
    jobs.load_bronze_stream(
        args.bronze, job.warehouse, args.checkpoint, args.every, args.files_per_batch
    ).awaitTermination()


@commands.add("stream-merge", "inbox", "warehouse", "tables", *_STREAM_OPTIONS)
def _merge(job: Context) -> None:
    """Merge raw events into the incremental tables as they arrive."""
    args = job.args
    events = _read_inbox_stream(job, "raw_events")
    query = jobs.merge_stream(
        events, job.warehouse, args.tables, args.checkpoint, args.every
    )
    query.awaitTermination()


@commands.add(
    "stream-error-alarms", "inbox", "warehouse", *_STREAM_OPTIONS, *ALARM_OPTIONS
)
def _error_alarms(job: Context) -> None:
    """Update the error and throttle alarm states as metrics arrive."""
    args = job.args
    metrics = _read_inbox_stream(job, "consumer_metrics")
    start = jobs.count_alarm_stream
    start(
        metrics, job.warehouse, args.checkpoint, job.alarms, args.every
    ).awaitTermination()


@commands.add(
    "stream-duration-alarms", "inbox", "warehouse", *_STREAM_OPTIONS, *ALARM_OPTIONS
)
def _duration_alarms(job: Context) -> None:
    """Update the duration alarm states as metrics arrive."""
    args = job.args
    metrics = _read_inbox_stream(job, "consumer_metrics")
    start = jobs.duration_alarm_stream
    start(
        metrics, job.warehouse, args.checkpoint, job.alarms, args.every
    ).awaitTermination()


def _read_inbox_stream(job: Context, table_name: str) -> DataFrame:
    return stream_input(job.spark, table_name, job.args.inbox, job.args.files_per_batch)
