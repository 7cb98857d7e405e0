"""Streaming jobs for ingestion, loading, incremental tables and alarms.

Spark tracks a stream's progress in its checkpoint directory and replays the last batch on restart.
Every sink here is idempotent, so replays are never double-counted. No job uses a watermark, because
duplicates and metric samples that arrive days late must still update the correct rows.

With `every` set to a trigger interval, such as "1 minute", a job runs until stopped. Otherwise it
processes the available data and exits, which suits scheduled runs.
"""

import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mintmart.incremental.maintained import partition_by_day, collect_partitions, upsert
from mintmart.incremental.tables import merge_events
from mintmart.ingest.landing import DEFAULT_PREFIX
from mintmart.ingest.live import ingest
from mintmart.ingest.load import load_arrivals, load_files
from mintmart.monitoring import alarms
from mintmart.session import checkpointed
from mintmart.sources.files import stream_listing
from mintmart.sources.warehouse import Warehouse
from mintmart.thresholds import DEFAULT_ALARMS, AlarmThresholds

COUNT_ALARMS = "count_alarm_states"
DURATION_ALARMS = "duration_alarm_states"


def ingest_stream(
    deliveries: DataFrame,
    bronze: str,
    checkpoint: str,
    prefix: str = DEFAULT_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Stream broker deliveries, given as message lists or JSON documents, into Bronze."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is created with the checkpoint, so a new stream never reuses old batch names.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "the stream's id is not known, so its batches can't be named"
            )
        ingest(
            batch_df, bronze, prefix, write=True, batch=f"stream-{query_id}-{batch_id}"
        )

    return _start_query(deliveries, ingest_batch, checkpoint, every)


def load_stream(
    files: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Load a stream of files, as rows of object_key and content, into the raw table."""
    return _start_query(
        files, lambda batch_df, _: load_files(batch_df, warehouse), checkpoint, every
    )


def load_bronze_stream(
    bronze: str,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    sweep_seconds: float = 3600,
) -> StreamingQuery:
    """Load Bronze files as they arrive, parsing them the same way as the batch loader.

    Spark's file source skips empty files and names that start with '.' or '_'. Finding them requires
    a full Bronze listing, which runs only in a run's first batch and then once per `sweep_seconds`.
    """
    next_full_listing = time.monotonic()

    def load_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal next_full_listing
        full_listing_due = time.monotonic() >= next_full_listing
        load_arrivals(batch_df, bronze, warehouse, full_listing_due)
        if full_listing_due:
            next_full_listing = time.monotonic() + sweep_seconds

    return _start_query(
        stream_listing(warehouse.spark, bronze, files_per_batch),
        load_batch,
        checkpoint,
        every,
    )


def merge_stream(
    events: DataFrame,
    warehouse: Warehouse,
    tables: Iterable[str],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of raw events into the incremental tables.

    The stored tables serve as the state, because Spark's dropDuplicates keeps the first record to
    arrive and its streaming aggregations can't retract a superseded record.
    """
    table_names = list(tables)
    return _start_query(
        events,
        lambda batch_df, _: merge_events(batch_df, warehouse, table_names),
        checkpoint,
        every,
    )


def count_alarm_stream(
    metrics: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    limits: AlarmThresholds = DEFAULT_ALARMS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the error and throttle alarm states for each window into `COUNT_ALARMS`."""
    sink = _make_upsert_sink(warehouse, COUNT_ALARMS, alarms.COUNT_WINDOW_KEYS)
    return _start_query(
        alarms.evaluate_count_alarms(metrics, limits), sink, checkpoint, every, "update"
    )


def duration_alarm_stream(
    metrics: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    limits: AlarmThresholds = DEFAULT_ALARMS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the duration alarm state for each window into `DURATION_ALARMS`."""
    sink = _make_upsert_sink(warehouse, DURATION_ALARMS, alarms.DURATION_WINDOW_KEYS)
    return _start_query(
        alarms.evaluate_duration_alarms(metrics, limits),
        sink,
        checkpoint,
        every,
        "update",
    )


def _make_upsert_sink(
    warehouse: Warehouse, table_name: str, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Build a sink that upserts aggregates. They are totals, not deltas, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = checkpointed(batch_df)
        day_partition = partition_by_day("window_start")()
        with warehouse.update() as transaction:
            upsert(
                transaction,
                table_name,
                updates_df,
                keys,
                day_partition,
                collect_partitions(updates_df, day_partition),
            )

    return upsert_batch


def _start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
