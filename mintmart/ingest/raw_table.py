"""The append-only raw table, clustered by event type and then by time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.periods import month_start
from mintmart.ingest.backfill import BACKFILL_SOURCE
from mintmart.models.staging import EVENT_KEY
from mintmart.operators.compare import union_all
from mintmart.operators.latest import RecencyOrder
from mintmart.operators.lookup import Dimension
from mintmart.session import checkpointed
from mintmart.sources.warehouse import Snapshot, Transaction, Warehouse

RAW_EVENTS = "raw_events"
EVENT_COLUMNS = ("event_id", "source", "event_type", "payload", "inserted_at")

# True for every stored row. Spark combines it with any downstream filter on event_type, pruning
# the scan to that type's partition and the 'other' fallback partition.
TYPE_PARTITION_FILTER = (
    "(string(type_folder) = event_type OR string(type_folder) = 'other')"
)

_PARTITION_COLUMNS = ("type_folder", "month")
_CLUSTERING_COLUMNS = ("event_type", "inserted_at")


def append_events(txn: Transaction, events: DataFrame) -> DataFrame:
    """Append events to the raw table, including `object_key` if present, and return them.

    The table is partitioned by type and month, and each file holds a narrow, sorted time range, so
    reads filtered by type and period open few files and skip row groups within them.
    """
    if "object_key" not in events.columns:
        events = events.withColumn("object_key", F.lit(None).cast("string"))
    df = events.select(
        *EVENT_COLUMNS,
        "object_key",
        _type_partition_value(F.col("event_type")).alias("type_folder"),
        month_start("inserted_at").alias("month"),
    )
    # The last two range keys prevent skew when many events share a timestamp or a single event
    # has many duplicates.
    partitioned = df.repartitionByRange(
        *_CLUSTERING_COLUMNS, "event_id", F.spark_partition_id()
    )
    return txn.append(
        RAW_EVENTS, partitioned, _PARTITION_COLUMNS, _CLUSTERING_COLUMNS
    ).drop(*_PARTITION_COLUMNS)


def read_events(
    snapshot: Snapshot,
    event_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read raw events, optionally filtered by type and by the time range [`start`, `end`)."""
    events = snapshot.read(RAW_EVENTS).filter(TYPE_PARTITION_FILTER)
    inserted_at = F.col("inserted_at")
    month = F.col("month")
    if event_type is not None:
        requested_type = F.lit(event_type)
        events = events.filter(
            F.col("type_folder") == _type_partition_value(requested_type)
        )
        events = events.filter(F.col("event_type") == requested_type)
    if start is not None:
        events = events.filter(
            (month >= month_start(F.lit(start))) & (inserted_at >= F.lit(start))
        )
    if end is not None:
        events = events.filter(
            (month <= month_start(F.lit(end))) & (inserted_at < F.lit(end))
        )
    return events.select(*EVENT_COLUMNS)


def fill_gaps(warehouse: Warehouse, journal: DataFrame) -> DataFrame:
    """Backfill journal events missing from the raw table and return the appended rows.

    Events are keyed by type and id. Existing events are never updated, even if the journal
    differs, so the backfill is idempotent.
    """
    rank = RecencyOrder("inserted_at", ("journal_id",)).rank()
    with warehouse.update() as txn:
        # Compare keys only, then fetch payloads for the few missing rows.
        key_dfs = [
            journal.select(
                *EVENT_KEY, rank.alias("copy"), F.lit(False).alias("is_loaded")
            )
        ]
        if RAW_EVENTS in txn:
            key_dfs.append(
                read_events(txn).select(*EVENT_KEY, F.lit(True).alias("is_loaded"))
            )
        missing_ids = (
            union_all(key_dfs)
            .groupBy(*EVENT_KEY)
            .agg(
                F.max("copy").alias("latest"), F.bool_or("is_loaded").alias("is_loaded")
            )
            .filter("NOT is_loaded")
            .select("latest.journal_id")
        )
        missing_rows = Dimension(missing_ids, ["journal_id"]).matching(
            journal, stored=True
        )
        events = missing_rows.withColumn("source", F.lit(BACKFILL_SOURCE)).select(
            *EVENT_COLUMNS
        )
        return append_events(txn, checkpointed(events)).select(*EVENT_COLUMNS)


def compute_daily_control_totals(events: DataFrame) -> DataFrame:
    """Compute reconciliation totals per type and day: rows, ids, payload bytes and time range."""
    return events.groupBy(
        "event_type", F.to_date("inserted_at").alias("event_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )


def _type_partition_value(event_type: Column) -> Column:
    """Return the type if path-safe, else 'other'. event_type is never read back from the path."""
    return F.when(event_type.rlike(r"^\w{1,100}\z"), event_type).otherwise("other")
