"""Ingest broker deliveries into Bronze."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.functions.typed import format_iso_timestamp
from mintmart.ingest import landing
from mintmart.ingest.landing import (
    DEFAULT_PREFIX,
    DIRECTORY,
    LINE,
    QUARANTINE_DIR,
    Batch,
)
from mintmart.ingest.messages import canonical_events, canonicalize
from mintmart.session import checkpointed
from mintmart.sources.files import read_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Accepted and rejected record counts for an ingestion run or dry run."""

    record_count: int
    rejected_count: int
    dry_run: bool


def ingest(
    deliveries: DataFrame,
    bronze: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    write: bool = False,
    batch: str | None = None,
) -> IngestReport:
    """Write valid messages to Bronze as canonical records, and quarantine the rest.

    Deliveries hold message arrays or the broker's JSON documents; see `messages.unpack_deliveries`.
    This is a dry run unless `write` is set. Redelivered messages are written again, since the staging
    models deduplicate them. Calls with the same `batch` name are retries and write their records once.
    """
    if write and not bronze:
        raise ValueError("writing needs a Bronze folder")
    reason = F.col("reject_reason")
    messages = canonicalize(deliveries)
    if write:
        # Checkpoint the generated IDs so that a task retry can't assign a message a different one.
        is_rejected = reason.isNotNull()
        quarantine_columns = {
            name: F.when(is_rejected, F.col(name)) for name in ("message", "content")
        }
        messages = checkpointed(messages.withColumns(quarantine_columns))
    totals = messages.agg(
        F.count_if(reason.isNull()).alias("records"),
        F.count(reason).alias("rejected"),
        F.sum(F.hash("delivery_id", "position")),
    ).first()
    report = IngestReport(totals.records, totals.rejected, dry_run=not write)

    output_batch = Batch(batch or uuid.uuid4().hex, fingerprint=str(tuple(totals)))
    if write and report.record_count:
        lines = landing.repartition_by_directory(
            _serialize_accepted(messages), report.record_count
        )
        landing.land(lines, bronze, output_batch, prefix)
    if write and report.rejected_count:
        rejected = messages.filter(reason.isNotNull()).select(
            "delivery_id", "position", "ingested_at", reason, "message", "content"
        )
        landing.quarantine_rejected(rejected, bronze, "messages", output_batch)

    if report.record_count or report.rejected_count:
        logger.info("%s", report)
    else:
        logger.warning("no messages received")
    return report


def dry_run(deliveries: DataFrame) -> DataFrame:
    """Return each record `ingest` would write, with its target directory or rejection reason."""
    events = canonical_events(deliveries)
    key_columns = events.columns[:2]
    record_columns = events.columns[2:]
    return events.select(
        *key_columns, landing.event_directory(F.col("ingested_at")), *record_columns
    )


def read_quarantined_messages(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the delivery_id, position and reject_reason of messages quarantined by `ingest`."""
    entry = F.from_json(
        "line", "delivery_id bigint, position int, reject_reason string"
    )
    lines = read_lines(spark, f"{bronze}/{QUARANTINE_DIR}/messages")
    return lines.select(entry.alias("entry")).select("entry.*")


def landing_plan(deliveries: DataFrame) -> DataFrame:
    """Return record and byte counts for each Bronze directory that `ingest` would write to."""
    return (
        _serialize_accepted(canonicalize(deliveries))
        .groupBy(DIRECTORY)
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length(LINE) + 1).alias("bytes"),
        )
    )


def _serialize_accepted(messages: DataFrame) -> DataFrame:
    records = messages.filter(F.col("reject_reason").isNull()).select(
        "event_id",
        "source",
        "event_type",
        "payload",
        "inserted_at",
        format_iso_timestamp(F.col("ingested_at")).alias("ingested_at"),
    )
    return landing.serialize_events(
        records, filed_at=F.col("ingested_at").cast("timestamp")
    )
