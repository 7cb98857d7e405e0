"""Backfill historical events from the journal into Bronze using a watermark on inserted_at.

Files are written before the watermark advances. Each slice's journal_ids are recorded before it is
written, and a run selects rows at or after the watermark that are not in any committed slice. Retries
are therefore idempotent, even if the journal has new rows within a slice or exactly at the watermark.
`raw_table.fill_gaps` handles rows with no timestamp and late-arriving rows older than the watermark.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.functions.json_values import wrap_base64, is_json_null, with_parsed_json
from mintmart.functions.periods import from_micros, week_start
from mintmart.functions.typed import format_iso_timestamp
from mintmart.ingest.landing import (
    DEFAULT_PREFIX,
    Batch,
    serialize_events,
    commit_staged_batch,
    land,
)
from mintmart.operators.lookup import Dimension
from mintmart.session import materialized
from mintmart.sources.state import SavedState

BACKFILL_SOURCE = "backfill"

logger = logging.getLogger(__name__)


class Watermark:
    """The latest inserted_at that is fully written to Bronze, persisted in a dedicated folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._state = SavedState(spark, folder)
        self._slices = SavedState(spark, f"{folder}/slices")
        self._run_end = SavedState(spark, f"{folder}/run-end")

    def load(self) -> datetime | None:
        """Return the stored watermark, or None before the first backfill."""
        stored = self._state.latest()[1]
        return datetime.fromisoformat(stored) if stored else None

    def store(self, value: datetime) -> None:
        """Persist `value` as the starting point of the next backfill."""
        self._state.write(self._state.latest()[0], value.astimezone(UTC).isoformat())

    @contextmanager
    def run_over(self, pending: DataFrame) -> Iterator[DataFrame]:
        """Yield `pending` filtered to an upper bound that stays fixed until the run completes.

        The journal can grow between a failure and its retry, which must still see the same slices.
        """
        version, end_micros = self._run_end.latest()
        if end_micros is None:
            end_micros = pending.agg(F.unix_micros(F.max("inserted_at"))).first()[0]
            self._run_end.write(version, end_micros)
            version += 1
        yield pending.filter(
            F.col("inserted_at") <= F.timestamp_micros(F.lit(end_micros).cast("bigint"))
        )
        self._run_end.write(version, None)

    def note_ids(self, df: DataFrame) -> str:
        """Persist journal_id and inserted_at, partitioned by `slice`, and return the run ID."""
        run_id = uuid.uuid4().hex
        ids = df.select("journal_id", "inserted_at", "slice")
        ids.write.partitionBy("slice").parquet(f"{self._folder}/ids/{run_id}")
        return run_id

    def begin_slice(self, run_id: str, slice_name: str, slice_end: datetime) -> Batch:
        """Mark a slice ending at `slice_end` as started, and return the batch for writing it."""
        batch = Batch(f"{run_id}/slice={slice_name}")
        open_slices = self._open_slices() | {batch.name: slice_end.isoformat()}
        self._slices.write(self._slices.latest()[0], open_slices)
        return batch

    def not_landed(
        self, pending: DataFrame, bronze: str
    ) -> tuple[DataFrame, datetime | None]:
        """Return the rows not in any committed slice, and the max inserted_at of those slices.

        Any slice whose commit was interrupted while moving files is completed first.
        """
        open_slices = self._open_slices()
        committed = [
            name
            for name in open_slices
            if commit_staged_batch(self._spark, bronze, name)
        ]
        if not committed:
            return pending, None
        reader = self._spark.read.option("recursiveFileLookup", True)
        ids = self.from_here(
            reader.parquet(*(f"{self._folder}/ids/{name}" for name in committed))
        )
        committed_end = max(
            datetime.fromisoformat(open_slices[name]) for name in committed
        )
        committed_ids = Dimension(ids.select("journal_id"), ["journal_id"])
        return committed_ids.orphans(pending, stored=True), committed_end

    def from_here(self, df: DataFrame) -> DataFrame:
        """Filter to rows at or after the stored watermark, if there is one."""
        since = self.load()
        return df.filter(F.col("inserted_at") >= F.lit(since)) if since else df

    def _open_slices(self) -> dict[str, str]:
        """Return slices ending at or after the watermark; earlier ones are never reprocessed."""
        since = self.load()
        started_slices = self._slices.latest()[1] or {}
        return {
            name: slice_end
            for name, slice_end in started_slices.items()
            if since is None or datetime.fromisoformat(slice_end) >= since
        }


def backfill(
    journal: DataFrame, watermark: Watermark, bronze: str, prefix: str = DEFAULT_PREFIX
) -> datetime | None:
    """Write each row at or after the watermark exactly once, then advance and return the watermark."""
    for next_watermark in backfill_slices(
        journal, F.lit("all"), watermark, bronze, prefix
    ):
        watermark.store(next_watermark)
    return watermark.load()


def backfill_by_week(
    journal: DataFrame, watermark: Watermark, bronze: str, prefix: str = DEFAULT_PREFIX
) -> datetime | None:
    """Like `backfill`, but advance the watermark after each week."""
    for next_watermark in backfill_slices(
        journal, week_start("inserted_at"), watermark, bronze, prefix
    ):
        watermark.store(next_watermark)
    return watermark.load()


def backfill_slices(
    journal: DataFrame,
    period: Column,
    watermark: Watermark,
    bronze: str,
    prefix: str = DEFAULT_PREFIX,
) -> Iterator[datetime]:
    """Write one `period` at a time, oldest first, yielding the next watermark after each.

    The journal is not ordered by time, so it is partitioned once to avoid a scan per slice.
    """
    with watermark.run_over(watermark.from_here(journal)) as extract:
        pending, committed_end = watermark.not_landed(extract, bronze)
        pending = pending.withColumn("slice", period.cast("string")).hint(
            "rebalance", "slice"
        )
        partitioned = materialized(pending, "journal", partition_by=["slice"])
        slices = sorted(
            partitioned.groupBy("slice")
            .agg(F.max(F.unix_micros("inserted_at")))
            .collect()
        )
        run_id, slice_end = watermark.note_ids(partitioned) if slices else None, None
        for slice_name, end_micros in slices:
            slice_end = from_micros(end_micros)
            events = journal_events(partitioned.filter(F.col("slice") == slice_name))
            records = events.withColumn(
                "inserted_at", format_iso_timestamp(F.col("inserted_at"))
            )
            lines = serialize_events(records, filed_at=F.lit(datetime.now(UTC)))
            land(
                lines,
                bronze,
                watermark.begin_slice(run_id, slice_name, slice_end),
                prefix,
            )
            logger.info("backfilled up to %s", slice_end.isoformat())
            yield slice_end
        if committed_end and (slice_end is None or slice_end < committed_end):
            yield committed_end


def journal_events(journal: DataFrame) -> DataFrame:
    """Convert journal rows to events, preserving invalid JSON payloads in a base64 wrapper."""
    payload = F.col("payload")
    is_json = F.col("_parsed").isNotNull() | is_json_null(payload)
    return with_parsed_json(journal, "_parsed", payload).select(
        "event_id",
        F.lit(BACKFILL_SOURCE).alias("source"),
        "event_type",
        F.when(is_json, payload)
        .otherwise(wrap_base64(payload.cast("binary")))
        .alias("payload"),
        "inserted_at",
    )
