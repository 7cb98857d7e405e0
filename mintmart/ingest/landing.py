"""Write batches of JSON lines to Bronze idempotently.

Spark writes each batch under `_staging`, which loaders ignore. The successful attempt is recorded in
a manifest, and its files are then moved to their final paths. A retry starts a new attempt if there
is no manifest yet; otherwise it only moves the remaining files.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.functions.text import non_empty, sanitize_path_segment
from mintmart.session import in_parallel
from mintmart.sources.keys import escape_key
from mintmart.sources.objects import list_folders, move_objects
from mintmart.sources.state import Folder, SavedState

DEFAULT_PREFIX = "raw/events"
QUARANTINE_DIR = "_quarantine"
DIRECTORY, LINE = "directory", "line"

_SMALL_BATCH_LINES = 50_000

# The source, event type and Bronze folder must together fit the 4,096-byte path limit.
_MAX_NAME_BYTES = 1500


class Batch(NamedTuple):
    """Identifies an idempotent write. A retry must use the same `name` and `fingerprint`."""

    name: str
    fingerprint: str = ""


def land(
    lines: DataFrame,
    folder: str,
    batch: Batch,
    prefix: str = "",
    lines_per_file: int = 200_000,
) -> None:
    """Write each `LINE` to its `DIRECTORY` under `prefix` in `folder`, exactly once per batch.

    `lines` is read twice and must be deterministic. Each task writes its own partition, starting a new
    file after `lines_per_file` (0 for no limit). Use `repartition_by_directory` to group lines first.
    """
    spark = lines.sparkSession
    root = Folder(spark, folder).uri
    state = SavedState(spark, f"{root}/{_staging_path(batch.name)}")
    manifest = state.latest()[1]
    if manifest is None:
        attempt_path = f"{_staging_path(batch.name)}/{uuid.uuid4().hex}"
        # Stage files under a hash of their directory, which is a valid name on any file system.
        directory_hash = F.sha1(DIRECTORY).alias("slot")
        writer = lines.select(directory_hash, LINE).write.option(
            "maxRecordsPerFile", lines_per_file
        )
        folders = lines.select(DIRECTORY).distinct()
        folders = folders.select(
            F.concat(F.lit(f"{attempt_path}/files/slot="), directory_hash).alias(
                "path"
            ),
            F.concat_ws(
                "/", *map(non_empty, (F.lit(prefix.strip("/")), F.col(DIRECTORY)))
            ),
        ).toDF("path", "object_key")
        writes = [
            lambda: writer.partitionBy("slot").text(f"{root}/{attempt_path}/files"),
            lambda: folders.write.parquet(f"{root}/{attempt_path}/folders"),
        ]
        in_parallel(spark, lambda write: write(), writes)
        state.write(0, {"attempt": attempt_path, "fingerprint": batch.fingerprint})
    elif manifest["fingerprint"] != batch.fingerprint:
        raise ValueError(
            f"{root} already holds a batch '{batch.name}' with other contents"
        )
    commit_staged_batch(spark, root, batch.name)


def commit_staged_batch(spark: SparkSession, folder: str, batch_name: str) -> bool:
    """Move a batch's remaining staged files into place. Return False if it has no manifest."""
    root = Folder(spark, folder).uri
    manifest = SavedState(spark, f"{root}/{_staging_path(batch_name)}").latest()[1]
    if manifest:
        reader = spark.read.schema("path string, object_key string")
        folders = reader.parquet(f"{root}/{manifest['attempt']}/folders")
        json_object_key = F.regexp_replace("object_key", r"\.txt\z", ".json")
        move_objects(
            list_folders(folders, root).withColumn("object_key", json_object_key), root
        )
    return bool(manifest)


def repartition_by_directory(lines: DataFrame, line_count: int) -> DataFrame:
    """Repartition so small directories get one file each and large ones are split across tasks."""
    if line_count > _SMALL_BATCH_LINES:
        return lines.hint("rebalance", DIRECTORY)
    # Rebalancing is size-based, so one task would write all of a small batch's files sequentially.
    return lines.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, DIRECTORY
    )


def event_directory(filed_at: Column) -> Column:
    """Build the path source=S/type=T/dt=YYYY-MM-DD/hour=HH from source, event_type and `filed_at`."""
    source = _safe_folder_name(F.col("source"))
    event_type = _safe_folder_name(F.col("event_type"))
    time_path = F.date_format(filed_at, "'/dt='yyyy-MM-dd'/hour='HH")
    return F.concat(
        F.lit("source="), source, F.lit("/type="), event_type, time_path
    ).alias(DIRECTORY)


def serialize_events(events: DataFrame, filed_at: Column) -> DataFrame:
    """Serialize each event to a JSON line, paired with its `event_directory`.

    The record includes all columns; `payload` must be valid JSON text or null.
    """
    envelope_columns = [name for name in events.columns if name != "payload"]
    return events.select(
        event_directory(filed_at), _serialize_record(envelope_columns).alias(LINE)
    )


def quarantine_rejected(
    rejected: DataFrame, bronze: str, category: str, batch: Batch
) -> None:
    """Write rejected rows as JSON lines to <bronze>/_quarantine/<category>, which loaders skip."""
    line = F.to_json(F.struct(*rejected.columns)).alias(LINE)
    lines = rejected.select(F.lit("").alias(DIRECTORY), line)
    land(lines.hint("rebalance"), f"{bronze}/{QUARANTINE_DIR}/{category}", batch)


def _staging_path(batch_name: str) -> str:
    return f"_staging/{escape_key(batch_name)}"


def _safe_folder_name(value: Column) -> Column:
    """Apply `sanitize_path_segment`, truncating overlong names and appending a hash of the full name.

    This stops one oversized header from failing the batch. The record keeps the original value.
    """
    segment = sanitize_path_segment(value)
    escape_count = F.regexp_count(
        segment, F.lit(r"""[\x00-\x1f\x7f"#%'*:?\\\[\]^{}]""")
    )
    return (
        F.when(value.rlike(r"^[\w-]{1,100}\z"), value)
        .when(F.octet_length(segment) + 2 * escape_count <= _MAX_NAME_BYTES, segment)
        .otherwise(
            F.concat(F.left(segment, F.lit(100)), F.lit("~"), F.sha2(segment, 256))
        )
    )


def _serialize_record(envelope_columns: Sequence[str]) -> Column:
    """Build a JSON line, embedding the raw payload to preserve number formatting and key order."""
    envelope_json = F.to_json(
        F.struct(*envelope_columns), {"ignoreNullFields": "false"}
    )
    payload = F.coalesce(F.regexp_replace("payload", r"[\r\n]", " "), F.lit("null"))
    return F.concat(
        F.rtrim(envelope_json, F.lit("}")), F.lit(',"payload":'), payload, F.lit("}")
    )
