"""Bronze maintenance: layout audits, small-file compaction and retention planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.text import parent_directory, sanitize_path_segment
from mintmart.ingest.landing import (
    DEFAULT_PREFIX,
    DIRECTORY,
    LINE,
    Batch,
    land,
    quarantine_rejected,
)
from mintmart.ingest.records import is_valid_record, read_landed_records, parse_records
from mintmart.operators.compare import union_all
from mintmart.operators.lookup import Dimension
from mintmart.session import checkpointed

BRONZE_TIERS = "bronze_tiers"

_LAYOUT_PATTERN = r"source=([^/]*)/type=([^/]*)/dt=(\d{4}-\d\d-\d\d/hour=\d\d)/[^/]+\z"


def audit_layout(files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Count valid records that a read by partition would misplace or miss, per file and problem.

    A file outside the partition layout reports only 'bad_key'. Others may report 'wrong_source',
    'wrong_type' and 'wrong_hour'. The hour is checked against a record's ingested_at, if present.
    """
    key = F.col("object_key")
    root = prefix.strip("/")
    pattern = rf"^\Q{root}\E/{_LAYOUT_PATTERN}" if root else f"^{_LAYOUT_PATTERN}"
    source, event_type, hour = (
        F.regexp_extract(key, pattern, group) for group in (1, 2, 3)
    )
    matches_layout = key.rlike(pattern)
    mismatches = {
        "wrong_source": source != sanitize_path_segment(F.col("source")),
        "wrong_type": event_type != sanitize_path_segment(F.col("event_type")),
        "wrong_hour": hour != F.date_format("ingested_at", "yyyy-MM-dd'/hour='HH"),
    }
    problems = F.when(~matches_layout, F.array(F.lit("bad_key"))).when(
        is_valid_record(),
        F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in mismatches.items())
            )
        ),
    )
    return (
        parse_records(files.select(key, "content"))
        .select(
            key,
            is_valid_record().alias("good"),
            F.explode_outer(problems).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
        .groupBy(key, "problem")
        .agg(F.count_if("good").alias("records"))
    )


def compact(files: DataFrame, target: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Compact valid records into the `target` folder, preserving the directory layout.

    Input files are merged whole into files of about `file_bytes`, so a directory's file count never
    grows. Source files are unchanged, and rejected records are quarantined under `target`. Reruns
    are idempotent, but a different set of files needs a different target. Returns input and output
    counts per directory.
    """
    directory = parent_directory(F.col("object_key")).alias("directory")
    records = checkpointed(
        parse_records(files).select("object_key", "record", "reject_reason")
    )
    checksum = F.sum(F.hash("object_key", "record"))
    size_bytes = F.sum(F.octet_length("record"))
    total_bytes, fingerprint = records.agg(F.zeroifnull(size_bytes), checksum).first()
    batch = Batch("compaction", str(fingerprint))
    valid_records = records.filter(is_valid_record()).withColumn(DIRECTORY, directory)
    shard_counts = valid_records.groupBy(DIRECTORY).agg(
        F.ceil(size_bytes / file_bytes).alias("shards")
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // file_bytes
    )
    lines = (
        Dimension(shard_counts, [DIRECTORY])
        .enrich(valid_records)
        .repartition(
            num_partitions, DIRECTORY, F.pmod(F.xxhash64("object_key"), "shards")
        )
        .select(DIRECTORY, F.regexp_replace("record", r"[\r\n]", " ").alias(LINE))
    )
    land(lines, target, batch, lines_per_file=0)
    quarantine_rejected(
        records.dropna(subset="reject_reason"), target, "records", batch
    )
    return _build_compaction_report(
        records, read_landed_records(files.sparkSession, target, prefix="")
    )


def build_retention_plan(
    listing: DataFrame, now: datetime, hot_days: int = 30, warm_days: int = 90
) -> DataFrame:
    """Assign each directory a storage tier based on its most recently landed file.

    `listing` has the columns (object_key, bytes, landed_at). This only builds the plan: moving or
    expiring files is left to the storage lifecycle rules.
    """
    last_landed_at = F.col("last_landed_at")
    tier = (
        F.when(last_landed_at > F.lit(now - timedelta(days=hot_days)), "hot")
        .when(last_landed_at > F.lit(now - timedelta(days=warm_days)), "warm")
        .otherwise("cold")
    )
    return (
        listing.groupBy(parent_directory(F.col("object_key")).alias("directory"))
        .agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("tier", tier)
    )


def _build_compaction_report(records: DataFrame, compacted: DataFrame) -> DataFrame:
    directory = parent_directory(F.col("object_key")).alias("directory")
    source_files = records.groupBy("object_key").agg(
        F.count("reject_reason").alias("bad_records")
    )
    combined = union_all(
        [
            source_files.select(directory, "bad_records"),
            compacted.select(
                "directory", F.col("object_key").alias("copy"), "event_id"
            ),
        ]
    )
    return combined.groupBy("directory").agg(
        F.count("bad_records").alias("files_before"),
        F.count_distinct("copy").alias("files_after"),
        F.count("copy").alias("records"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.sum("bad_records").alias("bad_records"),
    )
