"""Entry points for the ingestion jobs. Each runs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.functions.periods import utc, week_start
from mintmart.ingest import messages, raw_table, upkeep
from mintmart.ingest.backfill import (
    Watermark,
    backfill,
    backfill_by_week,
    backfill_slices,
)
from mintmart.ingest.live import dry_run, ingest, landing_plan
from mintmart.ingest.load import load_bronze
from mintmart.ingest.raw_table import EVENT_COLUMNS, RAW_EVENTS
from mintmart.ingest.records import read_landed_records
from mintmart.rehearsal import create_scratch_warehouse
from mintmart.session import new_scratch_path
from mintmart.sources.objects import write_objects
from mintmart.sources.tables import read_table


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each broker message with its decoded body and merged headers."""
    return messages.decoded_messages(read_table(spark, folder, "broker_batches"))


def canonical_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical event or rejection reason for each broker message."""
    return messages.canonical_events(read_table(spark, folder, "broker_batches"))


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages per delivery that ingestion would write, base64-wrap and reject."""
    return messages.preview(read_table(spark, folder, "broker_batches"))


def dry_run_broker_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record in the broker's JSON documents with its directory or rejection reason."""
    return dry_run(read_table(spark, folder, "broker_documents"))


def ingest_landing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return record and byte counts for each Bronze directory that ingestion would write to."""
    return landing_plan(read_table(spark, folder, "broker_batches"))


def ingest_messages_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all deliveries into a new Bronze folder, and read the records back."""
    bronze = new_scratch_path(spark, "bronze")
    ingest(read_table(spark, folder, "broker_batches"), bronze, write=True)
    return read_landed_records(spark, bronze).select(
        "directory", *EVENT_COLUMNS, "ingested_at"
    )


def backfill_journal_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from a watermark of 2024-01-08, and return the records with the new watermark."""
    bronze = new_scratch_path(spark, "bronze")
    watermark = Watermark(spark, new_scratch_path(spark, "watermark"))
    watermark.store(utc("2024-01-08"))
    backfill(read_table(spark, folder, "event_journal"), watermark, bronze)
    return read_landed_records(spark, bronze).select(
        *EVENT_COLUMNS, F.lit(watermark.load()).alias("next_watermark")
    )


def backfill_resume_by_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume a weekly backfill, then count the Bronze records per week."""
    journal = read_table(spark, folder, "event_journal")
    bronze = new_scratch_path(spark, "bronze")
    watermark = Watermark(spark, new_scratch_path(spark, "watermark"))
    for next_watermark in backfill_slices(
        journal, week_start("inserted_at"), watermark, bronze
    ):
        if watermark.load():
            # Simulate the worst-case failure: week two is written but its watermark is not stored.
            break
        watermark.store(next_watermark)
    backfill_by_week(journal, watermark, bronze)
    return (
        read_landed_records(spark, bronze)
        .groupBy(week_start("inserted_at").alias("week_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("event_id").alias("distinct_ids"),
            F.max("inserted_at").alias("watermark"),
        )
    )


def load_bronze_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load Bronze incrementally: first the files that landed before 2024-07-02, then the rest."""
    files = read_table(spark, folder, "bronze_files")
    bronze = new_scratch_path(spark, "bronze")
    warehouse = create_scratch_warehouse(spark)
    is_before_cutoff = F.col("landed_at") < F.lit(utc("2024-07-02"))
    for file_batch in (files.filter(is_before_cutoff), files.filter(~is_before_cutoff)):
        write_objects(file_batch, bronze)
        load_bronze(bronze, warehouse)
    return warehouse.read(RAW_EVENTS).select("object_key", *EVENT_COLUMNS)


def raw_clustered_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw events clustered by type and time, and return their daily control totals."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.update() as txn:
        stored = raw_table.append_events(txn, read_table(spark, folder, "raw_events"))
    return raw_table.compute_daily_control_totals(stored)


def raw_gap_fill_from_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps in the raw table from the journal twice, and return the inserted rows."""
    journal = read_table(spark, folder, "event_journal")
    warehouse = create_scratch_warehouse(spark)
    with warehouse.update() as txn:
        raw_table.append_events(txn, read_table(spark, folder, "raw_events"))
    first_run = raw_table.fill_gaps(warehouse, journal)
    return first_run.unionByName(raw_table.fill_gaps(warehouse, journal))


def bronze_layout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze files whose path is inconsistent with their records."""
    return upkeep.audit_layout(read_table(spark, folder, "bronze_files"))


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the Bronze files into a new folder, and return a summary per directory."""
    files = read_table(spark, folder, "bronze_files")
    return upkeep.compact(files, new_scratch_path(spark, "compacted"))


def bronze_retention_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the retention tier of each Bronze directory as of 2024-07-03."""
    files = read_table(spark, folder, "bronze_files")
    listing = files.withColumn("bytes", F.octet_length("content"))
    plan = upkeep.build_retention_plan(listing, utc("2024-07-03"))
    return create_scratch_warehouse(spark).replace(upkeep.BRONZE_TIERS, plan)
