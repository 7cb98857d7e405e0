"""Entry points that run each multi-step job on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.functions.periods import utc
from mintmart.ingest.raw_table import append_events
from mintmart.models.graph import RAW_TABLE
from mintmart.operators.compare import union_all
from mintmart.plans import build, end_to_end, publish
from mintmart.plans.transform import StepFailed, transform
from mintmart.rehearsal import create_scratch_warehouse
from mintmart.session import configure, new_scratch_path
from mintmart.sources.objects import write_objects
from mintmart.sources.tables import read_table


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build all six models and audit their row counts."""
    raw = read_table(spark, folder, RAW_TABLE)
    warehouse = create_scratch_warehouse(spark)
    return build.audit_row_counts(build.build_marts(raw, warehouse, keep_staging=True))


def publish_models_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the published models as read by name from a separate session.

    Snapshots are taken after a build as of 2024-06-01, after a further load, and after a rebuild.
    """
    raw = read_table(spark, folder, RAW_TABLE)
    warehouse = create_scratch_warehouse(spark)
    before_cutoff = F.coalesce(
        F.col("inserted_at") < F.lit(utc("2024-06-01")), F.lit(False)
    )
    reader = configure(spark.newSession())
    snapshots = []

    def load_events(events: DataFrame) -> None:
        with warehouse.update() as update:
            append_events(update, events)

    def take_snapshot(stage: str) -> None:
        summary = publish.summarize_published_models(reader).select(
            F.lit(stage).alias("stage"), "*"
        )
        snapshots.append(spark.createDataFrame(summary.toArrow(), summary.schema))

    load_events(raw.filter(before_cutoff))
    publish.publish_models(warehouse, warehouse)
    take_snapshot("built")
    load_events(raw.filter(~before_cutoff))
    take_snapshot("loaded")
    publish.publish_models(warehouse, warehouse)
    take_snapshot("rebuilt")
    return union_all(snapshots)


def transform_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gated transform as of 2024-07-02 06:00 and return step results, even on failure."""
    raw = read_table(spark, folder, RAW_TABLE)
    warehouse = create_scratch_warehouse(spark)
    try:
        return transform(raw, warehouse, utc("2024-07-02T06:00"))
    except StepFailed as exc:
        return exc.report


def replay_marts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts as of 2024-06-01, replay all raw events and report the changes."""
    raw = read_table(spark, folder, RAW_TABLE)
    warehouse = create_scratch_warehouse(spark)
    build.build_marts(
        raw.filter(F.col("inserted_at") < F.lit(utc("2024-06-01"))), warehouse
    )
    return build.replay(raw, warehouse)


def sources_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end and return the row count of each mart.

    The run is seeded with the given raw table and the Bronze files that are not yet loaded.
    """
    bronze_path = new_scratch_path(spark, "bronze")
    warehouse = create_scratch_warehouse(spark)
    write_objects(read_table(spark, folder, "bronze_files"), bronze_path)
    with warehouse.update() as update:
        append_events(update, read_table(spark, folder, RAW_TABLE))
    deliveries = read_table(spark, folder, "broker_batches")
    journal = read_table(spark, folder, "event_journal")
    return end_to_end.sources_to_marts(
        deliveries, journal, bronze_path, warehouse, run="rehearsal"
    )
