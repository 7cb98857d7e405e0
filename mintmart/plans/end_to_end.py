"""End-to-end pipeline from the broker and the journal to the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.ingest.backfill import Watermark, backfill
from mintmart.ingest.live import ingest
from mintmart.ingest.load import load_bronze
from mintmart.ingest.raw_table import RAW_EVENTS, read_events
from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.marts import MARTS, Mart
from mintmart.operators.compare import union_all
from mintmart.plans.build import build_marts
from mintmart.session import in_parallel
from mintmart.sources.keys import escape_key
from mintmart.sources.state import SavedState
from mintmart.sources.warehouse import Warehouse


def sources_to_marts(
    deliveries_df: DataFrame,
    journal_df: DataFrame,
    bronze_path: str,
    warehouse: Warehouse,
    run: str,
) -> DataFrame:
    """Ingest both sources into Bronze, load it, rebuild the marts, and return their row counts.

    Each stage tracks its own progress, so ingestion and loading are idempotent when restarted with
    the same `run` name. A new run resumes the journal from the last watermark. Events that arrive
    through multiple paths are deduplicated in staging.
    """
    previous_snapshot = warehouse.snapshot()
    ingest_jobs = [
        lambda: ingest(deliveries_df, bronze_path, write=True, batch=f"live-{run}"),
        lambda: _backfill_once(journal_df, bronze_path, warehouse, run),
    ]
    in_parallel(warehouse.spark, lambda job: job(), ingest_jobs)
    load_bronze(bronze_path, warehouse)
    raw_df = read_events(warehouse.snapshot())
    models = build_marts(raw_df, warehouse)

    previous_raw_df = (
        read_events(previous_snapshot)
        if RAW_EVENTS in previous_snapshot
        else raw_df.filter(F.lit(False))
    )
    return union_all(
        _audit_mart_counts(mart, previous_raw_df, models) for mart in MARTS.values()
    )


def _backfill_once(
    journal_df: DataFrame, bronze_path: str, warehouse: Warehouse, run: str
) -> None:
    spark = warehouse.spark
    state_dir = f"{warehouse.root}/_backfill"
    completion_marker = SavedState(spark, f"{state_dir}/runs/{escape_key(run)}")
    if not completion_marker.latest()[1]:
        backfill(journal_df, Watermark(spark, f"{state_dir}/watermark"), bronze_path)
        completion_marker.write(0, True)


def _audit_mart_counts(
    mart: Mart, previous_raw_df: DataFrame, models: Models
) -> DataFrame:
    dfs_by_label = {
        "raw_rows_before": mart.source.events(previous_raw_df),
        "raw_rows_after": mart.source.events(models[RAW_TABLE]),
        "staged_rows": mart.source.latest(models[RAW_TABLE]),
        "mart_rows": models[mart.name],
    }
    combined_df = union_all(
        df.select(F.lit(1).alias(label)) for label, df in dfs_by_label.items()
    )
    count_exprs = (F.count(label).alias(label) for label in dfs_by_label)
    return combined_df.agg(F.lit(mart.name).alias("mart"), *count_exprs)
