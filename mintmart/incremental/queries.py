"""Build the incremental tables from a folder of input tables, using late and replayed batches."""

from pyspark.sql import DataFrame, SparkSession

from mintmart.functions.periods import utc
from mintmart.incremental import tables
from mintmart.incremental.maintained import RANKING_COLUMNS, IncrementalTable
from mintmart.models.graph import RAW_TABLE
from mintmart.rehearsal import create_scratch_warehouse, make_out_of_order_batches
from mintmart.sources.tables import read_table

_METADATA_COLUMNS = [name for name in RANKING_COLUMNS if name != "event_id"]


def merge_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table by upserting on event_id."""
    return _simulate_incremental_loads(spark, folder, tables.FCT_ORDERS).drop(
        *_METADATA_COLUMNS
    )


def merge_fct_batch_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manufacturing fact table by upserting on event_id."""
    return _simulate_incremental_loads(
        spark, folder, tables.FCT_BATCH_PERFORMANCE
    ).drop(*_METADATA_COLUMNS)


def merge_dim_card(spark: SparkSession, folder: str) -> DataFrame:
    """Build the card dimension incrementally from out-of-order catalog events."""
    return _simulate_incremental_loads(spark, folder, tables.DIM_CARD)


def merge_dim_card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the card history, merging late-arriving entries into existing validity periods."""
    return _simulate_incremental_loads(spark, folder, tables.DIM_CARD_HISTORY)


def merge_daily_sku_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily revenue per SKU, recomputing past days when late events arrive."""
    return _simulate_incremental_loads(spark, folder, tables.DAILY_SKU_REVENUE)


def _simulate_incremental_loads(
    spark: SparkSession, folder: str, table: IncrementalTable
) -> DataFrame:
    """Load March and April 2024, then all later rows, then the rest, then replay the later rows."""
    warehouse = create_scratch_warehouse(spark)
    raw_df = read_table(spark, folder, RAW_TABLE)
    for batch_df in make_out_of_order_batches(
        raw_df, utc("2024-03-01"), utc("2024-05-01")
    ):
        tables.merge_events(batch_df, warehouse, [table.name])
    return warehouse.read(table.name)
