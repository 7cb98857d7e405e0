"""Incrementally maintained tables and the job that refreshes them.

After any sequence of runs, each table matches a full rebuild over all input so far, regardless of
batching, ordering or duplicates. A run reads only new rows and stored tables, never older raw rows.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.analytics.measures import build_measures
from mintmart.incremental.enriched import OrdersWithCards
from mintmart.incremental.maintained import (
    Derived,
    IncrementalTable,
    UpsertTable,
    partition_by_bucket,
    partition_by_day,
)
from mintmart.ingest.raw_table import RAW_EVENTS
from mintmart.models import history, marts
from mintmart.models.staging import BATCHES, CATALOG, ORDERS
from mintmart.session import in_parallel
from mintmart.sources.warehouse import Transaction, Warehouse


def _daily_sku_revenue(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy(F.to_date("order_ts").alias("order_date"), "sku")
    return grouped.agg(*build_measures("orders", "units", "revenue"))


def _hourly_sku_revenue(orders: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", "order_ts").alias("window_start")
    grouped = orders.dropna(subset="order_ts").groupBy(hour, "sku")
    return grouped.agg(*build_measures("orders", "units", "revenue"))


def _daily_production(batches: DataFrame) -> DataFrame:
    grouped = batches.groupBy("production_date", "source")
    return grouped.agg(
        *build_measures("batches", "total_produced", "estimated_defects")
    )


EVENTS = UpsertTable("live_events", partition_by_day("inserted_at"))

FCT_ORDERS = UpsertTable(
    "live_fct_orders",
    partition_by_day("order_ts"),
    ORDERS.event_type,
    lambda events, keep_columns: marts.fct_orders(
        ORDERS.typed(events, keep_columns), keep_columns
    ),
)

FCT_BATCH_PERFORMANCE = UpsertTable(
    "live_fct_batch_performance",
    partition_by_day("production_date"),
    BATCHES.event_type,
    lambda events, keep_columns: marts.fct_batch_performance(
        BATCHES.typed(events, keep_columns), keep_columns
    ),
)

# Store all entries, not just the latest per SKU, because an upsert may change an entry's SKU.
CATALOG_ENTRIES = UpsertTable(
    "live_catalog_entries",
    partition_by_bucket("sku"),
    CATALOG.event_type,
    CATALOG.typed,
)

DIM_CARD = Derived(
    "live_dim_card", CATALOG_ENTRIES.name, marts.dim_card, partition_by_bucket("sku")
)

DIM_CARD_HISTORY = Derived(
    "live_dim_card_history",
    CATALOG_ENTRIES.name,
    history.dim_card_history,
    partition_by_bucket("sku"),
)

DAILY_SKU_REVENUE = Derived(
    "live_daily_sku_revenue",
    FCT_ORDERS.name,
    _daily_sku_revenue,
    partition_by_day("order_date"),
)

HOURLY_SKU_REVENUE = Derived(
    "live_hourly_sku_revenue",
    FCT_ORDERS.name,
    _hourly_sku_revenue,
    partition_by_day("window_start"),
)

DAILY_PRODUCTION = Derived(
    "live_daily_production",
    FCT_BATCH_PERFORMANCE.name,
    _daily_production,
    partition_by_day("production_date"),
)

ORDERS_WITH_CARDS = OrdersWithCards("live_orders_with_cards", FCT_ORDERS, DIM_CARD.name)

# In dependency order: sources come before the tables that read them.
TABLES: dict[str, IncrementalTable] = {
    table.name: table
    for table in (
        EVENTS,
        FCT_ORDERS,
        FCT_BATCH_PERFORMANCE,
        CATALOG_ENTRIES,
        DIM_CARD,
        DIM_CARD_HISTORY,
        DAILY_SKU_REVENUE,
        HOURLY_SKU_REVENUE,
        DAILY_PRODUCTION,
        ORDERS_WITH_CARDS,
    )
}


def merge_events(
    events: DataFrame, warehouse: Warehouse, tables: Iterable[str]
) -> None:
    """Merge new raw rows into the named tables and their upstream tables in one transaction.

    Tables already in the warehouse are also refreshed, so none falls behind its source. The merge
    is idempotent, and an interrupted run can safely be retried.
    """
    with warehouse.update() as txn:
        _refresh_tables(txn, tables, lambda _: events)


def merge_loaded(warehouse: Warehouse, tables: Iterable[str]) -> None:
    """Like `merge_events`, but merge the raw table rows added since each table last read it."""
    with warehouse.update() as txn:
        _refresh_tables(txn, tables, lambda name: txn.take_new(RAW_EVENTS, reader=name))


def _refresh_tables(
    txn: Transaction, tables: Iterable[str], get_events: Callable[[str], DataFrame]
) -> None:
    to_refresh = {TABLES[name].name for name in tables} | (TABLES.keys() & set(txn))
    for table in reversed(TABLES.values()):
        if table.name in to_refresh:
            to_refresh.update(table.sources)

    def merge(name: str) -> set[str]:
        return TABLES[name].refresh(txn, get_events(name))

    root_tables = [name for name in to_refresh if not TABLES[name].sources]
    changes = dict(zip(root_tables, in_parallel(txn.spark, merge, root_tables)))
    for name, table in TABLES.items():
        if name in to_refresh and table.sources:
            changes[name] = table.refresh(
                txn, *(changes[source] for source in table.sources)
            )
