"""Entry points that build each model from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from mintmart.models import history, orders
from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.staging import BATCHES, CATALOG, ORDERS, latest_events
from mintmart.rehearsal import create_scratch_warehouse
from mintmart.sources.tables import read_table


def stg_order_created(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest copy of each order event, parsed into typed columns."""
    return ORDERS.build(read_table(spark, folder, RAW_TABLE))


def stg_card_catalog_entry_inserted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest copy of each catalog event, parsed into typed columns."""
    return CATALOG.build(read_table(spark, folder, RAW_TABLE))


def stg_manufacturing_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest copy of each manufacturing event, parsed into typed columns."""
    return BATCHES.build(read_table(spark, folder, RAW_TABLE))


def dim_card(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the card dimension, with the latest catalog entry per SKU."""
    return _materialize_mart(spark, folder, "dim_card")


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the order fact table, with unit price and order total."""
    return _materialize_mart(spark, folder, "fct_orders")


def fct_batch_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the manufacturing fact table, with estimated defects and good units."""
    return _materialize_mart(spark, folder, "fct_batch_performance")


def dedupe_latest_event(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events of all types, returning the latest copy and delivery count of each."""
    return latest_events(read_table(spark, folder, RAW_TABLE), count_as="copies")


def order_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of each order after any corrections."""
    return orders.latest_state(stg_order_created(spark, folder))


def order_amounts_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's unit price and total as exact decimals."""
    return orders.select_decimal_amounts(stg_order_created(spark, folder))


def decode_protobuf_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the orders that arrived with Protobuf payloads."""
    return orders.parse_protobuf_orders(read_table(spark, folder, RAW_TABLE))


def fct_orders_with_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table, including orders recovered from Protobuf payloads."""
    return orders.with_recovered(read_table(spark, folder, RAW_TABLE))


def dim_card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the SCD Type 2 card dimension, with each version's validity interval."""
    versions = history.dim_card_history(stg_card_catalog_entry_inserted(spark, folder))
    return create_scratch_warehouse(spark).replace("dim_card_history", versions)


def orders_with_card_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to the card version that was valid when the order was placed."""
    models = Models.from_folder(spark, folder)
    versions = history.dim_card_history(models[CATALOG.name])
    return history.orders_with_card_as_of(models[ORDERS.name], versions)


def late_dimension_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Find SKUs that were ordered or produced before they appeared in the catalog."""
    models = Models.from_folder(spark, folder)
    return history.late_dimension_skus(
        models[CATALOG.name], models[ORDERS.name], models[BATCHES.name]
    )


def _materialize_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return create_scratch_warehouse(spark).replace(
        name, Models.from_folder(spark, folder)[name]
    )
