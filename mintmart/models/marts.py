"""Gold layer: the card dimension and the order and batch fact tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.models.staging import BATCHES, CATALOG, ORDERS, StagingModel
from mintmart.operators.latest import RecencyOrder, latest_per_key

CARD_ATTRIBUTES = (
    "card_name",
    "sport",
    "player_name",
    "team_name",
    "parallel",
    "print_run",
)

# Ordering used to select the latest event per key, with event_id as the tiebreaker.
EVENT_ORDER = RecencyOrder("inserted_at", ("event_id",))


def dim_card(entries: DataFrame) -> DataFrame:
    """Return the latest catalog entry per SKU. Nulls are not filled from older entries."""
    projected = entries.select("sku", *CARD_ATTRIBUTES, *EVENT_ORDER.columns)
    return latest_per_key(projected, ["sku"], EVENT_ORDER).select(
        "sku", *CARD_ATTRIBUTES, F.col("inserted_at").alias("last_updated_at")
    )


def fct_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per staged order event, unfiltered, with the `keep` staging columns first."""
    return orders.select(
        *keep,
        "order_id",
        "order_ts",
        "customer_id",
        "sku",
        "quantity",
        F.col("price_amount").alias("unit_price"),
        (F.col("price_amount") * F.col("quantity")).alias("order_total"),
        "status",
        F.col("inserted_at").alias("event_inserted_at"),
    )


def fct_batch_performance(batches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per staged batch event, unfiltered, with the `keep` staging columns first."""
    quantity_produced = F.col("quantity_produced")
    estimated_defects = quantity_produced * F.col("defect_rate_estimate")
    return batches.select(
        *keep,
        "batch_id",
        "sku",
        "production_date",
        quantity_produced,
        "defect_rate_estimate",
        estimated_defects.alias("estimated_defects"),
        (quantity_produced - estimated_defects).alias("estimated_good_units"),
        F.col("inserted_at").alias("event_inserted_at"),
    )


@dataclass(frozen=True)
class Mart:
    """A Gold table definition, with its source staging model and build function."""

    name: str
    source: StagingModel
    build: Callable[[DataFrame], DataFrame]
    time_column: str


MARTS = {
    mart.name: mart
    for mart in (
        Mart("dim_card", CATALOG, dim_card, "last_updated_at"),
        Mart("fct_orders", ORDERS, fct_orders, "event_inserted_at"),
        Mart(
            "fct_batch_performance", BATCHES, fct_batch_performance, "event_inserted_at"
        ),
    )
}
