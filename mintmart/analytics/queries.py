"""Analytics report entry points, each reading from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from mintmart.analytics import customers, estimates, production, sales
from mintmart.analytics.control_limits import control_limits
from mintmart.models.graph import Models

ORDERS = "fct_orders"
BATCHES = "fct_batch_performance"
CARDS = "dim_card"


def top_skus_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten SKUs by revenue."""
    return sales.top_skus_by_revenue(*_load_models(spark, folder, ORDERS))


def catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current card catalog, sorted by SKU."""
    return sales.catalog_listing(*_load_models(spark, folder, CARDS))


def weekly_demand_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly demand per SKU."""
    return sales.weekly_demand_by_sku(*_load_models(spark, folder, ORDERS))


def demand_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand and revenue per player."""
    return sales.demand_by_player(*_load_models(spark, folder, ORDERS, CARDS))


def demand_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly demand and revenue share per team."""
    return sales.demand_by_team(*_load_models(spark, folder, ORDERS, CARDS))


def daily_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue per day and status."""
    return sales.daily_revenue_by_status(*_load_models(spark, folder, ORDERS))


def monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact monthly revenue, before and after corrections and cancellations."""
    return sales.monthly_net_revenue(*_load_models(spark, folder, "stg_order_created"))


def customer_purchasing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's purchasing profile."""
    return customers.purchasing(*_load_models(spark, folder, ORDERS))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue per customer cohort."""
    return customers.cohort_retention(*_load_models(spark, folder, ORDERS))


def defect_summary_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean defect rate and total production per SKU, highest rate first."""
    return production.defect_summary_by_sku(*_load_models(spark, folder, BATCHES))


def batch_efficiency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return throughput, defects and efficiency per production day."""
    return production.daily_efficiency(*_load_models(spark, folder, BATCHES))


def defects_by_card_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return defect rates per sport and print variant."""
    return production.defects_by_card_attributes(
        *_load_models(spark, folder, BATCHES, CARDS)
    )


def supply_and_demand_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each SKU's ordered units with its good units and print run."""
    return production.supply_and_demand(
        *_load_models(spark, folder, ORDERS, BATCHES, CARDS)
    )


def defect_rate_control_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return three-sigma control limits for the defect rate of each print variant."""
    return control_limits(*_load_models(spark, folder, BATCHES, CARDS))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and cumulative distinct buyers per sport."""
    return estimates.distinct_buyers(*_load_models(spark, folder, ORDERS, CARDS))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value percentiles per sport and month."""
    return estimates.order_value_percentiles(
        *_load_models(spark, folder, ORDERS, CARDS)
    )


def _load_models(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    models = Models.from_folder(spark, folder)
    return [models[name] for name in names]
