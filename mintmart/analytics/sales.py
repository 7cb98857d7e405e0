"""Demand and revenue by SKU, player, team and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmart.analytics.measures import build_measures, join_card_attributes
from mintmart.functions.periods import month_start, week_start
from mintmart.models.marts import CARD_ATTRIBUTES, EVENT_ORDER
from mintmart.models.orders import select_decimal_amounts
from mintmart.operators.latest import latest_per_key
from mintmart.session import checkpointed


def top_skus_by_revenue(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` SKUs by revenue. SKUs whose order totals are all null sort first."""
    return (
        orders.groupBy("sku")
        .agg(*build_measures("revenue", "units"))
        .toDF("sku", "total_revenue", "total_units")
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("sku"))
        .limit(count)
    )


def catalog_listing(cards: DataFrame) -> DataFrame:
    """Return the current catalog, sorted by SKU."""
    return cards.select("sku", *CARD_ATTRIBUTES).orderBy(F.asc_nulls_last("sku"))


def weekly_demand_by_sku(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, units and revenue per SKU for each week with sales."""
    return orders.groupBy("sku", week_start("order_ts").alias("week_start")).agg(
        *build_measures("orders", "buyers", "units", "revenue")
    )


def demand_by_player(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate demand per player. Orders with no matching card are grouped under null."""
    orders_df = orders.select("sku", "customer_id", "quantity", "order_total")
    return (
        join_card_attributes(orders_df, cards, "sport", "player_name")
        .groupBy("sport", "player_name")
        .agg(*build_measures("orders", "skus", "buyers", "units", "revenue"))
    )


def demand_by_team(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each team's monthly demand and its share of that month's revenue."""
    additive_measures = ("orders", "units", "revenue")
    sku_months_df = orders.groupBy(
        "sku", month_start("order_ts").alias("month_start")
    ).agg(*build_measures(*additive_measures))
    month_revenue = F.sum("revenue").over(Window.partitionBy("month_start"))
    return (
        join_card_attributes(sku_months_df, cards, "team_name")
        .groupBy("team_name", "month_start")
        .agg(*(F.sum(name).alias(name) for name in additive_measures))
        .withColumn("revenue_share", F.try_divide("revenue", month_revenue))
    )


def daily_revenue_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate daily orders, revenue and mean order value by status, including unknown ones."""
    return orders.groupBy(F.to_date("order_ts").alias("order_date"), "status").agg(
        *build_measures("orders", "buyers", "units", "revenue", "avg_order_total")
    )


def monthly_net_revenue(staged_orders: DataFrame) -> DataFrame:
    """Compute the monthly gross-to-net revenue breakdown using exact decimals.

    The fact table includes every order event, so it double-counts corrected orders and includes
    cancelled ones. Net revenue uses only each order's latest event and excludes cancelled orders.
    Each event with a null order_id is treated as a separate order.
    """
    total = F.col("order_total")
    is_current = F.col("is_current")
    events_df = select_decimal_amounts(
        staged_orders, keep=["inserted_at", "order_ts", "status"]
    )
    events_df = checkpointed(events_df.drop("quantity", "unit_price"))
    has_order_id = F.col("order_id").isNotNull()
    latest_df = events_df.filter(~has_order_id).unionByName(
        latest_per_key(events_df.filter(has_order_id), ["order_id"], EVENT_ORDER)
    )

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(F.when(condition & total.isNotNull(), total).otherwise(0))

    is_cancelled = F.col("status").eqNullSafe("CANCELLED")
    # Use one signed sum, because Spark would drop a decimal place when subtracting two sums.
    superseded_revenue = F.sum(
        F.zeroifnull(F.when(is_current, -total).otherwise(total))
    )
    return (
        events_df.withColumn("is_current", F.lit(False))
        .unionByName(latest_df.withColumn("is_current", F.lit(True)))
        .groupBy(month_start("order_ts").alias("month_start"))
        .agg(
            sum_revenue_if(~is_current).alias("gross_revenue"),
            superseded_revenue.alias("superseded_revenue"),
            sum_revenue_if(is_current & is_cancelled).alias("cancelled_revenue"),
            sum_revenue_if(is_current & ~is_cancelled).alias("net_revenue"),
            F.count_if(is_current & ~is_cancelled).alias("net_orders"),
        )
    )
