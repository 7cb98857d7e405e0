"""Customer purchasing behavior and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmart.analytics.measures import build_measures
from mintmart.functions.periods import month_start


def purchasing(orders: DataFrame) -> DataFrame:
    """Aggregate order frequency, spend, SKU count and first/last order per non-null customer_id."""
    return (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            *build_measures("orders", "skus"),
            F.count_distinct(F.to_date("order_ts")).alias("active_days"),
            *build_measures("units", "revenue", "avg_order_total"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Orders are pre-aggregated by customer and month, so window partitions hold one row per month.
    """
    customer_months_df = (
        orders.dropna(subset=["customer_id", "order_ts"])
        .groupBy("customer_id", month_start("order_ts").alias("month"))
        .agg(*build_measures("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_customers = F.col("active_customers")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max(active_customers).over(Window.partitionBy("cohort_month"))
    return (
        customer_months_df.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            active_customers,
            (active_customers / cohort_size).alias("retention"),
            "revenue",
        )
    )
