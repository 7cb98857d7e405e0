"""Approximate dashboard metrics from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmart.analytics.measures import build_measures, join_card_attributes
from mintmart.functions.periods import month_start, week_start

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The percentile rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 2000

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_buyers(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct buyers per sport from weekly HyperLogLog sketches."""
    # Hash customer_id first, because the sketch ignores empty strings.
    orders_df = orders.dropna(subset=["customer_id", "order_ts"]).select(
        "sku",
        week_start("order_ts").alias("week_start"),
        F.xxhash64("customer_id").alias("buyer"),
    )
    sport_window = Window.partitionBy("sport").orderBy("week_start")
    running_window = sport_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        join_card_attributes(orders_df, cards, "sport")
        .groupBy("sport", "week_start")
        .agg(
            *build_measures("orders"),
            F.hll_sketch_agg("buyer", _SKETCH_PRECISION).alias("sketch")
        )
        .select(
            "sport",
            "week_start",
            "orders",
            F.hll_sketch_estimate("sketch").alias("buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
                "buyers_to_date"
            ),
        )
    )


def order_value_percentiles(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order_total per sport and month."""
    orders_df = orders.dropna(subset=["order_total", "order_ts"]).select(
        "sku", month_start("order_ts").alias("month_start"), "order_total"
    )
    values = F.percentile_approx(
        "order_total", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentiles = [values[index].alias(name) for index, name in enumerate(_PERCENTILES)]
    return (
        join_card_attributes(orders_df, cards, "sport")
        .groupBy("sport", "month_start")
        .agg(*build_measures("orders"), *percentiles)
    )
