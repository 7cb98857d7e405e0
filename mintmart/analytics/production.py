"""Manufacturing throughput and defects, and supply versus demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.analytics.measures import (
    has_valid_rate,
    build_measures,
    join_card_attributes,
)
from mintmart.functions.typed import try_sum_integers
from mintmart.operators.compare import union_all


def defect_summary_by_sku(batches: DataFrame) -> DataFrame:
    """Return unweighted mean defect rate and production per SKU, by rate descending, nulls first."""
    return (
        batches.groupBy("sku")
        .agg(*build_measures("avg_defect_rate", "total_produced"))
        .orderBy(F.desc_nulls_first("avg_defect_rate"))
    )


def daily_efficiency(batches: DataFrame) -> DataFrame:
    """Aggregate daily output and defects. Efficiency excludes batches without a defect rate."""
    quantity_with_rate = F.when(
        F.col("estimated_good_units").isNotNull(), F.col("quantity_produced")
    )
    return batches.groupBy("production_date").agg(
        *build_measures(
            "batches", "total_produced", "estimated_defects", "estimated_good_units"
        ),
        F.try_divide(
            F.sum("estimated_good_units"), try_sum_integers(quantity_with_rate)
        ).alias("efficiency"),
    )


def defects_by_card_attributes(batches: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute unweighted and quantity-weighted defect rates per sport and print variant."""
    valid_df = batches.filter(
        (F.col("quantity_produced") > 0) & has_valid_rate()
    ).select("sku", "quantity_produced", "defect_rate_estimate", "estimated_defects")
    weighted_rate = F.sum("estimated_defects") / try_sum_integers("quantity_produced")
    return (
        join_card_attributes(valid_df, cards, "sport", "parallel")
        .groupBy("sport", "parallel")
        .agg(
            *build_measures("batches", "total_produced", "avg_defect_rate"),
            weighted_rate.alias("weighted_defect_rate"),
        )
    )


def supply_and_demand(
    orders: DataFrame, batches: DataFrame, cards: DataFrame
) -> DataFrame:
    """Compare ordered units with good units for every SKU that appears in any mart.

    The three marts are unioned and aggregated in a single shuffle, with no joins.
    """
    combined_df = union_all(
        [
            cards.select("sku", F.lit(True).alias("card"), "print_run"),
            orders.select("sku", "quantity"),
            batches.select("sku", "quantity_produced", "estimated_good_units"),
        ]
    )
    good_units = F.col("good_units")
    return (
        combined_df.dropna(subset="sku")
        .groupBy("sku")
        .agg(
            (F.count("card") > 0).alias("in_catalog"),
            F.max("print_run").alias("print_run"),
            try_sum_integers(F.zeroifnull("quantity")).alias("ordered_units"),
            try_sum_integers(F.zeroifnull("quantity_produced")).alias("produced_units"),
            F.zeroifnull(F.sum("estimated_good_units")).alias("good_units"),
        )
        .withColumn(
            "sell_through", F.when(good_units > 0, F.col("ordered_units") / good_units)
        )
    )
