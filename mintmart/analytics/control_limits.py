"""Statistical control limits for defect rates, per print variant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.analytics.measures import has_valid_rate, join_card_attributes
from mintmart.operators.lookup import Dimension
from mintmart.session import checkpointed

# Keep a batch that is exactly on a limit, even if floating-point error puts it just outside.
_ROUNDING_TOLERANCE = 1e-12


def control_limits(
    batches: DataFrame, cards: DataFrame, deviations: float = 3
) -> DataFrame:
    """Compute the mean defect rate and control limits per `parallel` by iterative sigma clipping.

    Each iteration removes batches more than `deviations` standard deviations from the current mean,
    until no outliers remain. Batches are pre-aggregated into counts by rate, and iterations read
    only those counts, since a group's remaining batches always cover a single interval of rates.
    """
    if deviations < 1:
        raise ValueError("limits within one deviation could remove every batch")
    rate = F.col("defect_rate_estimate").alias("rate")
    rates_df = join_card_attributes(
        batches.filter(has_valid_rate()).select("sku", rate), cards, "parallel"
    )
    counts_df = checkpointed(rates_df.groupBy("parallel", "rate").count())

    mean = F.col("mean_rate")
    margin = deviations * F.col("deviation")
    min_rate, max_rate, lower_bound, upper_bound = map(
        F.col, ("lowest", "highest", "low", "high")
    )
    next_bounds = {
        "low": F.greatest(min_rate, mean - margin * (1 + _ROUNDING_TOLERANCE)),
        "high": F.least(max_rate, mean + margin * (1 + _ROUNDING_TOLERANCE)),
    }
    has_outliers = (lower_bound > min_rate) | (upper_bound < max_rate)

    inliers_df = counts_df.withColumns(
        dict.fromkeys(("mean_rate", "rounds", "batches"), F.lit(0))
    )
    while True:
        stats_df = _compute_group_stats(inliers_df).withColumns(next_bounds)
        stats_df = stats_df.withColumn(
            "rounds", F.col("rounds") + has_outliers.cast("int")
        )
        stats_lookup = Dimension(stats_df, ["parallel"], match_nulls=True)
        if stats_lookup.rows.filter(has_outliers).isEmpty():
            break
        inliers_df = stats_lookup.enrich(counts_df).filter(
            F.col("rate").between(lower_bound, upper_bound)
        )

    return stats_lookup.rows.select(
        "parallel",
        "batches",
        "kept",
        "rounds",
        mean,
        F.greatest(mean - margin, F.lit(0.0)).alias("lower_limit"),
        F.least(mean + margin, F.lit(1.0)).alias("upper_limit"),
    )


def _compute_group_stats(inliers_df: DataFrame) -> DataFrame:
    """Compute each group's count, range, mean and population stddev (shifted by its last mean)."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    offset = F.col("rate") - F.col("mean_rate")
    variance = F.greatest(
        weighted_mean(offset * offset) - weighted_mean(offset) ** 2, F.lit(0.0)
    )
    all_equal = F.min("rate") == F.max("rate")
    return inliers_df.groupBy("parallel").agg(
        F.greatest(F.max("batches"), F.sum("count")).alias("batches"),
        F.sum("count").alias("kept"),
        F.max("rounds").alias("rounds"),
        F.min("rate").alias("lowest"),
        F.max("rate").alias("highest"),
        F.when(all_equal, F.min("rate"))
        .otherwise(weighted_mean(F.col("rate")))
        .alias("mean_rate"),
        F.when(all_equal, 0.0).otherwise(F.sqrt(variance)).alias("deviation"),
    )
