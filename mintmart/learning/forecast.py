"""Forecast weekly demand per SKU with exponential smoothing.

Most SKUs have low, intermittent demand, too sparse to fit a model per SKU. All SKUs therefore share
one smoothing factor, selected by backtesting on the last weeks before the cutoff. A smoothed level
is a weighted sum of past weeks, so a single aggregation fits every SKU.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.periods import week_start
from mintmart.functions.typed import try_sum_integers
from mintmart.session import checkpointed

SMOOTHING_FACTORS = (0.1, 0.15, 0.2, 0.3, 0.5)

# Round results because floating-point sums differ in their last digits between runs.
_DECIMALS = 6


def forecast_demand(
    orders: DataFrame,
    cutoff: date,
    horizon: int = 4,
    factors: Sequence[float] = SMOOTHING_FACTORS,
) -> DataFrame:
    """Forecast `horizon` weeks of demand from the Monday `cutoff` for SKUs sold before it.

    Returns `forecast_units`, `actual_units` (as far as `orders` covers them) and `naive_units`, the
    demand in the week before the cutoff. Orders on or after the cutoff never affect the forecast.
    """
    if cutoff.weekday() != 0:
        raise ValueError("the cut-off must be a Monday")
    week_offset = (F.date_diff(week_start("order_ts"), F.lit(cutoff)) / 7).cast("int")
    sales = (
        orders.filter(F.col("quantity") > 0)
        .dropna(subset="sku")
        .withColumn("week", week_offset)
    )
    by_sku = (
        sales.filter(F.col("week") < horizon)
        .groupBy("sku")
        .agg(
            F.min("week").alias("first_week"),
            F.array(*(_smoothed_level(factor, before=0) for factor in factors)).alias(
                "levels"
            ),
            F.array(
                *(_smoothed_level(factor, before=-horizon) for factor in factors)
            ).alias("trial_levels"),
            F.array(*map(_sum_weekly_units, range(-horizon, 0))).alias("last_weeks"),
            F.array(*map(_sum_weekly_units, range(horizon))).alias("actuals"),
        )
    )
    by_sku = checkpointed(by_sku.filter(F.col("first_week") < 0))
    best_factor_index = _select_best_factor(by_sku, len(factors), horizon)
    return by_sku.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "sku",
        F.date_add(F.lit(cutoff), 7 * F.col("ahead")).alias("week_start"),
        "actual_units",
        F.col("last_weeks")[horizon - 1].alias("naive_units"),
        F.round(F.col("levels")[best_factor_index], _DECIMALS).alias("forecast_units"),
    )


def _sum_weekly_units(week: int) -> Column:
    return try_sum_integers(
        F.zeroifnull(F.when(F.col("week") == week, F.col("quantity")))
    )


def _smoothed_level(factor: float, before: int) -> Column:
    """Compute smoothed weekly demand from the weeks preceding the week offset `before`."""
    age = before - 1 - F.col("week")
    weighted_units = F.col("quantity") * factor * F.pow(F.lit(1 - factor), age)
    return F.zeroifnull(F.sum(F.when(age >= 0, weighted_units)))


def _select_best_factor(by_sku: DataFrame, num_factors: int, horizon: int) -> int:
    """Return the index of the factor with the lowest backtest error in the last `horizon` weeks."""

    def compute_backtest_error(index: int) -> Column:
        level = F.col("trial_levels")[index]
        absolute_errors = (
            F.abs(level - F.col("last_weeks")[week]) for week in range(horizon)
        )
        return F.round(F.zeroifnull(F.avg(sum(absolute_errors))), _DECIMALS)

    errors = list(by_sku.agg(*map(compute_backtest_error, range(num_factors))).first())
    return errors.index(min(errors))
