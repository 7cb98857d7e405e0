"""Shared measures and helpers that keep metrics such as revenue consistent across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.typed import try_sum_integers
from mintmart.operators.lookup import Dimension

_MEASURES = {
    "orders": lambda: F.count("*"),
    "skus": lambda: F.count_distinct("sku"),
    "buyers": lambda: F.count_distinct("customer_id"),
    "units": lambda: try_sum_integers("quantity"),
    "revenue": lambda: F.sum("order_total"),
    "avg_order_total": lambda: F.avg("order_total"),
    "batches": lambda: F.count("*"),
    "total_produced": lambda: try_sum_integers("quantity_produced"),
    "estimated_defects": lambda: F.sum("estimated_defects"),
    "estimated_good_units": lambda: F.sum("estimated_good_units"),
    "avg_defect_rate": lambda: F.avg("defect_rate_estimate"),
}


def build_measures(*names: str) -> list[Column]:
    """Build the named aggregates without filtering by status or sign. Sums and means skip nulls."""
    return [_MEASURES[name]().alias(name) for name in names]


def join_card_attributes(
    facts: DataFrame, cards: DataFrame, *attributes: str
) -> DataFrame:
    """Left join current card attributes on SKU, returning exactly one row per fact."""
    return Dimension(cards.select("sku", *attributes), ["sku"]).enrich(facts)


def has_valid_rate() -> Column:
    """Return a predicate for batches with a defect rate between 0 and 1, inclusive."""
    return F.col("defect_rate_estimate").between(0, 1)
