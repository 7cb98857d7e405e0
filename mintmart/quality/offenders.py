"""Failing records for each type of declared data test, with the columns needed to trace them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import Models, time_column
from mintmart.models.marts import MARTS
from mintmart.models.staging import ORDERS
from mintmart.operators.compare import union_all
from mintmart.quality.data_tests import declared, find_failing_rows


def null_values(models: Models) -> DataFrame:
    """Return the rows that fail a not-null test, once per failing column."""
    return union_all(
        df.select(
            "model",
            "column_name",
            "sku",
            F.col(time_column(model)).alias("inserted_at"),
        )
        for model, df in find_failing_rows(models, declared("not_null")).items()
    )


def repeated_keys(models: Models) -> DataFrame:
    """Return the duplicate keys that fail a uniqueness test, with their row counts."""
    return union_all(
        test.offenders(models).select(
            "model", "column_name", F.col(test.column).alias("key_value"), "n_records"
        )
        for test in declared("unique")
    )


def unknown_statuses(models: Models) -> DataFrame:
    """Return the order statuses outside the accepted values, with their row counts."""
    (test,) = declared("accepted_values", "status")
    return test.offenders(models).select("status", "n_records")


def negative_amounts(models: Models) -> DataFrame:
    """Return the staged orders with a negative quantity or price, once per failing column."""
    return find_failing_rows(models, declared("non_negative"))[ORDERS.name].select(
        "column_name", "event_id", "order_id", "sku", "quantity", "price_amount"
    )


def impossible_defect_rates(models: Models) -> DataFrame:
    """Return the staged batches with a defect rate outside [0, 1]."""
    (test,) = declared("defect_rate_between_zero_one", "defect_rate_estimate")
    return test.offenders(models).select(
        "event_id", "batch_id", "sku", "production_date", "defect_rate_estimate"
    )


def facts_without_card(models: Models) -> DataFrame:
    """Return orphaned facts: orders and batches whose sku is not in the card dimension."""
    return union_all(
        test.offenders(models).select(
            "model",
            F.col(MARTS[test.model].source.business_key).alias("fact_id"),
            "sku",
            "event_inserted_at",
        )
        for test in declared("relationships", "sku")
    )
