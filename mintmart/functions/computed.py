"""Columns that are evaluated at most once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent re-evaluation of an expensive expression.

    Spark inlines a regular column's expression into every filter on it, and re-evaluates it for
    each row produced by a later `explode`. It does neither for nondeterministic expressions, so
    `expr` is wrapped in an always-true check on the partition ID. This also blocks predicate
    pushdown, so apply any filters meant for the scan before this step.
    """
    return df.withColumn(name, F.when(F.spark_partition_id() >= 0, expr))
