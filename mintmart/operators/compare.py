"""Union and diff DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_DIFF_COLUMN = "surplus"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with new minus old in `COUNT_DIFF_COLUMN`.

    The comparison is null-safe. One shuffle covers both directions, and partial aggregation means
    identical rows are shuffled only once per task.
    """
    signed_df = union_all(
        [
            old_df.withColumn(COUNT_DIFF_COLUMN, F.lit(-1)),
            new_df.withColumn(COUNT_DIFF_COLUMN, F.lit(1)),
        ]
    )
    columns = [name for name in signed_df.columns if name != COUNT_DIFF_COLUMN]
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum(COUNT_DIFF_COLUMN).alias(COUNT_DIFF_COLUMN))
        .filter(F.col(COUNT_DIFF_COLUMN) != 0)
    )
