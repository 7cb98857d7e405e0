"""As-of join: match each left row to the right rows nearest in time with the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.operators.ordered import (
    slice_hot_keys,
    max_before,
    min_after,
    with_running_aggregates,
)


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    mark_time: str,
) -> DataFrame:
    """Return each left row once, with its nearest right rows as two structs (null if unmatched).

    `previous` is the key's latest right row with `mark_time` at or before the left `row_time`, and
    `following` is the earliest one strictly after it. Ties are broken by the remaining right
    columns. Right rows with a null time sort first; left rows with a null time or key never match.

    Both sides are unioned into one timeline instead of joined, so the cost per key is the sum of
    their row counts rather than the product.
    """
    value_columns = [
        name for name in right_df.columns if name not in (*keys, mark_time)
    ]
    timeline_df = left_df.select(
        *keys,
        F.col(row_time).alias("_time"),
        # On ties, left rows sort after right rows. The hash lets one timestamp span slices.
        F.xxhash64(*left_df.columns).alias("_place"),
        F.struct(*left_df.columns).alias("_row"),
    ).unionByName(
        right_df.dropna(subset=list(keys)).select(
            *keys,
            F.col(mark_time).alias("_time"),
            F.struct(mark_time, *value_columns).alias("_mark"),
        ),
        allowMissingColumns=True,
    )
    order_by = ["_time", "_place"]
    right_row = F.col("_mark")
    has_time = F.col("_time").isNotNull()
    nearest_df = with_running_aggregates(
        slice_hot_keys(timeline_df, keys, order_by),
        keys,
        order_by,
        previous=max_before(right_row),
        following=min_after(right_row),
    )
    return nearest_df.filter(F.col("_row").isNotNull()).select(
        "_row.*",
        *(
            F.when(has_time, F.col(name)).alias(name)
            for name in ("previous", "following")
        ),
    )
