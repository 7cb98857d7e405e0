"""Evaluate a model against a baseline on holdout data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def compute_holdout_errors(
    df: DataFrame, actual: str, predicted: str, baseline: str
) -> DataFrame:
    """Return one row with the model and baseline mean absolute errors and the model's bias."""
    actual_col = F.col(actual)
    return df.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col(predicted) - actual_col)).alias("model_mae"),
        F.avg(F.abs(F.col(baseline) - actual_col)).alias("baseline_mae"),
        F.try_divide(F.sum(predicted), F.sum(actual_col)).alias(
            "predicted_over_actual"
        ),
    )


def publish_predictions(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    actual: str,
    predicted: str,
    baseline: str,
) -> DataFrame:
    """Store predictions as `name` and their errors as `<name>_errors`; return the predictions."""
    with warehouse.update() as txn:
        stored_df = txn.replace(name, df)
        txn.replace(
            f"{name}_errors",
            compute_holdout_errors(stored_df, actual, predicted, baseline),
        )
    logger.info("%s: %s", name, warehouse.read(f"{name}_errors").first())
    return stored_df
