"""Predict a batch's defect rate from its card attributes and batch size.

Defect rates are skewed and effects are multiplicative: a delicate print variant in a small batch is
worse than either alone. Ridge regression on the log rate captures this and is robust to rare
outlier batches. Categorical features are hashed, so there is no vocabulary to collect, and variants
unseen in training need no special handling.
"""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.analytics.measures import has_valid_rate, join_card_attributes
from mintmart.session import checkpointed

_CATEGORICAL_COLUMNS = ("parallel", "sport")
_HASH_BUCKETS = 512
_RIDGE_PENALTY = 0.01
# Added before the log transform so that a zero defect rate has a finite label.
_RATE_FLOOR = 0.001
# Round results because floating-point sums differ in their last digits between runs.
_DECIMALS = 8


def predict_defect_rates(
    batches: DataFrame, cards: DataFrame, cutoff: date
) -> DataFrame:
    """Train on staged batches produced before `cutoff`, and predict those on or after it.

    `baseline_rate` is the mean training rate. Without training rows, both estimates are null.
    """
    valid_batches = batches.filter(has_valid_rate()).dropna(subset="production_date")
    model_inputs = valid_batches.select(
        "event_id",
        "sku",
        "quantity_produced",
        F.col("defect_rate_estimate").alias("actual_rate"),
        (F.col("production_date") < F.lit(cutoff)).alias("is_training"),
    )
    examples = _with_features(
        checkpointed(join_card_attributes(model_inputs, cards, *_CATEGORICAL_COLUMNS))
    )
    training = examples.filter("is_training")
    holdout = examples.filter(~F.col("is_training"))

    baseline = training.agg(F.avg("actual_rate")).first()[0]
    predicted = F.lit(None).cast("double")
    if baseline is not None:
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        labelled = training.withColumn(
            "label", F.log(F.col("actual_rate") + _RATE_FLOOR)
        )
        holdout = regression.fit(labelled).transform(holdout)
        rate = F.round(F.exp("prediction") - _RATE_FLOOR, _DECIMALS)
        predicted = F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))
    return holdout.select(
        "event_id",
        "sku",
        "actual_rate",
        F.lit(baseline).cast("double").alias("baseline_rate"),
        predicted.alias("predicted_rate"),
    )


def _with_features(batches: DataFrame) -> DataFrame:
    """Add hashed `features`, with a missing-size indicator because FeatureHasher ignores nulls."""
    log_size = F.when(F.col("quantity_produced") > 0, F.log("quantity_produced"))
    numeric_features = {
        "log_size": log_size,
        "size_unknown": log_size.isNull().cast("double"),
    }
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, *numeric_features],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(batches.withColumns(numeric_features))
