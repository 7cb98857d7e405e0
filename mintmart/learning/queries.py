"""Entry points that build and store features and models from a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mintmart.functions.periods import utc
from mintmart.learning import jobs
from mintmart.models.graph import Models
from mintmart.rehearsal import create_scratch_warehouse


def sku_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store each SKU's features as of every Monday."""
    return jobs.publish_sku_features(
        Models.from_folder(spark, folder), create_scratch_warehouse(spark)
    )


def customer_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store each customer's features as of 2024-07-01."""
    models = Models.from_folder(spark, folder)
    return jobs.publish_customer_features(
        models, create_scratch_warehouse(spark), utc("2024-07-01")
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the four weeks from 2024-06-03, and store the forecast with its holdout errors."""
    models = Models.from_folder(spark, folder)
    return jobs.publish_forecast(
        models, create_scratch_warehouse(spark), date(2024, 6, 3)
    )


def defect_rate_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict batch defect rates from 2024-06-01 onward, and store them with holdout errors."""
    models = Models.from_folder(spark, folder)
    return jobs.publish_defect_rates(
        models, create_scratch_warehouse(spark), date(2024, 6, 1)
    )
