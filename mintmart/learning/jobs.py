"""Build the features and models from the marts, and store them in a warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from mintmart.learning import features
from mintmart.learning.defect_model import predict_defect_rates
from mintmart.learning.forecast import forecast_demand
from mintmart.learning.scoring import publish_predictions
from mintmart.models.graph import Models
from mintmart.models.staging import BATCHES
from mintmart.sources.warehouse import Warehouse

DEMAND_FORECAST = "demand_forecast"
DEFECT_RATE_PREDICTION = "defect_rate_prediction"


def publish_sku_features(models: Models, warehouse: Warehouse) -> DataFrame:
    """Store each SKU's features as of every Monday."""
    weekly_features = features.sku_features(
        models["fct_orders"], models["fct_batch_performance"]
    )
    return features.store_sku_features(weekly_features, warehouse)


def publish_customer_features(
    models: Models, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Store each customer's features as of `now`."""
    features_df = features.customer_features(
        models["fct_orders"], models["dim_card"], now
    )
    return warehouse.replace(
        features.CUSTOMER_FEATURES, features_df, sort_by=["customer_id"]
    )


def publish_forecast(models: Models, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Store the forecast from the Monday `cutoff` onward, with model and naive baseline errors."""
    return publish_predictions(
        warehouse,
        DEMAND_FORECAST,
        forecast_demand(models["fct_orders"], cutoff),
        actual="actual_units",
        predicted="forecast_units",
        baseline="naive_units",
    )


def publish_defect_rates(
    models: Models, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Store defect rate predictions from `cutoff` onward, with model and mean baseline errors."""
    return publish_predictions(
        warehouse,
        DEFECT_RATE_PREDICTION,
        predict_defect_rates(models[BATCHES.name], models["dim_card"], cutoff),
        actual="actual_rate",
        predicted="predicted_rate",
        baseline="baseline_rate",
    )
