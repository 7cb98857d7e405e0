"""Informational, non-blocking health checks that run after the data tests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import RAW_TABLE, Models
from mintmart.operators.compare import union_all
from mintmart.operators.lookup import Dimension
from mintmart.quality.anomalies import daily_volume
from mintmart.quality.freshness import with_hours_since_latest
from mintmart.quality.rules import BETWEEN_ZERO_AND_ONE, NON_NEGATIVE
from mintmart.thresholds import DEFAULT_HEALTH, HealthThresholds


def health_summary(
    models: Models, now: datetime, thresholds: HealthThresholds = DEFAULT_HEALTH
) -> DataFrame:
    """Return one row of health metrics for the marts and the raw table.

    Stricter than the data tests in two ways: an order with a null sku counts as missing from
    `dim_card`, and events with a null timestamp can trigger a volume anomaly.
    """
    cards = Dimension(
        models["dim_card"].select("sku", F.lit(True).alias("has_card")), ["sku"]
    )
    negative_qty = NON_NEGATIVE.is_broken_by(F.col("quantity"))
    bad_rate = BETWEEN_ZERO_AND_ONE.is_broken_by(F.col("defect_rate_estimate"))
    metrics = union_all(
        [
            cards.enrich(models["fct_orders"].select("sku", "quantity")).agg(
                F.count_if(negative_qty).alias("negative_order_qty"),
                F.count_if(F.col("has_card").isNull()).alias("missing_dim_card"),
            ),
            models["fct_batch_performance"].agg(
                F.count_if(bad_rate).alias("invalid_defect_rate")
            ),
            models[RAW_TABLE].agg(F.max("inserted_at").alias("latest_event_ts")),
            daily_volume(models[RAW_TABLE], thresholds=thresholds).agg(
                F.count_if("is_anomaly").alias("volume_anomaly_days")
            ),
        ]
    )
    summary = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
    return with_hours_since_latest(summary, now, thresholds).select(
        "negative_order_qty",
        "invalid_defect_rate",
        "missing_dim_card",
        "latest_event_ts",
        "hours_since_latest_event",
        "freshness_violated",
        "volume_anomaly_days",
    )
