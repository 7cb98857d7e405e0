"""Point-in-time features: each snapshot uses only facts recorded before it."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.analytics.measures import has_valid_rate, join_card_attributes
from mintmart.functions.computed import with_column_once
from mintmart.functions.periods import week_start
from mintmart.functions.typed import try_sum_integers
from mintmart.operators.compare import union_all
from mintmart.session import checkpointed
from mintmart.sources.warehouse import PARTITION_COLUMN, Warehouse

SKU_FEATURES = "sku_features"
CUSTOMER_FEATURES = "customer_features"

_WEEKS_IN_WINDOW = 4


def sku_features(orders: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute trailing 7- and 28-day demand and production features per SKU as of each Monday.

    A fact can contribute to the next four Monday snapshots, so it is exploded into four rows
    instead of being joined to a calendar table.
    """
    facts = union_all(
        [
            orders.select(
                "sku",
                "event_inserted_at",
                week_start("order_ts").alias("week"),
                "customer_id",
                "quantity",
                "order_total",
            ),
            batches.select(
                "sku",
                "event_inserted_at",
                week_start("production_date").alias("week"),
                "quantity_produced",
                F.when(has_valid_rate(), F.col("defect_rate_estimate")).alias("rate"),
            ),
        ]
    )
    weeks_later = F.col("weeks_later")
    snapshot_facts = (
        with_column_once(facts, "fact", F.struct("*"))
        .select("fact.*")
        .dropna(subset="sku")
        .withColumn(
            "weeks_later", F.explode(F.lit(list(range(1, _WEEKS_IN_WINDOW + 1))))
        )
        .withColumn("snapshot_date", F.date_add("week", 7 * weeks_later))
        .filter(F.col("event_inserted_at") < F.col("snapshot_date").cast("timestamp"))
    )
    return snapshot_facts.groupBy("snapshot_date", "sku").agg(
        try_sum_integers(
            F.zeroifnull(F.when(weeks_later == 1, F.col("quantity")))
        ).alias("units_7d"),
        try_sum_integers(F.zeroifnull("quantity")).alias("units_28d"),
        F.zeroifnull(F.sum("order_total")).alias("revenue_28d"),
        F.count_distinct("customer_id").alias("buyers_28d"),
        try_sum_integers(F.zeroifnull("quantity_produced")).alias("produced_28d"),
        F.avg("rate").alias("avg_defect_rate_28d"),
    )


def store_sku_features(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite only the snapshot partitions present in `features` and return the full table."""
    snapshots = checkpointed(features).withColumn(
        PARTITION_COLUMN, F.col("snapshot_date").cast("string")
    )
    with warehouse.update() as txn:
        txn.replace_parts(SKU_FEATURES, snapshots)
    return warehouse.read(SKU_FEATURES)


def customer_features(
    orders: DataFrame, cards: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each customer's recency, frequency, recent spend and top sport at `as_of`."""
    order_ts = F.col("order_ts")
    prior_orders = orders.dropna(subset="customer_id").filter(
        (order_ts < F.lit(as_of)) & (F.col("event_inserted_at") < F.lit(as_of))
    )
    is_recent = order_ts >= F.lit(as_of - timedelta(days=90))
    by_sport = (
        join_card_attributes(
            prior_orders.select("sku", "customer_id", order_ts, "order_total"),
            cards,
            "sport",
        )
        .groupBy("customer_id", "sport")
        .agg(
            F.max(order_ts).alias("latest"),
            F.count("*").alias("orders"),
            F.count_if(is_recent).alias("recent_orders"),
            F.sum(F.when(is_recent, F.col("order_total"))).alias("recent_revenue"),
        )
    )
    sport_sort_key = F.struct((-F.col("orders")).alias("rank"), "sport")
    return by_sport.groupBy("customer_id").agg(
        F.date_diff(F.lit(as_of.astimezone(UTC).date()), F.max("latest")).alias(
            "recency_days"
        ),
        F.sum("orders").alias("orders_total"),
        F.sum("recent_orders").alias("orders_90d"),
        F.zeroifnull(F.sum("recent_revenue")).alias("revenue_90d"),
        F.min(F.when(F.col("sport").isNotNull(), sport_sort_key))["sport"].alias(
            "top_sport"
        ),
    )
