"""Card catalog history: SCD Type 2 versions, as-of joins and late-arriving dimension entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.periods import MICROS_PER_SECOND, micros_between
from mintmart.models.marts import CARD_ATTRIBUTES
from mintmart.operators.as_of import as_of_join
from mintmart.operators.compare import union_all
from mintmart.operators.lookup import Dimension
from mintmart.operators.ordered import (
    slice_hot_keys,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)


def dim_card_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 card dimension, with one-based version numbers and validity intervals.

    An entry starts a new version unless its attributes match the previous entry's. Timestamp ties
    are broken by the highest event_id. valid_to is exclusive, and null for the current version.
    """
    keys, order_by = ["sku"], ["inserted_at"]
    inserted_at = F.col("inserted_at")
    card = F.col("card")
    deduplicated = (
        entries.dropna(subset=[*keys, *order_by])
        .withColumn("card", F.struct(*CARD_ATTRIBUTES))
        .groupBy(*keys, *order_by)
        .agg(F.max(F.struct("event_id", card))["card"].alias("card"))
    )
    with_previous = with_running_aggregates(
        slice_hot_keys(deduplicated, keys, order_by),
        keys,
        order_by,
        previous=max_before(F.struct(inserted_at, card)),
    )
    changes = with_previous.filter(~card.eqNullSafe(F.col("previous.card"))).drop(
        "previous"
    )
    versions = with_running_aggregates(
        changes,
        keys,
        order_by,
        earlier_versions=sum_before(F.lit(1)),
        valid_to=min_after(inserted_at),
    )
    return versions.select(
        "sku",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "card.*",
        inserted_at.alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def orders_with_card_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to the card version that was valid at order_ts.

    match_kind is 'in_force' for a regular match, 'late_card' if the order predates the card's first
    version (which is used as a fallback), or 'none' if there is no match.
    """
    attributes = ("version", "player_name", "team_name", "print_run")
    # Leave the first version's start null so that it also matches orders placed before it.
    start = F.when(F.col("version") > 1, F.col("valid_from")).alias("start")
    joined = as_of_join(
        orders.select("event_id", "order_id", "sku", "order_ts"),
        history.select("sku", start, "valid_from", *attributes),
        keys=["sku"],
        row_time="order_ts",
        mark_time="start",
    )
    card = F.col("previous")
    match_kind = (
        F.when(card.isNull(), "none")
        .when(F.col("order_ts") < card["valid_from"], "late_card")
        .otherwise("in_force")
    )
    return joined.select(
        "event_id",
        "order_id",
        "sku",
        "order_ts",
        match_kind.alias("match_kind"),
        *(card[name].alias(name) for name in attributes),
    )


def late_dimension_skus(
    entries: DataFrame, orders: DataFrame, batches: DataFrame
) -> DataFrame:
    """Find SKUs with orders or batches that predate the first catalog entry or have no entry."""
    required_columns = ["sku", "inserted_at"]
    first_entries = (
        entries.dropna(subset=required_columns)
        .groupBy("sku")
        .agg(F.min("inserted_at").alias("first_catalog_at"))
    )
    facts = union_all(
        [
            orders.select(*required_columns, F.lit(True).alias("is_order")),
            batches.select(*required_columns, F.lit(False).alias("is_order")),
        ]
    ).dropna(subset=required_columns)
    catalog_at = F.col("first_catalog_at")
    wait_seconds = (
        micros_between("first_fact_at", catalog_at).cast("decimal(19,0)")
        / MICROS_PER_SECOND
    )
    return (
        Dimension(first_entries, ["sku"])
        .enrich(facts)
        .filter(catalog_at.isNull() | (F.col("inserted_at") < catalog_at))
        .groupBy("sku", catalog_at)
        .agg(
            F.min("inserted_at").alias("first_fact_at"),
            F.count_if("is_order").alias("early_orders"),
            F.count_if(~F.col("is_order")).alias("early_batches"),
        )
        .withColumn("wait_seconds", F.floor(wait_seconds).cast("bigint"))
    )
