"""Derived order models: current state, exact decimal amounts and decoded Protobuf payloads."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_values import with_json_fields
from mintmart.functions.protobuf import Message, from_proto3
from mintmart.functions.text import decode_base64
from mintmart.functions.typed import exact_scaled_decimal, instant, scaled_decimal
from mintmart.models.marts import fct_orders
from mintmart.models.staging import ORDERS, Field
from mintmart.operators.latest import RecencyOrder, latest_per_key
from mintmart.operators.lookup import KeyFilter

ORDER_MESSAGE: Message = {
    1: ("order_id", "string"),
    2: ("order_ts", "string"),
    3: ("customer_id", "string"),
    4: ("sku", "string"),
    5: ("quantity", "int64"),
    6: ("price", {1: ("units", "int64"), 2: ("scale", "int32")}),
    7: ("status", "string"),
}


def latest_state(orders: DataFrame) -> DataFrame:
    """Return one row per order_id from its latest staged event, with the order's event count."""
    events = (
        fct_orders(orders, keep=["event_id"])
        .drop("unit_price")
        .dropna(subset="order_id")
    )
    latest_orders = latest_per_key(
        events,
        ["order_id"],
        RecencyOrder("event_inserted_at", ("event_id",)),
        count_as="event_count",
    )
    return latest_orders.select(
        "order_id", *(name for name in latest_orders.columns if name != "order_id")
    )


def select_decimal_amounts(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select unit price and order total as decimals, so their sums are independent of row order."""
    units = F.col("price_units").cast("decimal(19,0)")
    scale = F.col("price_scale")
    total_units = units * F.col("quantity").cast("decimal(19,0)")
    return orders.select(
        "event_id",
        "order_id",
        "quantity",
        exact_scaled_decimal(units, scale).alias("unit_price"),
        exact_scaled_decimal(total_units, scale).alias("order_total"),
        *keep,
    )


def parse_protobuf_orders(raw: DataFrame) -> DataFrame:
    """Decode base64-wrapped Protobuf orders. Undecodable ones keep event_id, with null fields."""
    # A JSON key is either literal or Unicode-escaped, so a substring prefilter avoids shuffling
    # and parsing most events.
    payload = F.col("payload")
    order_events = ORDERS.events(raw)
    is_candidate = payload.contains("_encoding") | payload.contains("\\u")
    candidate_copies = KeyFilter(
        order_events.filter(is_candidate), ["event_id"]
    ).narrow(order_events)
    latest_candidates = ORDERS.latest(candidate_copies).filter(is_candidate)
    encoded_orders = with_json_fields(
        latest_candidates, "wrapper", payload, ["_encoding", "data"]
    ).filter(F.col("wrapper._encoding") == "base64")
    order = F.col("order")
    fields = (value.alias(name) for name, value in _staging_columns(order).items())
    return (
        _with_decoded_order(encoded_orders, F.col("wrapper.data"))
        .select("event_id", order.isNotNull().alias("decoded"), *fields)
        .withColumnRenamed("price_amount", "unit_price")
    )


def with_recovered(raw: DataFrame) -> DataFrame:
    """Build the order fact by event_id, with Protobuf orders decoded and flagged as `recovered`.

    In `fct_orders` those orders have null fields, so their revenue is missing from every report.
    """
    wrapper_fields = {"encoding": Field("_encoding"), "data": Field("data")}
    staged = replace(ORDERS, columns={**ORDERS.columns, **wrapper_fields}).build(raw)
    is_encoded = F.col("encoding") == "base64"
    order = F.col("order")
    merged_columns = {
        name: F.when(is_encoded, value).otherwise(F.col(name))
        for name, value in _staging_columns(order).items()
    }
    decoded = _with_decoded_order(staged, F.when(is_encoded, F.col("data")))
    all_orders = decoded.withColumns(merged_columns | {"recovered": order.isNotNull()})
    return fct_orders(all_orders, keep=["event_id", "recovered"])


def _with_decoded_order(df: DataFrame, base64_data: Column) -> DataFrame:
    return with_column_once(
        df, "order", from_proto3(decode_base64(base64_data), ORDER_MESSAGE)
    )


def _staging_columns(order: Column) -> dict[str, Column]:
    return {
        "order_id": order["order_id"],
        "order_ts": instant(order["order_ts"]),
        "customer_id": order["customer_id"],
        "sku": order["sku"],
        "quantity": order["quantity"],
        "price_amount": scaled_decimal(
            order["price"]["units"], order["price"]["scale"]
        ),
        "status": order["status"],
    }
