"""Convert broker deliveries to canonical events using only narrow transformations (no shuffle)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_text import mark_numbers
from mintmart.functions.json_values import (
    wrap_base64,
    json_type,
    truthy_text_or_null,
    with_parsed_json,
)
from mintmart.functions.text import (
    UNKNOWN,
    decode_base64,
    encode_base64,
    last_index,
    non_empty,
)
from mintmart.functions.typed import instant, format_iso_timestamp
from mintmart.ingest.documents import unpack_documents

HEADERS = ("event_id", "source", "event_type", "inserted_at")


def unpack_deliveries(deliveries: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode message arrays, or JSON documents in `content`, into one row per message.

    With `keep_empty`, a delivery with no messages yields one row with a null position.
    """
    if "content" in deliveries.columns:
        has_message_or_fault = (
            F.col("position").isNotNull() | F.col("fault").isNotNull()
        )
        return unpack_documents(deliveries).filter(has_message_or_fault | keep_empty)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return deliveries.select(
        "delivery_id",
        "received_at",
        explode(F.coalesce("messages", "records")).alias("position", "message"),
        *(F.lit(None).cast("string").alias(name) for name in ("fault", "content")),
    )


def decode(deliveries: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per message with its binary `body` and merged headers as `header_<name>`.

    The body is null if `data` is not valid base64. Message-level headers override those in its basic
    properties.
    """
    messages = unpack_deliveries(deliveries, keep_empty)
    data, headers = F.col("_data"), F.col("_headers")
    text = F.coalesce("message.body", F.lit(""))
    header_lists = (
        F.coalesce(path, F.array())
        for path in ("message.basic_properties.headers", "message.headers")
    )
    derived_columns = {
        "_data": F.regexp_replace("message.data", "[^A-Za-z0-9+/=]", ""),
        "body": F.when(data.isNotNull(), decode_base64(data)).otherwise(
            text.cast("binary")
        ),
        "_headers": F.concat(*header_lists),
    }
    for name, value in derived_columns.items():
        messages = with_column_once(messages, name, value)
    merged_headers = {
        f"header_{name}": F.get(headers, last_index(headers["name"], name))["value"]
        for name in HEADERS
    }
    return messages.withColumns(merged_headers).drop("_data", "_headers")


def decoded_messages(deliveries: DataFrame) -> DataFrame:
    """Return each message's base64-encoded body, body length and four envelope headers."""
    return decode(deliveries).select(
        "delivery_id",
        "position",
        encode_base64(F.col("body")).alias("body_base64"),
        F.octet_length("body").alias("body_length"),
        *(f"header_{name}" for name in HEADERS),
    )


def canonicalize(deliveries: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return each message's canonical fields, `reject_reason` if any, and original `message`.

    Each field comes from its header, falling back to the payload and then a default. A non-JSON body
    is preserved in a base64 wrapper. `inserted_at` remains the unparsed string from the producer.
    """
    payload, body = F.col("_payload"), F.col("body")
    text = body.cast("string")
    headers = {name: non_empty(F.col(f"header_{name}")) for name in HEADERS}
    is_missing_header = F.concat(*headers.values()).isNull()
    # Original number formatting only matters when the payload is the fallback for a missing header.
    json_text = F.when(is_missing_header, mark_numbers(text)).otherwise(text)
    messages = decode(deliveries, keep_empty)
    messages = with_parsed_json(
        messages, "_payload", F.when(F.is_valid_utf8(body), json_text)
    )

    def resolve_field(name: str, fallback: Column) -> Column:
        return F.coalesce(
            headers[name], _extract_payload_field(payload, name), fallback
        )

    # The payload must be a JSON object to supply values for missing headers.
    reason = F.when(body.isNull(), "bad_base64").when(
        is_missing_header & (json_type(payload) != "object"), "not_object"
    )
    return messages.select(
        "delivery_id",
        "position",
        resolve_field("event_id", _extract_payload_field(payload, "id")).alias(
            "carried_id"
        ),
        resolve_field("source", F.lit(UNKNOWN)).alias("source"),
        resolve_field("event_type", F.lit(UNKNOWN)).alias("event_type"),
        F.when(payload.isNull(), wrap_base64(body)).otherwise(text).alias("payload"),
        payload.isNull().alias("wrapped"),
        resolve_field("inserted_at", format_iso_timestamp(F.col("received_at"))).alias(
            "inserted_at"
        ),
        F.col("received_at").alias("ingested_at"),
        F.coalesce("fault", reason).alias("reject_reason"),
        "message",
        "content",
    ).withColumn("event_id", F.coalesce("carried_id", F.uuid()))


def canonical_events(deliveries: DataFrame) -> DataFrame:
    """Return one canonical record per message; rejected rows keep only their key and reason."""
    events = canonicalize(deliveries).withColumn(
        "inserted_at", instant(F.col("inserted_at"))
    )
    is_accepted = F.col("reject_reason").isNull()
    fields = (
        "event_id",
        "carried_id",
        "source",
        "event_type",
        "payload",
        "wrapped",
        "inserted_at",
        "ingested_at",
    )
    return events.select(
        "delivery_id",
        "position",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in fields),
        "reject_reason",
    )


def preview(deliveries: DataFrame) -> DataFrame:
    """Return the expected ingestion counts per delivery without writing anything."""
    is_accepted = F.col("position").isNotNull() & F.col("reject_reason").isNull()
    return (
        canonicalize(deliveries, keep_empty=True)
        .groupBy("delivery_id")
        .agg(
            F.count("position").alias("message_count"),
            F.count_if(is_accepted).alias("record_count"),
            F.count("reject_reason").alias("rejected_count"),
            F.count_if(is_accepted & F.col("wrapped")).alias("wrapped_count"),
            F.count_if(is_accepted & F.col("carried_id").isNull()).alias(
                "generated_id_count"
            ),
        )
        .withColumn("no_messages", F.col("message_count") == 0)
    )


def _extract_payload_field(payload: Column, name: str) -> Column:
    """Extract a top-level field as a string, or null if it is missing or falsy."""
    return truthy_text_or_null(F.try_variant_get(payload, f"$.{name}", "variant"))
