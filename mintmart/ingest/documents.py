"""Extract messages from the JSON documents delivered by the broker.

Messages are read from the "messages" key, falling back to "Records". Each is parsed and validated
independently, so a malformed message does not affect the rest of the document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_text import (
    split_json_array,
    get_json_value_at,
    mark_numbers,
)
from mintmart.functions.json_values import truthy_text_or_null, with_parsed_json
from mintmart.functions.text import last_index

# Message fields that must be an object or null when present.
_OBJECT_PATHS = ("basicProperties", "basicProperties.headers", "headers")


def unpack_documents(documents: DataFrame) -> DataFrame:
    """Explode (delivery_id, received_at, content) into one row per `message` with its `position`.

    `fault` is 'bad_message' for a malformed element. A document that is not a JSON object, or whose
    message list is not an array, yields a single 'bad_document' row. Both keep the raw text in
    `content`. A valid document with no messages yields one row with a null position.
    """
    content = F.col("content")
    members = F.col("_members")
    messages_json = F.col("_listed")
    keys = F.map_keys(members)
    candidates = (
        F.when(
            F.array_contains(keys, key),
            get_json_value_at(content, last_index(keys, key)),
        )
        for key in ("messages", "Records")
    )
    parsed = with_parsed_json(documents, "_members", content, "map<string, string>")
    parsed = with_column_once(parsed, "_listed", F.coalesce(*candidates, F.lit("[]")))
    is_valid = members.isNotNull() & messages_json.startswith("[")
    parsed = with_column_once(parsed, "_unread", F.when(~is_valid, content))
    elements = parsed.select(
        "delivery_id",
        "received_at",
        "_unread",
        F.posexplode_outer(F.when(is_valid, split_json_array(messages_json))).alias(
            "position", "_text"
        ),
    )
    return _parse_messages(elements)


def _parse_messages(elements: DataFrame) -> DataFrame:
    text, keys = F.col("_text"), F.col("_names")
    elements = with_parsed_json(elements, "_sent", mark_numbers(text))
    elements = with_column_once(elements, "_names", F.json_object_keys(text))
    for key in ("data", "body"):
        raw_value = F.when(
            F.array_contains(keys, key), get_json_value_at(text, last_index(keys, key))
        )
        elements = with_column_once(elements, f"_{key}", raw_value)

    def get_field(path: str, as_type: str = "variant") -> Column:
        return F.try_variant_get("_sent", f"$.{path}", as_type)

    def parse_headers(path: str) -> Column:
        raw_headers = get_field(path, "map<string, variant>")
        headers = F.transform_values(
            raw_headers, lambda _, value: truthy_text_or_null(value)
        )
        return F.map_entries(headers).cast("array<struct<name: string, value: string>>")

    def is_non_string(key: str) -> Column:
        return ~F.col(f"_{key}").startswith('"')

    is_malformed = ~text.startswith("{") | is_non_string("data")
    for path in _OBJECT_PATHS:
        is_malformed |= ~F.schema_of_variant(get_field(path)).rlike("^(OBJECT|VOID)")
    fault = F.when(F.col("_unread").isNotNull(), "bad_document").when(
        is_malformed, "bad_message"
    )
    body = F.when(is_non_string("body"), F.col("_body")).otherwise(
        get_field("body", "string")
    )
    message = F.struct(
        get_field("data", "string").alias("data"),
        body.alias("body"),
        F.struct(parse_headers("basicProperties.headers").alias("headers")).alias(
            "basic_properties"
        ),
        parse_headers("headers").alias("headers"),
    )
    validated = with_column_once(elements, "fault", fault)
    return with_column_once(
        validated, "message", F.when(F.col("fault").isNull(), message)
    ).select(
        "delivery_id",
        "received_at",
        "position",
        "message",
        "fault",
        F.coalesce("_unread", text).alias("content"),
    )
