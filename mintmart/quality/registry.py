"""Validate payloads against the schema registry to detect schema drift and violations."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_values import json_type, with_parsed_json
from mintmart.ingest.messages import canonicalize
from mintmart.operators.lookup import Dimension

_FIELD_KEY_COLUMNS = ["event_type", "field_path", "json_type"]
_JSON_OBJECT_SCHEMA = "map<string, variant>"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "number",
}


def fields_in_use(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """List every field path and JSON type in payload objects, and whether it is declared.

    Nested fields are included. Payloads with the same schema have the same paths, so they are
    aggregated by schema first, and paths are extracted from one sample payload per schema.
    """
    value = F.col("value")
    payloads = with_parsed_json(raw, "value", F.col("payload"))
    schemas = (
        with_column_once(payloads, "structure", F.schema_of_variant(value))
        .filter(F.col("structure").startswith("OBJECT"))
        .groupBy("event_type", F.sha2("structure", 256).alias("structure"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
            F.any_value("payload").alias("payload"),
        )
    )
    paths_udf = F.arrow_udf(
        _extract_paths_batch, "array<struct<field_path: string, json_type: string>>"
    )
    paths = schemas.select("*", F.inline(paths_udf("payload")))
    observed = paths.groupBy(*_FIELD_KEY_COLUMNS).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    declared = registry.select(
        *_FIELD_KEY_COLUMNS, F.lit(True).alias("declared")
    ).distinct()
    return observed.join(declared, _FIELD_KEY_COLUMNS, "left").fillna(
        {"declared": False}
    )


def violations(
    events: DataFrame, registry: DataFrame, keep: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return one row per event and declared field that violates the registered schema.

    The violation is 'missing' for an absent or null required field, or 'wrong_type' for a type
    mismatch. Undeclared fields and event types pass, so producers may add fields freely. `keep`
    lists the columns that identify an event in the result.
    """
    registry = registry.withColumn("steps", F.split("field_path", r"\."))
    max_depth = registry.agg(F.max(F.size("steps"))).first()[0] or 1
    rule = F.struct("field_path", "steps", "json_type", "is_required")
    # The registry is hand-maintained and does not grow with event volume, so the lists stay small.
    rules = registry.groupBy("event_type").agg(F.collect_list(rule).alias("rules"))
    joined = Dimension(rules, ["event_type"]).enrich(
        events.select("event_type", *keep, "payload")
    )
    parsed = with_parsed_json(joined.dropna(subset="rules"), "value", F.col("payload"))
    checks = with_column_once(
        parsed, "members", F.col("value").try_cast(_JSON_OBJECT_SCHEMA)
    ).select("event_type", *keep, "members", F.inline("rules"))

    actual_type = F.col("found_type")
    is_missing = F.coalesce(actual_type == "null", F.lit(True))
    violation = F.when(is_missing & F.col("is_required"), "missing").when(
        ~is_missing & (actual_type != F.col("json_type")), "wrong_type"
    )
    checks = with_column_once(
        checks, "found", _resolve_path(F.col("members"), F.col("steps"), max_depth)
    )
    return (
        with_column_once(checks, "found_type", json_type(F.col("found")))
        .withColumns(
            {"violation": violation, "found_type": F.when(~is_missing, actual_type)}
        )
        .dropna(subset="violation")
        .select("event_type", *keep, "field_path", "violation", "found_type")
    )


def incoming_violations(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize schema violations per producer and field in deliveries not yet ingested.

    Rejected messages and non-JSON bodies are excluded; the ingest preview covers them.
    """
    messages = canonicalize(deliveries).filter(
        F.col("reject_reason").isNull() & ~F.col("wrapped")
    )
    return (
        violations(messages, registry, keep=["source", "ingested_at"])
        .groupBy("source", "event_type", "field_path", "violation", "found_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("ingested_at").alias("first_received_at"),
            F.max("ingested_at").alias("last_received_at"),
        )
    )


def _extract_paths_batch(payloads: pa.Array) -> pa.Array:
    item_type = pa.struct({"field_path": pa.string(), "json_type": pa.string()})
    return pa.array(
        [_extract_paths(payload.as_py()) for payload in payloads], pa.list_(item_type)
    )


def _extract_paths(payload: str) -> list[tuple[bytes, str]]:
    """Return each field path in a JSON object with its type.

    {"a.b": 1} and {"a": {"b": 1}} both produce the path `a.b`.
    """
    paths = set()
    stack = [("", json.loads(payload, parse_int=float))]
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            path = prefix + name
            paths.add(
                (path.encode(errors="replace"), _JSON_TYPES.get(type(value), "null"))
            )
            if isinstance(value, dict):
                stack.append((f"{path}.", value))
    return list(paths)


def _resolve_path(fields: Column, segments: Column, max_depth: int) -> Column:
    """Return the value at a nested path of up to `max_depth` segments.

    The result is null if a field is missing or an intermediate value is not an object.
    """
    value = F.try_element_at(fields, segments[0])
    resolved = F.when(F.size(segments) == 1, value)
    for index in range(1, max_depth):
        value = F.try_element_at(
            value.try_cast(_JSON_OBJECT_SCHEMA), F.get(segments, index)
        )
        resolved = resolved.when(F.size(segments) == index + 1, value)
    return resolved
