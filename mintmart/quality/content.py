"""Compare JSON payloads by value, ignoring differences in serialization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_text import normalize_numbers
from mintmart.functions.json_values import is_json_null, with_parsed_json
from mintmart.models.staging import ENVELOPE_COLUMNS
from mintmart.operators.lookup import KeyFilter


def find_conflicting_duplicates(events: DataFrame) -> DataFrame:
    """Return all rows for event ids whose duplicates differ in event type or payload text.

    Adds `content`, a digest of the canonical JSON payload, excluding the envelope fields that one
    producer repeats in it. Nearly all events are unique or exact duplicates; comparing text hashes
    filters those out, so only the few remaining payloads are parsed.
    """
    events = events.dropna(subset="event_id")
    hashes = [F.xxhash64("event_type"), F.xxhash64("payload")]
    has_conflict = F.greatest(
        *(F.min(hash_col) != F.max(hash_col) for hash_col in hashes)
    )
    candidate_ids = (
        events.groupBy("event_id").agg(has_conflict.alias("differs")).filter("differs")
    )
    return _with_content_digest(KeyFilter(candidate_ids, ["event_id"]).narrow(events))


def _with_content_digest(events: DataFrame) -> DataFrame:
    payload, value = F.col("payload"), F.col("_value")
    # A variant sorts object keys and normalizes string escapes.
    fields = value.try_cast("map<string, variant>")
    data_fields = F.map_filter(fields, lambda name, _: ~name.isin(*ENVELOPE_COLUMNS))
    parsed = with_parsed_json(events, "_valid", payload, "string")
    normalized = F.when(
        F.col("_valid").isNotNull(), F.try_parse_json(normalize_numbers(payload))
    )
    canonical_text = F.coalesce(
        F.to_json(data_fields),
        F.to_json(value),
        F.when(is_json_null(payload), "null"),
        payload,
    )
    digest = F.sha2(canonical_text, 256).alias("content")
    return with_column_once(parsed, "_value", normalized).select(
        *events.columns, digest
    )
