"""Row-by-row Python reference implementation of the ingestion rules, to verify the Spark jobs."""

import base64
import json
import re
from datetime import UTC, datetime
from decimal import Decimal

INVALID_JSON = object()
HEADERS = ("event_id", "source", "event_type", "inserted_at")


def parse_json(text):
    """Parse JSON without losing numeric precision, returning `INVALID_JSON` on failure."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def frozen(value):
    """Convert a JSON value to a hashable form that ignores formatting and key order."""
    if isinstance(value, dict):
        return frozenset((name, frozen(member)) for name, member in value.items())
    if isinstance(value, list):
        return tuple(map(frozen, value))
    return ("boolean", value) if isinstance(value, bool) else value


def with_frozen_payloads(rows):
    return [
        row | {"payload": row["payload"] and frozen(parse_json(row["payload"]))}
        for row in rows
    ]


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, default=float)
    )


def parse_timestamp(text):
    if not isinstance(text, str) or not re.match(r"\d{4}-\d\d-\d\d", text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def wrapper(body: bytes) -> str:
    return json.dumps({"_encoding": "base64", "data": base64.b64encode(body).decode()})


def segment(value):
    return re.sub("[/ ]", "_", (value or "").strip()) or "unknown"


def messages(deliveries):
    """Yield (delivery, position, body or None, headers) for each message."""
    for delivery in deliveries:
        raw_messages = (
            delivery["messages"]
            if delivery["messages"] is not None
            else delivery["records"]
        )
        for position, message in enumerate(raw_messages or []):
            message = message or {}
            header_lists = (
                (message.get("basic_properties") or {}).get("headers"),
                message.get("headers"),
            )
            headers = {
                h["name"]: h["value"]
                for header_list in header_lists
                for h in header_list or []
            }
            body = (message.get("body") or "").encode()
            if message.get("data") is not None:
                data = re.sub("[^A-Za-z0-9+/=]", "", message["data"])
                is_valid_base64 = re.fullmatch("([^=]{4})*([^=]{2}==|[^=]{3}=)?", data)
                body = base64.b64decode(data) if is_valid_base64 else None
            yield delivery, position, body, headers


def canonical_events(deliveries):
    """Yield the canonical record for each message, omitting event_id because it may be random."""
    fields = (
        "carried_id",
        "source",
        "event_type",
        "payload",
        "wrapped",
        "inserted_at",
        "ingested_at",
    )
    for delivery, position, body, headers in messages(deliveries):
        message_key = {"delivery_id": delivery["delivery_id"], "position": position}
        try:
            value = INVALID_JSON if body is None else parse_json(body.decode())
        except UnicodeDecodeError:
            value = INVALID_JSON
        is_wrapped = value is INVALID_JSON or value is None
        if body is None:
            yield message_key | dict.fromkeys(fields) | {"reject_reason": "bad_base64"}
        elif not (
            is_wrapped or isinstance(value, dict) or all(map(headers.get, HEADERS))
        ):
            yield message_key | dict.fromkeys(fields) | {"reject_reason": "not_object"}
        else:
            body_fields = value if isinstance(value, dict) else {}
            metadata = {
                name: as_text(headers.get(name) or body_fields.get(name) or None)
                for name in HEADERS
            }
            received_at = delivery["received_at"]
            values = (
                metadata["event_id"] or as_text(body_fields.get("id") or None),
                metadata["source"] or "unknown",
                metadata["event_type"] or "unknown",
                wrapper(body) if is_wrapped else body.decode(),
                is_wrapped,
                (
                    parse_timestamp(metadata["inserted_at"])
                    if metadata["inserted_at"]
                    else received_at
                ),
                received_at,
            )
            yield message_key | dict(zip(fields, values)) | {"reject_reason": None}


def document_events(documents):
    """Yield canonical records from broker JSON documents, as in `canonical_events`."""
    fields = (
        "carried_id source event_type payload wrapped inserted_at ingested_at".split()
    )

    def to_header_list(headers):
        return [
            {"name": name, "value": value} for name, value in (headers or {}).items()
        ]

    def is_object_or_null(value):
        return value is None or isinstance(value, dict)

    def parse_message(document, raw_message):
        properties = (
            raw_message.get("basicProperties")
            if isinstance(raw_message, dict)
            else INVALID_JSON
        )
        if not is_object_or_null(properties) or not isinstance(
            raw_message.get("data", ""), str
        ):
            return {"reject_reason": "bad_message"}
        property_headers = (properties or {}).get("headers")
        message_headers = raw_message.get("headers")
        if not (
            is_object_or_null(property_headers) and is_object_or_null(message_headers)
        ):
            return {"reject_reason": "bad_message"}
        body = raw_message.get("body", "")
        message = {
            "data": raw_message.get("data"),
            "body": "null" if body is None else as_text(body),
            "basic_properties": {"headers": to_header_list(property_headers)},
            "headers": to_header_list(message_headers),
        }
        return next(canonical_events([document | {"messages": [message]}]))

    for document in documents:
        row = {
            "delivery_id": document["delivery_id"],
            "position": None,
        } | dict.fromkeys(fields)
        value = parse_json(document["content"])
        raw_messages = (
            value.get("messages", value.get("Records", []))
            if isinstance(value, dict)
            else None
        )
        if not isinstance(raw_messages, list):
            yield row | {"reject_reason": "bad_document"}
            continue
        for position, raw_message in enumerate(raw_messages):
            yield row | parse_message(document, raw_message) | {"position": position}


def directory(record) -> str:
    return (
        f"source={segment(record['source'])}/type={segment(record['event_type'])}/"
        f"{record['ingested_at']:dt=%Y-%m-%d/hour=%H}"
    )


def records(content: str) -> list[dict | None]:
    """Parse a file into records with lowercase keys, with None for each malformed record."""
    if content.lstrip().startswith("["):
        values = parse_json(content)
        values = [INVALID_JSON] if values is INVALID_JSON else values
    else:
        values = [parse_json(line) for line in content.split("\n") if line.strip()]
    parsed_records = []
    for value in values:
        record = (
            {key.lower(): v for key, v in value.items()}
            if isinstance(value, dict)
            else None
        )
        inserted_at = (record or {}).get("inserted_at")
        has_invalid_timestamp = inserted_at is not None and not parse_timestamp(
            inserted_at
        )
        parsed_records.append(None if has_invalid_timestamp else record)
    return parsed_records


def expected_raw_rows(files):
    """Return the raw table rows expected from (object_key, content) files, with hashable payloads."""
    return [
        {
            "object_key": file["object_key"],
            **{
                name: as_text(record.get(name))
                for name in ("event_id", "source", "event_type")
            },
            "payload": frozen(record.get("payload")),
            "inserted_at": parse_timestamp(record.get("inserted_at")),
        }
        for file in files
        for record in records(file["content"])
        if record is not None
    ]
