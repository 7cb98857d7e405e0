"""Synthetic edge-case rows for the tests. Many are intentionally malformed."""

import json
import math

from tests.support import at, batch, card, event, message, order

_ALL_HEADERS = {
    "event_id": "with-headers",
    "source": "relay",
    "event_type": "OrderCreated",
    "inserted_at": "2024-06-30T10:00:00Z",
}

_RAW_EVENTS = [
    # Duplicates: later, null and tied timestamps, identical payloads, and a different event type.
    order("copied", "2024-03-10T10:00:00", quantity=1),
    order("copied", "2024-05-10T10:00:00", quantity=2, sku="sku-2"),
    order("copied", "2024-02-10T10:00:00", quantity=3),
    order("undated", None, quantity=4),
    order("undated", "2024-06-10T10:00:00", quantity=5),
    order("tied", "2024-04-01T00:00:00", quantity=6),
    order("tied", "2024-04-01T00:00:00", quantity=7),
    order("two-sources", "2024-04-02T00:00:00", source=None),
    order("two-sources", "2024-04-02T00:00:00", source="é"),
    order("two-sources", "2024-04-02T00:00:00", source="z"),
    batch("copied", "2024-03-10T10:00:00"),
    order("", "2024-03-11T10:00:00", order_id="", customer_id="", sku="", status=""),
    event("empty-type", "", "2024-03-11T10:00:00", {}),
    # Parsing boundary cases, both valid and invalid.
    order(
        "fraction",
        "2024-03-12T10:00:00",
        quantity="-0.5",
        price={"units": 2.5, "scale": "0"},
    ),
    order("too-big", "2024-03-12T10:00:00", quantity=2**63),
    order("boolean", "2024-03-12T10:00:00", quantity=True, status=True, customer_id=17),
    order("odd-scales", "2024-03-12T10:00:00", price={"units": 5, "scale": -2}),
    order("fine-scale", "2024-03-12T10:00:00", price={"units": 5, "scale": 10}),
    order("price-text", "2024-03-12T10:00:00", price='{"units": 1, "scale": 0}'),
    order("offset", "2024-03-31T23:00:00", order_ts="2024-04-01T01:30:00+05:30"),
    order(
        "no-such-day", "2024-03-12T10:00:00", order_id="mended", order_ts="2024-02-30"
    ),
    order("mend-same-time", "2024-03-12T10:00:00", order_id="mended"),
    order("mend-b", "2024-03-13T10:00:00", order_id="mended"),
    order("mend-a", "2024-03-13T10:00:00", order_id="mended"),
    batch(
        "whole-loss",
        "2024-03-12T10:00:00",
        defect_rate_estimate={"units": 10**6, "scale": 6},
    ),
    batch(
        "late-evening",
        "2024-03-12T10:00:00",
        production_date="2024-03-12T23:30:00-05:00",
    ),
    event("cut", "OrderCreated", "2024-03-12T10:00:00", '{"order_id": "cut", "sku"'),
    event(
        "trailing",
        "OrderCreated",
        "2024-03-12T10:00:00",
        '{"order_id": "trailing"} more',
    ),
    event(
        "in-array", "OrderCreated", "2024-03-12T10:00:00", '[{"order_id": "in-array"}]'
    ),
    event("no-fields", "OrderCreated", "2024-03-12T10:00:00", "{}"),
    # A card that changes and then reverts, with one late-arriving event and two tied timestamps.
    card("entry-1", "2024-03-01T00:00:00"),
    card("entry-2", "2024-05-01T00:00:00"),
    card("entry-3", "2024-02-01T00:00:00", team_name=None),
    card("entry-4", "2024-03-10T10:00:00", team_name="Team Two"),
    card("entry-5", "2024-03-10T10:00:00", team_name="Team Three"),
    card("entry-6", "2024-06-01T00:00:00"),
    # The latest duplicate has a different SKU, so deduplication removes the original SKU.
    card("moved", "2024-03-02T00:00:00", sku="sku-gone"),
    card("moved", "2024-05-02T00:00:00", sku="sku-2", sport="soccer"),
    order("for-gone", "2024-03-03T00:00:00", sku="sku-gone"),
    # Duplicates with semantically equal JSON payloads, and with similar but unequal ones.
    event(
        "same",
        "Note",
        "2024-03-04T00:00:00",
        '{"a": 100, "b": {"c": "é", "d": [1.50]}}',
    ),
    event(
        "same",
        "Note",
        "2024-03-05T00:00:00",
        '{"b":{"d":[15e-1],"c":"\\u00e9"},"a":1e2,"source":1}',
    ),
    event("differs", "Note", "2024-03-04T00:00:00", '{"a": 1, "b": {"source": 1}}'),
    event("differs", "Note", "2024-03-04T00:00:00", '{"a": "1", "b": {"source": 1}}'),
    event("differs", None, "2024-03-04T00:00:00", '{"a": 1, "b": {"source": 2}}'),
    event("differs", "Note", "2024-03-04T00:00:00", None),
    event("differs", "Note", "2024-03-04T00:00:00", "null"),
    event(
        "deep",
        "Note",
        None,
        '{"a.b": 1, "a": {"b": 2, "": {"c": {"d": null}}}, "e": [{"f": 1}]}',
    ),
]

_MESSAGES = [
    None,
    message(),
    message(body="not json"),
    message(body="null", **_ALL_HEADERS),
    message(body="[1, 2]", **_ALL_HEADERS),
    message(body="[1, 2]", **_ALL_HEADERS | {"source": ""}),
    message(body='{"event_id": "a"} and more'),
    message(
        body='{"event_id": "first", "event_id": "last",\r\n "source": "multi line"}'
    ),
    message(
        body={
            "event_id": 0,
            "id": 12,
            "source": [],
            "event_type": {},
            "inserted_at": False,
        }
    ),
    message(
        body={"event_id": "0", "source": True, "event_type": "a/b c", "inserted_at": 5}
    ),
    message(body={"event_id": "ignored"}, data=b'{"event_id": "from-data"}'),
    message(
        body={"id": "p"}, basic={"source": "below", "event_id": "below"}, event_id=None
    ),
    message(
        body={"id": "q"},
        basic={"source": "below"},
        source=" 100% =:?# ",
        Event_Type="x",
    ),
    message(data=b"\xff\xfe", event_id="binary", inserted_at="2024-06-31"),
    message(data="e30=\n!!", event_id="stray-characters"),
    message(data="e30"),
    message(data="e3=0"),
    message(data="e===", **_ALL_HEADERS),
    message(data="", event_id="empty-data"),
]


def _make_record_json(**overrides) -> str:
    defaults = {
        "event_id": "landed",
        "source": "shop-web",
        "event_type": "OrderCreated",
        "payload": {"sku": "sku-1"},
        "inserted_at": "2024-07-01T09:00:00Z",
        "ingested_at": "2024-07-01T09:30:00Z",
    }
    return json.dumps(defaults | overrides)


_FOLDER = "raw/events/source=shop-web/type=OrderCreated/dt=2024-07-01/hour=09"
_DUPLICATE_KEYS_JSON = '{"event_id": "first", "EVENT_ID": "last", "Source": "a", "source": null, "payload": "{}"}'

_BRONZE_FILES = [
    (f"{_FOLDER}/blank.json", at("2024-07-01T10:00:00"), " \r\n\n"),
    (f"{_FOLDER}/no-elements.json", at("2024-07-01T10:00:00"), " [ ] "),
    (
        f"{_FOLDER}/mixed.json",
        at("2024-07-02T00:00:00"),
        f'\n[{_DUPLICATE_KEYS_JSON},\n 7, null, "{{}}", [{{}}]]',
    ),
    (
        f"{_FOLDER}/two-arrays.json",
        at("2024-07-01T10:00:00"),
        f"[{_make_record_json()}]\n[{_make_record_json()}]",
    ),
    (
        f"{_FOLDER}/_hidden.json",
        at("2024-07-01T10:00:00"),
        f"{_DUPLICATE_KEYS_JSON}\r\n[1]\nnull\n{{}} {{}}\n{{}}",
    ),
    (
        f"{_FOLDER}/times.json",
        at("2024-07-01T10:00:00"),
        _make_record_json(inserted_at=20240701),
    ),
    (
        f"{_FOLDER}/far.json",
        at("2024-07-01T10:00:00"),
        _make_record_json(ingested_at="2024-07-01T09:30+02"),
    ),
    (
        f"{_FOLDER}/nested/too-deep.json",
        at("2024-06-03T00:00:00"),
        _make_record_json(source=None),
    ),
    (
        "../up:there/100%.json",
        at("2024-04-04T00:00:00"),
        _make_record_json(payload=1.25),
    ),
    ("top-level.json", at("2024-08-01T00:00:00"), _make_record_json(event_id=42)),
]

EDGE_CASE_ROWS = {
    "raw_events": _RAW_EVENTS,
    "broker_batches": [
        (-1, at("2024-07-01T23:59:59.999999"), _MESSAGES, None),
        (-2, at("2024-07-01T10:00:00"), [], _MESSAGES),
        (-3, at("2024-07-01T10:00:00"), None, _MESSAGES[2:4]),
        (-4, at("2024-07-01T10:00:00"), None, None),
    ],
    "bronze_files": _BRONZE_FILES,
    "event_journal": [
        (-1, "broken", "OrderCreated", '{"sku": "é', at("2024-01-08T00:00:00")),
        (-2, "json-null", None, " null", at("2024-01-14T23:59:59.999999")),
        (-3, "two-lines", " Odd/Type ", '{"a":\n 1e400}', at("2024-01-15T00:00:00")),
        (
            -4,
            "archived-twice",
            "OrderCreated",
            '{"copy": 1}',
            at("2024-01-15T00:00:00"),
        ),
        (
            -5,
            "archived-twice",
            "OrderCreated",
            '{"copy": 2}',
            at("2024-01-15T00:00:00"),
        ),
        (-6, "archived-undated", "OrderCreated", "", None),
        (
            -7,
            "same",
            "Note",
            '{"b": {"c": "é", "d": [1.5]}, "a": 100.0}',
            at("2024-03-04"),
        ),
        (-8, "differs", "Note", '{"a": 2}', at("2024-03-04")),
    ],
    "consumer_metrics": [
        ("edge", "Errors", at("2024-07-01T10:04:59.999999"), 1.0),
        ("edge", "Errors", at("2024-07-01T10:05:00"), 2.0),
        ("edge", "Errors", at("2024-07-01T10:10:00"), math.nan),
        ("edge", "Errors", at("2024-07-01T10:15:00"), 1.0),
        ("edge", "Throttles", at("2024-07-01T10:00:00"), math.inf),
        ("edge", "errors", at("2024-07-01T11:00:00"), 1.0),
        ("edge", "Duration", at("2024-07-01T10:00:00"), 25_000.0),
        ("edge", "Duration", at("2024-07-01T10:05:00"), 25_000.5),
        ("edge", "Duration", at("2024-07-01T10:05:00"), -math.inf),
    ],
    "task_attempts": [
        (-1, "dag", "task", "run", None, None, "failed", None, "🎁" * 500),
        (-2, "dag", "task", "run", None, None, "failed", None, "🎁" * 501),
        (-3, None, None, None, None, None, "Failed", None, "not alerted"),
    ],
}

# Synthetic broker documents, some intentionally malformed.
_DOCUMENTS = [
    '{"messages": null, "Records": [{}]}',
    '{"messages": "[{}]"}',
    '{"messages": 1, "MESSAGES": 2, "messages": [null, {"data": null}, {"headers": []}, {}]}',
    '{"Records": [{"body": null}, {"body": {"id": 7.5}}, {"basicProperties": {"headers": 0}}]}',
    '{"Records": [{"basicProperties": {"headers": {"source": "a"}}, "headers": {"source": 0.0}}]}',
    '{"Records": [{"body": %s, "headers": {"event_id": true}}]}'
    % ('{"a":' * 30 + "1" + "}" * 30),
    '{"messages": []} and more',
    "[]",
    "{}",
]
EDGE_CASE_ROWS["broker_documents"] = [
    (-index, at("2024-07-01"), content)
    for index, content in enumerate(_DOCUMENTS, start=1)
]
