"""Test data quality checks and reports with no SQL equivalent, and their threshold boundaries."""

from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from mintmart.models.graph import Models
from mintmart.quality import data_tests, quarantine, queries
from mintmart.quality.anomalies import find_volume_anomalies
from mintmart.quality.checks import health_summary
from mintmart.quality.data_tests import DataTest
from mintmart.quality.freshness import source_freshness
from mintmart.quality.rules import (
    NON_NEGATIVE,
    NOT_NULL,
    AcceptedValues,
    Relationship,
    Unique,
)
from mintmart.session import create_literal_df
from mintmart.thresholds import HealthThresholds
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    batch,
    card,
    column,
    to_dicts,
    event,
    make_input_df,
    order,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    Decimal: "number",
}


def iter_json_paths(value: dict, prefix: str = ""):
    for name, member in value.items():
        yield prefix + name, JSON_TYPES.get(type(member), "null")
        if isinstance(member, dict):
            yield from iter_json_paths(member, f"{prefix}{name}.")


def canonicalize_payload(payload: str | None) -> tuple:
    value = by_hand.parse_json(payload)
    if isinstance(value, dict):
        value = {
            name: member
            for name, member in value.items()
            if name not in by_hand.HEADERS
        }
    return (
        ("text", payload)
        if value is by_hand.INVALID_JSON
        else ("json", by_hand.frozen(value))
    )


def test_reconcile_changed_payloads(spark, folder, table):
    journal = defaultdict(list)
    raw = defaultdict(list)
    for name, payloads_by_key in (("event_journal", journal), ("raw_events", raw)):
        for row in table(name):
            payloads_by_key[row["event_type"], row["event_id"]].append(
                canonicalize_payload(row["payload"])
            )
    expected = [
        {
            "event_type": key[0],
            "event_id": key[1],
            "journal_copies": len(journal_payloads),
            "raw_copies": len(raw[key]),
            "unmatched_payloads": len(set(journal_payloads) - set(raw[key])),
        }
        for key, journal_payloads in journal.items()
        if raw[key] and set(journal_payloads) - set(raw[key])
    ]
    assert_same_rows(queries.reconcile_changed_payloads(spark, folder), expected)
    assert "differs" in column(expected, "event_id")


def test_landing_latency(spark, folder, table):
    groups = defaultdict(list)
    for file in table("bronze_files"):
        for record in by_hand.records(file["content"]):
            if record is not None:
                timestamps = [
                    by_hand.parse_timestamp(record.get(name))
                    for name in ("inserted_at", "ingested_at")
                ]
                group_key = (
                    by_hand.as_text(record.get("source")),
                    file["landed_at"].date(),
                )
                groups[group_key].append([*timestamps, file["landed_at"]])
    expected = []
    for (source, day), records in groups.items():
        row = {"source": source, "landed_date": day, "records": len(records)}
        for index, stage in enumerate(("queue", "write")):
            intervals = (timestamps[index : index + 2] for timestamps in records)
            latencies = [
                (end - start).total_seconds()
                for start, end in intervals
                if start and end
            ]
            row[f"mean_{stage}_seconds"] = fmean(latencies) if latencies else None
            row[f"max_{stage}_seconds"] = max(latencies, default=None)
        expected.append(row)
    assert_same_rows(queries.bronze_landing_latency(spark, folder), expected)


def test_reports_conflicting_duplicates(spark, folder, table):
    events_by_id = defaultdict(list)
    for row in table("raw_events"):
        events_by_id[row["event_id"]].append(
            (row["event_type"], canonicalize_payload(row["payload"]))
        )
    expected = []
    for event_id, events in events_by_id.items():
        type_count, content_count = (len(set(values)) for values in zip(*events))
        if event_id is not None and max(type_count, content_count) > 1:
            expected.append(
                {
                    "event_id": event_id,
                    "copies": len(events),
                    "type_count": type_count,
                    "content_count": content_count,
                }
            )
    assert_same_rows(queries.conflicting_event_copies(spark, folder), expected)


def test_payload_schema_report(spark, folder, table):
    declared_fields = {
        (r["event_type"], r["field_path"], r["json_type"])
        for r in table("payload_fields")
    }
    timestamps_by_field = defaultdict(list)
    for row in table("raw_events"):
        payload = by_hand.parse_json(row["payload"])
        for path, json_type in (
            set(iter_json_paths(payload)) if isinstance(payload, dict) else ()
        ):
            timestamps_by_field[row["event_type"], path, json_type].append(
                row["inserted_at"]
            )
    expected = [
        dict(zip(("event_type", "field_path", "json_type"), field))
        | {
            "row_count": len(timestamps),
            "first_seen": min(filter(None, timestamps), default=None),
            "last_seen": max(filter(None, timestamps), default=None),
            "declared": field in declared_fields,
        }
        for field, timestamps in timestamps_by_field.items()
    ]
    assert_same_rows(queries.payload_schema_report(spark, folder), expected)


def test_incoming_schema_violations(spark, folder, table):
    expected = Counter()
    registry = table("payload_fields")
    for row in by_hand.canonical_events(table("broker_batches")):
        if row["reject_reason"] or row["wrapped"]:
            continue
        payload = by_hand.parse_json(row["payload"])
        types_by_path = (
            dict(iter_json_paths(payload)) if isinstance(payload, dict) else {}
        )
        for rule in (
            rule for rule in registry if rule["event_type"] == row["event_type"]
        ):
            json_type = types_by_path.get(rule["field_path"], "null")
            group_key = (row["source"], row["event_type"], rule["field_path"])
            if json_type == "null" and rule["is_required"]:
                expected[*group_key, "missing", None] += 1
            elif json_type not in ("null", rule["json_type"]):
                expected[*group_key, "wrong_type", json_type] += 1
    actual = to_dicts(queries.incoming_schema_violations(spark, folder))
    assert {tuple(row.values())[:5]: row["messages"] for row in actual} == expected


def test_any_rule_applies_to_any_model_and_column(spark):
    rows = [
        card("c1", None, print_run=-1),
        card("c2", None, sku="sku-2", sport=None),
        batch("b", None),
    ]
    tests = [
        DataTest("dim_card", "print_run", NON_NEGATIVE),
        DataTest("dim_card", "sport", NOT_NULL),
        DataTest("dim_card", "team_name", Unique()),
        DataTest("dim_card", "sport", AcceptedValues(("hockey",))),
        DataTest("dim_card", "sku", Relationship("fct_batch_performance", "sku")),
        DataTest("fct_orders", "sku", NOT_NULL),
    ]
    report = to_dicts(
        data_tests.report(Models(make_input_df(spark, "raw_events", rows)), tests)
    )
    assert {(row["column_name"], row["test"]): row["failures"] for row in report} == {
        ("print_run", "non_negative"): 1,
        ("sport", "not_null"): 1,
        ("team_name", "unique"): 1,
        ("sport", "accepted_values"): 0,
        ("sku", "relationships"): 1,
        ("sku", "not_null"): 0,
    }


def test_freshness_status_changes_just_after_each_threshold(spark):
    raw_df = make_input_df(
        spark, "raw_events", [order("a", "2024-01-01T00:00:00"), order("b", None)]
    )
    check_times = [
        "2023-12-31",
        "2024-01-02",
        "2024-01-02T00:00:00.000001",
        "2024-01-03",
        "2024-01-03T00:00:00.000001",
    ]
    statuses = column(source_freshness(raw_df, list(map(at, check_times))), "status")
    assert statuses == ["pass", "pass", "warn", "warn", "error"]
    strict = HealthThresholds(warn_after_hours=1, error_after_hours=2)
    assert column(source_freshness(raw_df, [at("2024-01-02")], strict), "status") == [
        "error"
    ]


def test_empty_raw_table_is_stale_but_has_no_violations(spark):
    raw_df = make_input_df(spark, "raw_events", [])
    now = at("2024-01-01")
    assert column(source_freshness(raw_df, [now]), "status") == ["error"]
    (summary,) = to_dicts(health_summary(Models(raw_df), now))
    assert list(summary.values()) == [0, 0, 0, None, None, False, 0]


def test_volume_anomalies_use_custom_column_and_thresholds(spark):
    daily_counts = {"2024-01-01": 1, "2024-01-02": 10, "2024-01-03": 12, None: 50}
    df = create_literal_df(
        spark,
        [(at(day),) for day, n in daily_counts.items() for _ in range(n)],
        "seen timestamp",
    )
    anomalies_df = find_volume_anomalies(
        df, "seen", HealthThresholds(max_deviation=0.2, lookback_days=1)
    )
    assert column(anomalies_df, "event_count") == [10]


def test_rejects_invalid_thresholds():
    with pytest.raises(ValueError):
        HealthThresholds(warn_after_hours=49)
    with pytest.raises(ValueError):
        HealthThresholds(lookback_days=0)


def test_splits_events_into_valid_and_quarantined(spark, warehouse):
    time = "2024-01-01T00:00:00"
    valid = [
        order("negative", time, quantity="-1", status="?"),
        event("bare", "OrderCreated", time, {}),
    ]
    invalid = [order("bad", time, quantity="two", price={"units": "x"})] * 2
    rows = [*valid, *invalid, event("not modelled", "Note", None, None)]
    quarantined_df = quarantine.split_events(
        make_input_df(spark, "raw_events", rows), warehouse
    )
    assert column(quarantined_df, "bad_field") == ["quantity", "quantity"]
    assert_same_rows(
        warehouse.read(quarantine.VALID_EVENTS),
        make_input_df(spark, "raw_events", valid),
    )
