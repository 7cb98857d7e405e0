"""Tests for ingesting broker messages into Bronze. The messages built here are synthetic."""

import base64
import json
import uuid
from collections import Counter

import pytest

from mintmart.ingest import queries
from mintmart.ingest.live import IngestReport, dry_run, ingest, landing_plan
from mintmart.ingest.messages import canonical_events
from mintmart.sources.keys import unescape_key
from tests import by_hand
from tests.by_hand import with_frozen_payloads
from tests.support import (
    assert_same_rows,
    at,
    to_dicts,
    read_data_files,
    make_input_df,
    read_json_lines,
    message,
    stopped_at,
)


def directory_of(path: str) -> str:
    return unescape_key(path).rpartition("/")[0]


@pytest.fixture(scope="module")
def expected_events(table):
    return list(by_hand.canonical_events(table("broker_batches")))


@pytest.fixture
def deliveries(spark):
    messages = [
        message(
            body={
                "event_id": "e1",
                "source": " a/b ",
                "event_type": "T",
                "inserted_at": "?",
            }
        ),
        message(body='{"price": 1.10000000000000000000001}', source="x" * 300),
        message(data="bad"),
    ]
    return make_input_df(
        spark, "broker_batches", [(1, at("2024-07-01T23:30"), messages, None)]
    )


def test_decoded_messages(spark, folder, table):
    expected = [
        {
            "delivery_id": delivery["delivery_id"],
            "position": position,
            "body_base64": None if body is None else base64.b64encode(body).decode(),
            "body_length": None if body is None else len(body),
            **{f"header_{name}": headers.get(name) for name in by_hand.HEADERS},
        }
        for delivery, position, body, headers in by_hand.messages(
            table("broker_batches")
        )
    ]
    assert_same_rows(queries.decode_messages(spark, folder), expected)


def test_canonical_events(spark, folder, expected_events):
    actual = to_dicts(queries.canonical_events(spark, folder))
    generated_ids = []
    for row in actual:
        event_id = row.pop("event_id")
        if row["reject_reason"] or row["carried_id"]:
            assert event_id == row["carried_id"]
        else:
            generated_ids.append(uuid.UUID(event_id))
    assert len(set(generated_ids)) == len(generated_ids) > 0
    assert_same_rows(
        with_frozen_payloads(actual), with_frozen_payloads(expected_events)
    )


def test_dry_run_reports_counts_per_delivery(spark, folder, table, expected_events):
    expected = []
    for delivery in table("broker_batches"):
        delivery_events = [
            row
            for row in expected_events
            if row["delivery_id"] == delivery["delivery_id"]
        ]
        accepted = [row for row in delivery_events if not row["reject_reason"]]
        expected.append(
            {
                "delivery_id": delivery["delivery_id"],
                "message_count": len(delivery_events),
                "record_count": len(accepted),
                "rejected_count": len(delivery_events) - len(accepted),
                "wrapped_count": sum(row["wrapped"] for row in accepted),
                "generated_id_count": sum(
                    row["carried_id"] is None for row in accepted
                ),
                "no_messages": not delivery_events,
            }
        )
    assert_same_rows(queries.ingest_dry_run(spark, folder), expected)


def test_accepted_messages_land_in_correct_bronze_partition(
    spark, folder, expected_events
):
    accepted = [row for row in expected_events if not row["reject_reason"]]
    carried_ids = {row["carried_id"] for row in accepted}
    actual = [
        row | {"event_id": row["event_id"] if row["event_id"] in carried_ids else None}
        for row in to_dicts(queries.ingest_messages_to_bronze(spark, folder))
    ]
    fields = ("source", "event_type", "payload", "inserted_at", "ingested_at")
    expected = [
        {"directory": by_hand.directory(row), "event_id": row["carried_id"]}
        | {name: row[name] for name in fields}
        for row in accepted
    ]
    assert_same_rows(with_frozen_payloads(actual), with_frozen_payloads(expected))


def test_landing_plan_counts_records_per_directory(spark, folder, expected_events):
    accepted = [row for row in expected_events if not row["reject_reason"]]
    plan = to_dicts(queries.ingest_landing_plan(spark, folder))
    planned_counts = {row["directory"]: row["records"] for row in plan}
    assert planned_counts == Counter(map(by_hand.directory, accepted))


def test_landing_plan_matches_bytes_written(deliveries, tmp_path):
    planned_bytes = {
        row["directory"]: row["bytes"] for row in to_dicts(landing_plan(deliveries))
    }
    ingest(deliveries, str(tmp_path), prefix="", write=True)
    files = read_data_files(tmp_path).items()
    assert planned_bytes == {
        directory_of(path): len(text.encode()) for path, text in files
    }


def test_ingest_defaults_to_dry_run(deliveries, tmp_path):
    assert ingest(deliveries, str(tmp_path)) == IngestReport(2, 1, dry_run=True)
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(ValueError):
        ingest(deliveries, write=True)


def test_ingest_preserves_record_text_and_reject_reasons(deliveries, tmp_path):
    report = ingest(deliveries, str(tmp_path), "/zone/", write=True)
    assert report == IngestReport(2, 1, dry_run=False)
    files = {
        directory_of(path): text for path, text in read_data_files(tmp_path).items()
    }
    assert all(path.endswith(".json") for path in read_data_files(tmp_path))
    assert json.loads(files["zone/source=a_b/type=T/dt=2024-07-01/hour=23"]) == {
        "event_id": "e1",
        "source": " a/b ",
        "event_type": "T",
        "inserted_at": "?",
        "ingested_at": "2024-07-01T23:30:00.000000Z",
        "payload": {
            "event_id": "e1",
            "source": " a/b ",
            "event_type": "T",
            "inserted_at": "?",
        },
    }
    long_source_record = files[
        f"zone/source={'x' * 300}/type=unknown/dt=2024-07-01/hour=23"
    ]
    assert (
        "x" * 300 in long_source_record
        and "1.10000000000000000000001" in long_source_record
    )
    (rejected,) = read_json_lines(tmp_path / "_quarantine")
    assert (rejected["reject_reason"], rejected["message"]["data"]) == (
        "bad_base64",
        "bad",
    )


@pytest.mark.parametrize(
    "step", ["sources.state.SavedState.write", "ingest.landing.move_objects"]
)
def test_retried_batch_is_written_exactly_once(deliveries, tmp_path, step):
    with stopped_at(f"mintmart.{step}"):
        ingest(deliveries, str(tmp_path), write=True, batch="one")
    assert read_json_lines(tmp_path) == []
    for _ in range(2):
        ingest(deliveries, str(tmp_path), write=True, batch="one")
    assert (
        len(read_json_lines(tmp_path)),
        len(read_json_lines(tmp_path / "_quarantine")),
    ) == (2, 1)


def test_rejects_batch_name_reuse_with_different_deliveries(deliveries, tmp_path):
    ingest(deliveries, str(tmp_path), write=True, batch="one")
    other_deliveries_df = deliveries.withColumn(
        "delivery_id", deliveries.delivery_id + 1
    )
    with pytest.raises(ValueError, match="other contents"):
        ingest(other_deliveries_df, str(tmp_path), write=True, batch="one")


def test_parses_deliveries_from_json_documents(spark):
    data = base64.b64encode(b'{"event_id": "e1", "sku": "sku-1"}').decode()
    msg = {
        "data": data,
        "basicProperties": {"headers": {"source": "below"}},
        "headers": {"source": "top"},
    }
    documents = [
        {"messages": [msg]},
        {"Records": [msg]},
        {"messages": [], "Records": [msg]},
        {},
    ]
    rows = [
        (n, at("2024-07-01"), json.dumps(document))
        for n, document in enumerate(documents)
    ]
    events = to_dicts(canonical_events(make_input_df(spark, "broker_documents", rows)))
    actual = Counter(
        (row["delivery_id"], row["event_id"], row["source"]) for row in events
    )
    assert actual == {(0, "e1", "top"): 1, (1, "e1", "top"): 1}


def test_partition_paths_handle_special_characters_and_long_sources(spark, tmp_path):
    sources = ["a" + "+" * 82, "nul\x00", "%" * 400, "y" * 5000]
    messages = [message(body={}, source=source) for source in sources]
    deliveries_df = make_input_df(
        spark, "broker_batches", [(1, at("2024-07-01"), messages, None)]
    )
    ingest(deliveries_df, str(tmp_path), prefix="", write=True)
    source_dirs = sorted(
        directory_of(path).split("/")[0] for path in read_data_files(tmp_path)
    )
    assert source_dirs[:3] == sorted(f"source={source}" for source in sources[:3])
    assert source_dirs[3].startswith(f"source={'y' * 100}~")


def test_numeric_ids_preserve_original_text(spark):
    ids = ["7", "7.0", "1e400", "12345678901234567890123456789012345678901", "0.00"]
    messages = [message(body=f'{{"event_id": {text}}}') for text in ids]
    events_df = canonical_events(
        make_input_df(spark, "broker_batches", [(1, at("2024-07-01"), messages, None)])
    )
    assert [row["carried_id"] for row in to_dicts(events_df)] == [*ids[:-1], None]


def test_dry_run_accounts_for_every_document_and_message(spark, folder, table):
    expected = [
        {"directory": None if row["reject_reason"] else by_hand.directory(row)} | row
        for row in by_hand.document_events(table("broker_documents"))
    ]
    assert {"bad_document", "bad_message"} <= {row["reject_reason"] for row in expected}
    actual = to_dicts(
        queries.dry_run_broker_documents(spark, folder).select(*expected[0])
    )
    assert_same_rows(with_frozen_payloads(actual), with_frozen_payloads(expected))


def test_malformed_documents_and_messages_are_quarantined_with_raw_text(
    spark, tmp_path
):
    contents = [
        '{"messages": [{"body": "{}"}, 7, {"body": "{}"}]}',
        '{"messages": [{"bo',
    ]
    documents_df = make_input_df(
        spark, "broker_documents", [(1, at("2024-07-01"), text) for text in contents]
    )
    assert dry_run(documents_df).count() == 4
    assert ingest(documents_df, str(tmp_path), write=True) == IngestReport(
        2, 2, dry_run=False
    )
    entries = read_json_lines(tmp_path / "_quarantine")
    rejected = {(entry["reject_reason"], entry["content"]) for entry in entries}
    assert rejected == {("bad_message", "7"), ("bad_document", contents[1])}
