"""Test streaming queries with no SQL equivalent, and sink idempotency on micro-batch replay."""

import math
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from mintmart.ingest.load import LOAD_HISTORY
from mintmart.session import checkpointed
from mintmart.sources.objects import list_objects
from mintmart.sources.tables import stream_input
from mintmart.streaming import jobs, queries
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    to_dicts,
    make_input_df,
    read_json_lines,
    message,
    max_rows_per_task,
    max_rows_written_per_task,
    order,
    stopped_at,
)


def delete_last_commit(checkpoint) -> None:
    """Simulate a crash between the sink write and the checkpoint commit."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_stream_writes_deliveries_to_bronze_exactly_once(spark, folder, table):
    rows_by_directory = defaultdict(list)
    for row in by_hand.canonical_events(table("broker_batches")):
        if not row["reject_reason"]:
            rows_by_directory[by_hand.directory(row)].append(row)
    expected = [
        {
            "directory": directory,
            "records": len(rows),
            "distinct_ids": len({row["carried_id"] or i for i, row in enumerate(rows)}),
            "wrapped": sum('"_encoding": "base64"' in row["payload"] for row in rows),
        }
        for directory, rows in rows_by_directory.items()
    ]
    assert_same_rows(queries.stream_ingest_to_bronze(spark, folder), expected)


def test_stream_records_load_history_for_every_file(spark, folder, table):
    expected = []
    for file in table("bronze_files"):
        records = by_hand.records(file["content"])
        num_rejected = records.count(None)
        num_loaded = len(records) - num_rejected
        status = [["empty", "failed"], ["loaded", "partially_loaded"]][num_loaded > 0][
            num_rejected > 0
        ]
        counts = {
            "rows_parsed": len(records),
            "rows_loaded": num_loaded,
            "rows_rejected": num_rejected,
        }
        expected.append({"object_key": file["object_key"], **counts, "status": status})
    assert_same_rows(queries.stream_load_bronze_to_raw(spark, folder), expected)


def test_streaming_percentile_rank_error_is_within_one_percent(spark, folder, table):
    durations_by_window = defaultdict(list)
    for row in table("consumer_metrics"):
        value = row["metric_value"]
        if (
            row["metric_name"] == "Duration"
            and value is not None
            and math.isfinite(value)
        ):
            durations_by_window[
                row["function_name"], row["recorded_at"].timestamp() // 300 * 300
            ].append(value)
    actual = to_dicts(queries.stream_alarm_duration_p95(spark, folder))
    assert len(actual) == len(durations_by_window)
    for row in actual:
        values = sorted(
            durations_by_window[row["function_name"], row["window_start"].timestamp()]
        )
        min_rank = max(1, math.floor(0.94 * len(values)))
        max_rank = min(len(values), math.ceil(0.96 * len(values)) + 1)
        assert row["samples"] == len(values)
        assert values[min_rank - 1] <= row["p95_ms"] <= values[max_rank - 1]
        assert row["state"] == ("ALARM" if row["p95_ms"] > 25_000 else "OK")


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_dedupe_latest,
        queries.stream_orders_with_cards,
        queries.stream_revenue_windows,
    ],
)
def test_small_date_partitions_are_balanced_across_write_tasks(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr("mintmart.sources.warehouse._ROWS_PER_FILE", 4)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    rows = [order(f"o{day}", f"2024-01-{day:02}T00:00:00") for day in range(1, 25)]
    make_input_df(spark, "raw_events", rows).write.parquet(
        str(tmp_path / "raw_events.parquet")
    )
    result_df = query(spark, str(tmp_path))
    assert result_df.count() == 24
    assert max_rows_written_per_task(result_df) <= 5


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_orders_with_cards,
        queries.stream_revenue_windows,
    ],
)
def test_large_date_partitions_are_written_by_separate_tasks(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr("mintmart.sources.warehouse._ROWS_PER_FILE", 12)
    times = [
        f"2024-01-{day:02}T0{hour}:00:00" for day in range(1, 17) for hour in range(3)
    ]
    rows = [order(f"o{i}", time) for i, time in enumerate(times)]
    make_input_df(spark, "raw_events", rows).write.parquet(
        str(tmp_path / "raw_events.parquet")
    )
    result_df = query(spark, str(tmp_path))
    assert result_df.count() == 48
    assert max_rows_written_per_task(result_df) == 3


@pytest.mark.parametrize("orders", [400, 1200])
def test_payloads_per_task_stay_bounded_as_batch_size_grows(
    spark, tmp_path, monkeypatch, settings, orders
):
    max_partition_sizes = []

    def checkpoint_and_record_size(df):
        checkpointed_df = checkpointed(df)
        if "payload" in checkpointed_df.columns:
            max_partition_sizes.append(max_rows_per_task(checkpointed_df))
        return checkpointed_df

    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("mintmart.operators.latest._ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        "mintmart.incremental.maintained.checkpointed", checkpoint_and_record_size
    )
    rows = [order(f"o{i}", "2024-01-01T00:00:00") for i in range(orders)]
    rows += [order(f"o{i}", "2024-01-02T00:00:00") for i in range(20)]
    rows += [
        order(None, f"2024-01-03T00:{minute:02}:00", quantity=minute)
        for minute in range(60)
    ]
    make_input_df(spark, "raw_events", rows).write.parquet(
        str(tmp_path / "raw_events.parquet")
    )
    windows = to_dicts(queries.stream_revenue_windows(spark, str(tmp_path)))
    actual = sorted(
        (row["window_start"].day, row["orders"], row["units"]) for row in windows
    )
    assert actual == [(1, orders - 20, orders - 20), (2, 20, 20), (3, 1, 59)]
    assert max(max_partition_sizes) <= 75


def test_replayed_batch_does_not_duplicate_bronze_records(spark, tmp_path):
    input_dir, bronze, checkpoint = (
        tmp_path / name for name in ("inbox", "bronze", "checkpoint")
    )
    delivery = (1, at("2024-07-01"), [message(body={"no": "id"})], None)
    make_input_df(spark, "broker_batches", [delivery]).write.parquet(str(input_dir))

    def run_stream(checkpoint_dir=checkpoint):
        stream_df = stream_input(spark, "broker_batches", str(input_dir))
        jobs.ingest_stream(
            stream_df, str(bronze), str(checkpoint_dir)
        ).awaitTermination()

    with stopped_at("mintmart.ingest.landing.move_objects", StreamingQueryException):
        run_stream()
    run_stream()
    delete_last_commit(checkpoint)
    run_stream()
    assert len(read_json_lines(bronze)) == 1
    run_stream(tmp_path / "another-stream")
    assert len(read_json_lines(bronze)) == 2


def test_replayed_batch_does_not_double_count_samples(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"

    def run_stream():
        stream_df = stream_input(spark, "consumer_metrics", str(input_dir))
        jobs.count_alarm_stream(
            stream_df, warehouse, str(checkpoint)
        ).awaitTermination()

    for times in (["2024-01-01T00:01", "2024-06-01"], ["2024-01-01T00:04"]):
        samples = [("consumer", "Errors", at(time), 1.0) for time in times]
        make_input_df(spark, "consumer_metrics", samples).write.mode("append").parquet(
            str(input_dir)
        )
        run_stream()
    delete_last_commit(checkpoint)
    run_stream()
    totals = sorted(
        (row["window_start"], row["total"])
        for row in to_dicts(warehouse.read(jobs.COUNT_ALARMS))
    )
    assert totals == [(at("2024-01-01"), 2.0), (at("2024-06-01"), 1.0)]


def test_stream_ingests_or_quarantines_documents_exactly_once(spark, folder, table):
    def to_comparison_key(row, get_directory):
        if row["reject_reason"]:
            return row["delivery_id"], row["position"], row["reject_reason"]
        payload = by_hand.frozen(by_hand.parse_json(row["payload"]))
        return (
            get_directory(row),
            row["source"],
            row["event_type"],
            payload,
            row["inserted_at"],
        )

    actual = to_dicts(queries.stream_ingest_broker_documents(spark, folder))
    assert Counter(
        to_comparison_key(row, lambda row: row["directory"]) for row in actual
    ) == Counter(
        to_comparison_key(row, by_hand.directory)
        for row in by_hand.document_events(table("broker_documents"))
    )


def test_stream_loads_large_empty_and_late_arriving_files(tmp_path, warehouse):
    file_batches = [
        {"dt=2024-07-01/large.json": f'{{"event_id": "{"x" * 100}"}}\n' * 30_000},
        {"dt=2020-01-01/late.json": "{}", "dt=2024-07-01/empty.json": ""},
        {"dt=2024-07-02/alone.json": ""},
    ]
    bronze = tmp_path / "bronze"
    checkpoint = str(tmp_path / "checkpoint")
    for files in file_batches:
        for key, content in files.items():
            (bronze / key).parent.mkdir(parents=True, exist_ok=True)
            (bronze / key).write_text(content)
        jobs.load_bronze_stream(str(bronze), warehouse, checkpoint).awaitTermination()
    history = warehouse.read(LOAD_HISTORY).select("rows_loaded", "status").collect()
    assert sorted(history) == [
        (0, "empty"),
        (0, "empty"),
        (1, "loaded"),
        (30_000, "loaded"),
    ]


@pytest.mark.parametrize("sweep_seconds, listings", [(3600, 1), (0, 3)])
def test_full_bronze_listing_runs_once_per_interval(
    tmp_path, warehouse, sweep_seconds, listings
):
    bronze = tmp_path / "bronze"
    checkpoint = str(tmp_path / "checkpoint")
    bronze.mkdir()
    for name, content in {"a.json": "{}", "b.json": "{}", "c.json": ""}.items():
        (bronze / name).write_text(content)
    with mock.patch(
        "mintmart.ingest.load.list_objects", wraps=list_objects
    ) as mock_list_objects:
        jobs.load_bronze_stream(
            str(bronze),
            warehouse,
            checkpoint,
            files_per_batch=1,
            sweep_seconds=sweep_seconds,
        ).awaitTermination()
    assert mock_list_objects.call_count == listings
    history = warehouse.read(LOAD_HISTORY).select("object_key", "status").collect()
    assert sorted(history) == [
        ("a.json", "loaded"),
        ("b.json", "loaded"),
        ("c.json", "empty"),
    ]


def test_hidden_file_is_loaded_once_with_next_batch(tmp_path, warehouse):
    bronze = tmp_path / "bronze"
    checkpoint = str(tmp_path / "checkpoint")
    bronze.mkdir()
    (bronze / "_a.json").write_text("{}")
    for name in ("b.json", "c.json"):
        (bronze / name).write_text("{}")
        jobs.load_bronze_stream(str(bronze), warehouse, checkpoint).awaitTermination()
    history = warehouse.read(LOAD_HISTORY).select("object_key", "rows_loaded").collect()
    assert sorted(history) == [("_a.json", 1), ("b.json", 1), ("c.json", 1)]
