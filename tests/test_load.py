"""Tests for Bronze-to-raw loading and Bronze maintenance. Malformed files here are synthetic."""

import re
import time
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from mintmart.ingest import queries, upkeep
from mintmart.ingest.load import LOAD_HISTORY, REJECTED_RECORDS, LoadReport, load_bronze
from mintmart.ingest.raw_table import append_events, read_events
from mintmart.ingest.records import is_valid_record, parse_records, read_bronze
from mintmart.session import create_literal_df
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    column,
    to_dicts,
    read_data_files,
    make_input_df,
    read_json_lines,
    order,
    stopped_at,
)


def test_loads_each_valid_record_once(spark, folder, table):
    actual = to_dicts(queries.load_bronze_to_raw(spark, folder))
    assert_same_rows(
        by_hand.with_frozen_payloads(actual),
        by_hand.expected_raw_rows(table("bronze_files")),
    )


def test_loads_hidden_data_files_but_skips_metadata_and_temp_files(tmp_path, warehouse):
    data_keys = [".dotted.json", "dt=2024-07-01/_underscored.json", "plain.json"]
    ignored_keys = [
        "_SUCCESS",
        ".plain.json.crc",
        ".next.json.tmp",
        "_staging/batch/part.json",
    ]
    for key in data_keys + ignored_keys:
        (tmp_path / "bronze" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bronze" / key).write_text("{}")
    assert load_bronze(str(tmp_path / "bronze"), warehouse) == LoadReport(3, 0)
    assert sorted(column(warehouse.read(LOAD_HISTORY), "object_key")) == data_keys


def test_load_is_atomic_and_idempotent(tmp_path, warehouse):
    bronze_dir = tmp_path / "bronze"
    bronze_dir.mkdir()
    (bronze_dir / "lines.json").write_text(
        '{"EVENT_ID": "a"}\n{"cut\n{"inserted_at": "soon"}\n'
    )
    (bronze_dir / "array.json").write_text('[{"event_id": "b"},')
    (bronze_dir / "empty.json").write_text("")
    with stopped_at("mintmart.sources.state.SavedState.write"):
        load_bronze(str(bronze_dir), warehouse)
    assert list(warehouse.snapshot()) == []

    assert load_bronze(str(bronze_dir), warehouse) == LoadReport(
        rows_loaded=1, rows_rejected=3
    )
    (bronze_dir / "lines.json").write_text(
        '{"event_id": "loaded files are not opened again"}'
    )
    assert load_bronze(str(bronze_dir), warehouse) == LoadReport(0, 0)

    assert column(read_events(warehouse.snapshot()), "event_id") == ["a"]
    statuses = {
        row["object_key"]: row["status"]
        for row in to_dicts(warehouse.read(LOAD_HISTORY))
    }
    assert statuses == {
        "lines.json": "partially_loaded",
        "array.json": "failed",
        "empty.json": "empty",
    }
    assert {
        tuple(row.values()) for row in to_dicts(warehouse.read(REJECTED_RECORDS))
    } == {
        ("lines.json", "not_object", '{"cut'),
        ("lines.json", "bad_inserted_at", '{"inserted_at": "soon"}'),
        ("array.json", "invalid_array", '[{"event_id": "b"},'),
    }


def test_large_file_is_split_across_partitions_with_payloads_unchanged(spark, tmp_path):
    payload = '{"z": 1.10, "a": 1e400}'
    (tmp_path / "large.json").write_text(
        f'{{"Payload": {payload}, "pad": "{"x" * 200}"}}\n' * 40_000
    )
    records_df = parse_records(read_bronze(spark, str(tmp_path)))
    counts_df = (
        records_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "payload")
        .count()
    )
    actual = to_dicts(counts_df)
    assert (set(column(actual, "payload")), sum(column(actual, "count"))) == (
        {payload},
        40_000,
    )
    assert len(actual) > 1 or spark.sparkContext.defaultParallelism == 1


@pytest.mark.parametrize(
    "form", [("", "\n", ""), ("[", ",", "{}]")], ids=["lines", "array"]
)
def test_per_record_parse_cost_does_not_grow_with_file_size(spark, form):
    prefix, separator, suffix = form
    record = F.lit(f'{{"event_id": "{"x" * 300}"}}{separator}')
    content = F.concat(
        F.lit(prefix), F.repeat(record, F.col("id").cast("int")), F.lit(suffix)
    )
    file_df = spark.range(100_000, 100_001).select(content.alias("content"))
    start_time = time.monotonic()
    assert parse_records(file_df).filter(is_valid_record()).count() >= 100_000
    # This usually takes a few seconds. Scanning all 30 MB per record would take most of an hour.
    assert time.monotonic() - start_time < 120


def test_read_events_prunes_partitions_by_type_and_time_range(spark, warehouse):
    rows = [
        order(f"m{month}", f"2024-{month:02d}-15T00:00:00") for month in range(1, 7)
    ]
    rows += [
        ("other", None, event_type, None, at("2024-03-15"))
        for event_type in ("OrderCreated ", "", None)
    ]
    with warehouse.update() as update:
        append_events(update, make_input_df(spark, "raw_events", rows))
    march_df = read_events(
        warehouse.snapshot(), "OrderCreated", at("2024-03-01"), at("2024-04-15")
    )
    assert column(march_df, "event_id") == ["m3"]
    plan = march_df._jdf.queryExecution().executedPlan().execute().toDebugString()
    scan = march_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "FileScanRDD" in plan
    assert scan.metrics().apply("numFiles").value() == 2
    assert column(read_events(warehouse.snapshot(), ""), "event_type") == [""]


def test_layout_audit(spark, folder, table):
    expected = Counter()
    for file in table("bronze_files"):
        key = file["object_key"]
        valid_records = [
            record for record in by_hand.records(file["content"]) if record is not None
        ]
        key_match = re.fullmatch(
            r"raw/events/source=([^/]*)/type=([^/]*)/(dt=[\d-]{10}/hour=\d\d)/[^/]+",
            key,
        )
        if not key_match:
            expected[key, "bad_key"] = len(valid_records)
            continue
        for record in valid_records:
            source, event_type = (
                by_hand.segment(by_hand.as_text(record.get(f)))
                for f in ("source", "event_type")
            )
            ingested_at = by_hand.parse_timestamp(record.get("ingested_at"))
            hour = f"{ingested_at:dt=%Y-%m-%d/hour=%H}" if ingested_at else key_match[3]
            checks = zip(
                ("wrong_source", "wrong_type", "wrong_hour"),
                (source, event_type, hour),
                key_match.groups(),
            )
            expected.update(
                (key, problem)
                for problem, record_value, path_value in checks
                if record_value != path_value
            )
    rows = [
        {"object_key": k, "problem": p, "records": n} for (k, p), n in expected.items()
    ]
    assert_same_rows(queries.bronze_layout_audit(spark, folder), rows)


def test_compaction_reports_counts_per_directory(spark, folder, table):
    files_by_directory = defaultdict(list)
    for file in table("bronze_files"):
        files_by_directory[file["object_key"].rpartition("/")[0]].append(
            by_hand.records(file["content"])
        )
    expected = []
    for directory, files in files_by_directory.items():
        records = [record for file in files for record in file]
        valid_records = [record for record in records if record is not None]
        expected.append(
            {
                "directory": directory,
                "files_before": len(files),
                "files_after": min(len(valid_records), 1),
                "records": len(valid_records),
                "distinct_ids": len(
                    {
                        by_hand.as_text(record.get("event_id"))
                        for record in valid_records
                    }
                    - {None}
                ),
                "bad_records": len(records) - len(valid_records),
            }
        )
    assert_same_rows(queries.bronze_compaction(spark, folder), expected)


def test_compaction_preserves_records_and_is_idempotent(spark, tmp_path):
    high_precision_record = '{"n":0.12345678901234567890123}'
    files = [
        ("a/1.json", '{"b": 1,\r"A": 2}\r\nbroken'),
        ("a/2.json", f"[\n{high_precision_record}\n]"),
    ]
    files_df = create_literal_df(spark, files, "object_key string, content string")
    for _ in range(2):
        report_df = upkeep.compact(files_df, str(tmp_path)).filter(
            F.col("directory") == "a"
        )
    ((path, content),) = read_data_files(tmp_path).items()
    assert path.startswith("a/")
    assert sorted(content.splitlines()) == ['{"b": 1, "A": 2}', high_precision_record]
    assert column(report_df, "records") == [2]
    assert read_json_lines(tmp_path / "_quarantine") == [
        {"object_key": "a/1.json", "record": "broken", "reject_reason": "not_object"}
    ]
    with pytest.raises(ValueError, match="other contents"):
        upkeep.compact(files_df.filter("object_key = 'a/1.json'"), str(tmp_path))


def test_compaction_handles_long_paths_and_never_increases_file_count(spark, tmp_path):
    long_dir = f"source={'s' * 100}/type={'t' * 300}"
    files = [
        (f"{long_dir}/only.json", "{}\n" * 200_001),
        *((f"b/{n}", "{}\n" * 9) for n in range(5)),
    ]
    files_df = create_literal_df(spark, files, "object_key string, content string")
    report = {
        row.directory: row
        for row in upkeep.compact(files_df, str(tmp_path), 20_000).collect()
    }
    assert (report[long_dir].files_after, report[long_dir].records) == (1, 200_001)
    assert (report["b"].files_after, report["b"].records) == (1, 45)


def test_parsing_preserves_deeply_nested_payload_and_adjacent_records(spark):
    flat_payload = '{"n":1.2345678901234567890123e5, "big":1e400}'
    nested_payload = '{"a": [' * 50 + flat_payload + "]}" * 50
    records = [
        f'{{"event_id":"first","payload":{p},"EVENT_ID":"last"}}'
        for p in (flat_payload, nested_payload)
    ]
    files = [(f"[{', '.join(records)}]",), ("\n".join(records),)]
    parsed_rows = parse_records(
        create_literal_df(spark, files, "content string")
    ).collect()
    actual = Counter((row.event_id, row.payload) for row in parsed_rows)
    assert actual == {("last", flat_payload): 2, ("last", nested_payload): 2}


def test_start_date_skips_older_files_until_full_load(tmp_path, warehouse):
    bronze_dir = tmp_path / "bronze"
    for directory in ("dt=2024-06-30", "dt=2024-07-01", "elsewhere"):
        (bronze_dir / directory).mkdir(parents=True)
        (bronze_dir / directory / "file.json").write_text("{}")
    start_dates = [date(2024, 7, 1), date(2024, 7, 1), None]
    assert [
        load_bronze(str(bronze_dir), warehouse, day).rows_loaded for day in start_dates
    ] == [2, 0, 1]
