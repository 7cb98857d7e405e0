"""Tests for backfilling Bronze from the event journal."""

import pytest

from mintmart.ingest import queries
from mintmart.ingest.backfill import Watermark, backfill, backfill_by_week
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    to_dicts,
    make_input_df,
    read_json_lines,
    stopped_at,
)

WATERMARK_STORE_TARGET = "mintmart.ingest.backfill.Watermark.store"

ROWS = [
    (1, "sunday", "T", "{}", at("2024-01-07T23:59:59.999999")),
    (2, "monday", "T", "{}", at("2024-01-08")),
    (3, "monday-too", "T", "{}", at("2024-01-08")),
    (4, "undated", "T", "{}", None),
]


@pytest.fixture
def watermark(spark, tmp_path):
    return Watermark(spark, str(tmp_path / "_watermark"))


def landed_ids(bronze_dir) -> list[str]:
    return sorted(record["event_id"] for record in read_json_lines(bronze_dir))


def test_backfills_journal_rows_at_or_after_watermark(spark, folder, table):
    extracted = [
        row
        for row in table("event_journal")
        if row["inserted_at"] and row["inserted_at"] >= at("2024-01-08")
    ]

    def parse_payload(text):
        value = None if text is None else by_hand.parse_json(text)
        return (
            by_hand.parse_json(by_hand.wrapper(text.encode()))
            if value is by_hand.INVALID_JSON
            else value
        )

    max_inserted_at = max(row["inserted_at"] for row in extracted)
    expected = [
        {
            "event_id": row["event_id"],
            "source": "backfill",
            "event_type": row["event_type"],
            "payload": by_hand.frozen(parse_payload(row["payload"])),
            "inserted_at": row["inserted_at"],
            "next_watermark": max_inserted_at,
        }
        for row in extracted
    ]
    actual = to_dicts(queries.backfill_journal_to_bronze(spark, folder))
    assert_same_rows(by_hand.with_frozen_payloads(actual), expected)


def test_watermark_advances_after_write_and_retry_is_idempotent(
    spark, tmp_path, watermark
):
    journal_df = make_input_df(spark, "event_journal", ROWS)
    with stopped_at("mintmart.ingest.landing.move_objects"):
        backfill(journal_df, watermark, str(tmp_path))
    assert watermark.load() is None
    with stopped_at(WATERMARK_STORE_TARGET):
        backfill(journal_df, watermark, str(tmp_path))
    assert (
        backfill(journal_df, watermark, str(tmp_path))
        == watermark.load()
        == at("2024-01-08")
    )
    assert landed_ids(tmp_path) == ["monday", "monday-too", "sunday"]


@pytest.mark.parametrize("job", [backfill, backfill_by_week])
def test_late_row_at_watermark_is_written_without_duplicates(
    spark, tmp_path, watermark, job
):
    watermark.store(at("2024-01-08"))
    for rows in (ROWS[:2], ROWS, ROWS):
        job(make_input_df(spark, "event_journal", rows), watermark, str(tmp_path))
    assert landed_ids(tmp_path) == ["monday", "monday-too"]


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (backfill, WATERMARK_STORE_TARGET),
        (backfill_by_week, WATERMARK_STORE_TARGET),
        (backfill, "mintmart.ingest.landing.move_objects"),
        (backfill_by_week, "mintmart.ingest.landing.in_parallel"),
    ],
)
def test_row_added_to_interrupted_range_is_written_without_duplicates(
    spark, tmp_path, watermark, job, step
):
    first, middle, last = [
        (day, f"e{day}", "T", "{}", at(f"2024-01-0{day}")) for day in (1, 2, 3)
    ]
    with stopped_at(step):
        job(
            make_input_df(spark, "event_journal", [first, last]),
            watermark,
            str(tmp_path),
        )
    updated_journal_df = make_input_df(spark, "event_journal", [first, middle, last])
    assert job(updated_journal_df, watermark, str(tmp_path)) == at("2024-01-03")
    assert landed_ids(tmp_path) == ["e1", "e2", "e3"]


def test_weekly_backfill_writes_exactly_once_across_failure_and_new_rows(
    spark, tmp_path, watermark
):
    with stopped_at(WATERMARK_STORE_TARGET):
        backfill_by_week(
            make_input_df(spark, "event_journal", ROWS), watermark, str(tmp_path)
        )
    assert (landed_ids(tmp_path), watermark.load()) == (["sunday"], None)
    for rows in (ROWS, [*ROWS, (5, "tuesday", None, None, at("2024-01-09"))]):
        backfill_by_week(
            make_input_df(spark, "event_journal", rows), watermark, str(tmp_path)
        )
    assert landed_ids(tmp_path) == ["monday", "monday-too", "sunday", "tuesday"]
    assert watermark.load() == at("2024-01-09")


@pytest.mark.parametrize("job", [backfill, backfill_by_week])
def test_rows_appended_before_retry_cause_no_duplicates(
    spark, tmp_path, watermark, job
):
    with stopped_at(WATERMARK_STORE_TARGET):
        job(make_input_df(spark, "event_journal", ROWS[1:]), watermark, str(tmp_path))
    updated_journal_df = make_input_df(
        spark, "event_journal", [*ROWS[1:], (5, "tuesday", "T", "{}", at("2024-01-09"))]
    )
    assert job(updated_journal_df, watermark, str(tmp_path)) == at("2024-01-08")
    assert landed_ids(tmp_path) == ["monday", "monday-too"]
    assert job(updated_journal_df, watermark, str(tmp_path)) == at("2024-01-09")
    assert landed_ids(tmp_path).count("tuesday") == 1


@pytest.mark.parametrize("job", [backfill, backfill_by_week])
def test_journal_without_timestamped_rows_returns_no_watermark(
    spark, tmp_path, watermark, job
):
    assert (
        job(make_input_df(spark, "event_journal", ROWS[3:]), watermark, str(tmp_path))
        is None
    )
    assert read_json_lines(tmp_path) == []
