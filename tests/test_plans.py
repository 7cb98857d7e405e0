"""Test multi-step pipelines."""

from collections import Counter

import pytest

from mintmart.ingest.raw_table import append_events, read_events
from mintmart.models.marts import MARTS
from mintmart.models.staging import STAGING_MODELS
from mintmart.plain_sql import build_plain_sql
from mintmart.plans import queries
from mintmart.plans.build import build_marts
from mintmart.plans.end_to_end import sources_to_marts
from mintmart.plans.publish import publish_models
from mintmart.plans.transform import STEP_RESULTS, TEST_RESULTS, StepFailed, transform
from mintmart.thresholds import HealthThresholds
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    batch,
    card,
    column,
    to_dicts,
    make_input_df,
    message,
    order,
    stopped_at,
)

TIME = "2024-01-01T00:00:00"
VALID_RAW_EVENTS = [
    order("o1", TIME),
    order("o2", TIME, sku=None),
    card("c", TIME),
    batch("b", TIME),
]


def outcomes(steps_df) -> list[tuple]:
    return [
        (row["status"], row["measure"]) for row in to_dicts(steps_df.orderBy("step_no"))
    ]


def test_valid_data_completes_all_steps_despite_freshness_warning(spark, warehouse):
    steps_df = transform(
        make_input_df(spark, "raw_events", VALID_RAW_EVENTS),
        warehouse,
        at("2024-01-03"),
    )
    assert outcomes(steps_df) == [
        ("warned", 48 * 3600),
        ("passed", 4),
        ("passed", 0),
        ("passed", 1),
    ]
    assert column(warehouse.read(TEST_RESULTS), "passed") == [True] * 24
    assert spark.table("silver_stg_order_created").count() == 2
    assert spark.table("gold_fct_orders").count() == 2


def test_stale_data_blocks_the_build(spark, warehouse):
    strict = HealthThresholds(warn_after_hours=1, error_after_hours=1)
    with pytest.raises(StepFailed) as exc_info:
        transform(
            make_input_df(spark, "raw_events", VALID_RAW_EVENTS),
            warehouse,
            at("2024-01-01T01:00:00.5"),
            strict,
        )
    assert exc_info.value.step == "freshness"
    assert outcomes(exc_info.value.report) == [
        ("failed", 3600),
        *[("skipped", None)] * 3,
    ]
    assert list(warehouse.snapshot()) == [STEP_RESULTS]


def test_interrupted_rebuild_preserves_existing_marts(spark, warehouse):
    build_marts(make_input_df(spark, "raw_events", VALID_RAW_EVENTS), warehouse)
    empty_df = make_input_df(spark, "raw_events", [])
    with stopped_at("mintmart.sources.state.SavedState.write"):
        build_marts(empty_df, warehouse)
    assert [warehouse.read(name).count() for name in MARTS] == [1, 2, 1]
    build_marts(empty_df, warehouse)
    assert [warehouse.read(name).count() for name in MARTS] == [0, 0, 0]


def test_replay_reports_changed_row_counts(spark, folder, duck):
    before_june = "inserted_at < '2024-06-01 00:00:00+00'"
    stale_raw_cte = f"WITH raw_events AS (FROM main.raw_events WHERE {before_june}) "
    actual = {
        row.pop("mart"): row
        for row in to_dicts(queries.replay_marts_from_raw(spark, folder))
    }
    for mart in MARTS:
        old, new = (
            Counter(
                tuple(row.values())
                for row in to_dicts(duck(f"{prefix}FROM ({build_plain_sql(mart)})"))
            )
            for prefix in (stale_raw_cte, "")
        )
        assert actual[mart] == {
            "rows_before": old.total(),
            "rows_after": new.total(),
            "rows_added": (new - old).total(),
            "rows_removed": (old - new).total(),
        }


def test_end_to_end_pipeline_stages_each_event_once(spark, folder, table):
    events_before = [
        (row["event_type"], row["event_id"]) for row in table("raw_events")
    ]
    messages = by_hand.canonical_events(table("broker_batches"))
    events_after = [
        *events_before,
        *(
            (row["event_type"], row["event_id"])
            for row in by_hand.expected_raw_rows(table("bronze_files"))
        ),
        *(
            (row["event_type"], row["event_id"])
            for row in table("event_journal")
            if row["inserted_at"]
        ),
        *(
            (row["event_type"], row["carried_id"] or n)
            for n, row in enumerate(messages)
            if row["inserted_at"]
        ),
    ]
    for row in to_dicts(queries.sources_to_marts(spark, folder)):
        mart_event_type = MARTS[row["mart"]].source.event_type
        ids_before, ids_after = (
            [i for event_type, i in events if event_type == mart_event_type]
            for events in (events_before, events_after)
        )
        assert (row["raw_rows_before"], row["raw_rows_after"]) == (
            len(ids_before),
            len(ids_after),
        )
        assert row["staged_rows"] == len(set(ids_after))
        assert row["mart"] == "dim_card" or row["mart_rows"] == row["staged_rows"]


def test_pipeline_restart_is_idempotent(spark, warehouse, tmp_path):
    messages = [
        message(body={}, event_type="OrderCreated", event_id=event_id)
        for event_id in ("both", None)
    ]
    deliveries_df = make_input_df(
        spark, "broker_batches", [(1, at(TIME), messages, None)]
    )
    journal_df = make_input_df(
        spark, "event_journal", [(1, "both", "OrderCreated", "{}", at(TIME))]
    )
    args = (deliveries_df, journal_df, str(tmp_path / "bronze"), warehouse, "run-1")
    with stopped_at("mintmart.plans.end_to_end.build_marts"):
        sources_to_marts(*args)
    counts = {
        row["mart"]: row["mart_rows"] for row in to_dicts(sources_to_marts(*args))
    }
    assert counts == {"dim_card": 0, "fct_orders": 2, "fct_batch_performance": 0}
    assert read_events(warehouse.snapshot()).count() == 3


def test_new_run_reads_journal_from_watermark(spark, warehouse, tmp_path):
    rows = [
        (day, f"day-{day}", "OrderCreated", "{}", at(f"2024-01-0{day}"))
        for day in (1, 2, 3)
    ]
    for run_id, journal_rows in (("first", rows[:2]), ("second", rows)):
        sources = make_input_df(spark, "broker_batches", []), make_input_df(
            spark, "event_journal", journal_rows
        )
        sources_to_marts(*sources, str(tmp_path / "bronze"), warehouse, run_id)
    load_counts = Counter(column(read_events(warehouse.snapshot()), "event_id"))
    assert (load_counts["day-1"], warehouse.read("fct_orders").count()) == (1, 3)


def test_views_update_on_load_and_marts_update_on_rebuild(spark, folder, duck):
    report = to_dicts(queries.publish_models_by_name(spark, folder))
    row_counts = {(row["stage"], row["model"]): row["row_count"] for row in report}
    assert len(row_counts) == 18
    reader_session = spark.newSession()
    for layer, models in (("silver", STAGING_MODELS), ("gold", MARTS)):
        for name in models:
            expected = duck(build_plain_sql(name))
            assert (
                row_counts["built", name] < row_counts["rebuilt", name] == len(expected)
            )
            assert (
                row_counts["loaded", name]
                == row_counts["rebuilt" if layer == "silver" else "built", name]
            )
            assert_same_rows(
                reader_session.sql(f"SELECT * FROM {layer}.{name}"), expected
            )


def test_models_published_while_empty_reflect_later_loads_and_builds(spark, warehouse):
    def load_events(rows):
        with warehouse.update() as update:
            append_events(update, make_input_df(spark, "raw_events", rows))

    load_events([])
    publish_models(warehouse, warehouse)
    reader_session = spark.newSession()
    table_names = ("silver.stg_order_created", "gold.fct_orders")
    assert [reader_session.table(name).count() for name in table_names] == [0, 0]
    load_events(VALID_RAW_EVENTS)
    assert [reader_session.table(name).count() for name in table_names] == [2, 0]
    build_marts(read_events(warehouse.snapshot()), warehouse)
    assert [reader_session.table(name).count() for name in table_names] == [2, 2]
