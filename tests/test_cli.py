"""End-to-end tests for the CLI commands, in typical workflow order."""

import json

import pytest

from mintmart.cli import main
from mintmart.cli.reports import REPORTS, discover_queries
from mintmart.sources.warehouse import Warehouse
from mintmart.streaming import jobs
from tests.support import (
    at,
    batch,
    card,
    column,
    make_input_df,
    read_json_lines,
    message,
    order,
)

TIME = "2024-01-01T00:00:00"


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command with kwargs as CLI options and returns its output."""

    def run_command(command: str, *flags: str, status: int = 0, **options) -> str:
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, *flags, *option_args]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a helper that writes rows as a Parquet input table and returns its path."""

    def write_table(table_name: str, rows) -> str:
        make_input_df(spark, table_name, rows).coalesce(1).write.parquet(
            str(tmp_path / table_name)
        )
        return str(tmp_path / table_name)

    return write_table


@pytest.fixture
def deliveries(stored):
    messages = [
        message(body=order("o", TIME)[3], event_type="OrderCreated", source="50% é+")
    ]
    return stored("broker_batches", [(1, at(TIME), messages, None)])


def test_pipeline_runs_end_to_end(spark, run, stored, deliveries, tmp_path):
    bronze, warehouse, output = (
        tmp_path / name for name in ("bronze", "warehouse", "answer")
    )
    journal = stored("event_journal", [(1, "c", *card("c", TIME)[2:])])

    assert "dry_run=True" in run("ingest", deliveries=deliveries, bronze=bronze)
    for _ in range(2):
        run("ingest", "--write", deliveries=deliveries, bronze=bronze, run="retried")
    run("backfill", journal=journal, bronze=bronze, watermark=tmp_path / "watermark")
    assert "rows_loaded=2" in run("load", bronze=bronze, warehouse=warehouse)
    assert "0 added" in run("fill-gaps", journal=journal, warehouse=warehouse)
    assert "skipped" in run("transform", warehouse=warehouse, status=1)
    run("compact-table", warehouse=warehouse, table="raw_events")
    assert run("folders", warehouse=warehouse).count("/raw_events/") == 1
    run("merge", warehouse=warehouse, tables="live_dim_card")

    statement = "SELECT team_name, unit_price FROM gold_fct_orders JOIN live_dim_card USING (sku)"
    run("sql", warehouse=warehouse, statement=statement, output=output)
    assert spark.read.parquet(str(output)).collect() == [("Team One", 19.99)]
    assert "hot" in run("plan-retention", bronze=bronze, warehouse=warehouse)


def test_ingests_delivery_from_json_file(run, tmp_path):
    broker_message = {"body": '{"event_id": "e1"}', "headers": {"source": "shop-web"}}
    (tmp_path / "delivery.json").write_text(
        json.dumps({"messages": [broker_message]}, indent=2)
    )
    assert "record_count=1" in run(
        "ingest", "--json", deliveries=tmp_path, bronze=tmp_path / "b"
    )
    paths = {"bronze": tmp_path / "_bronze", "checkpoint": tmp_path / "_progress"}
    run("stream-ingest", "--json", inbox=tmp_path, **paths)
    assert column(read_json_lines(paths["bronze"]), "event_id") == ["e1"]


def test_failing_data_tests_are_reported_with_exit_code_1(run, stored):
    raw_path = stored("raw_events", [order("o", TIME, quantity=-1), card("c", TIME)])
    assert "non_negative" in run("test", raw=raw_path, status=1)


def test_downstream_jobs_read_materialized_marts(run, stored, tmp_path):
    raw_path = stored(
        "raw_events", [order("o", TIME), card("c", TIME), batch("b", None)]
    )
    paths = {"warehouse": tmp_path / "warehouse", "raw": raw_path}
    run("build", **paths)
    assert "false" not in run("test", **paths)
    assert "Player One" in run("report", name="demand_by_player", **paths)
    assert "no_inserted_at" in run("quarantine", **paths)
    assert "2024-01-29" in run("forecast", cutoff="2024-01-08", **paths)
    audit_output = run("serve-roles", target=tmp_path / "roles", **paths)
    assert "marketing_fct_orders" in audit_output


def test_streaming_and_batch_loaders_share_load_history(
    spark, run, deliveries, tmp_path
):
    paths = {"bronze": tmp_path / "the bronze", "warehouse": tmp_path / "warehouse"}
    run(
        "stream-ingest",
        inbox=deliveries,
        bronze=paths["bronze"],
        checkpoint=tmp_path / "first",
    )
    run("stream-load", checkpoint=tmp_path / "second", **paths)
    assert "rows_loaded=0" in run("load", **paths)
    raw_df = Warehouse(spark, str(paths["warehouse"])).read("raw_events")
    assert column(raw_df, "source") == ["50% é+"]


def test_alarm_thresholds_are_configurable(run, stored, warehouse, tmp_path):
    inbox = stored("consumer_metrics", [("consumer", "Errors", at(TIME), 2.0)])
    run(
        "stream-error-alarms",
        inbox=inbox,
        warehouse=warehouse.root,
        checkpoint=tmp_path / "progress",
        errors=2,
    )
    assert column(warehouse.read(jobs.COUNT_ALARMS), "state") == ["OK"]


def test_every_report_builds_a_query_plan(run, sample, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.classic.dataframe.DataFrame.show", lambda *_, **__: None
    )
    assert len(run("report").splitlines()) == len(REPORTS)
    for name in REPORTS:
        run("report", name=name, inputs=sample, raw=f"{sample}/raw_events.parquet")


def test_lists_and_runs_predefined_queries(spark, run, sample, tmp_path):
    assert len(run("query").splitlines()) == len(discover_queries())
    run("query", name="source_freshness", inputs=sample, output=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_invalid_options_are_reported_with_exit_code_2(run, sample, tmp_path):
    assert "'absent'" in run("query", name="absent", inputs=sample, status=2)
    assert "--inputs" in run("report", name="alarm_episodes", status=2)
    assert "no folder" in run(
        "load", bronze=tmp_path / "typo", warehouse=tmp_path, status=2
    )
    assert "no table raw_events" in run("transform", warehouse=tmp_path, status=2)
    assert "outside" in run(
        "compact-bronze", bronze=tmp_path, target=tmp_path / "in", status=2
    )
    raw_path = f"{sample}/raw_events.parquet"
    assert "warning" in run(
        "transform", raw=raw_path, warehouse=tmp_path, warn_after_hours=99, status=2
    )
