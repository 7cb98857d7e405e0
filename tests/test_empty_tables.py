"""Tests that jobs handle empty input tables."""

import pytest

from mintmart.cli.reports import discover_queries
from mintmart.sources.tables import SCHEMAS
from tests.support import make_input_df

# Expected output row counts on empty input for the queries that run a job or fit a model.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_messages_to_bronze": 0,
    "backfill_journal_to_bronze": 0,
    "backfill_resume_by_watermark": 0,
    "load_bronze_to_raw": 0,
    "raw_gap_fill_from_journal": 0,
    "bronze_compaction": 0,
    "orders_with_card_as_of": 0,
    "build_marts": 6,
    "transform_and_test": 4,
    "replay_marts_from_raw": 3,
    "sources_to_marts": 3,
    "merge_dim_card_history": 0,
    "stream_ingest_to_bronze": 0,
    "stream_ingest_broker_documents": 0,
    "stream_load_bronze_to_raw": 0,
    "stream_orders_with_cards": 0,
    "stream_alarm_errors": 0,
    "data_test_report": 24,
    "quarantine_corrections": 0,
    "payload_schema_report": 0,
    "payload_schema_violations": 0,
    "alarm_episodes": 0,
    "defect_rate_control_limits": 0,
    "demand_forecast": 0,
    "defect_rate_prediction": 0,
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        make_input_df(spark, table_name, []).write.parquet(
            str(input_dir / f"{table_name}.parquet")
        )
    return str(input_dir)


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_job_succeeds_on_empty_tables(spark, empty_folder, name, rows):
    assert len(discover_queries()[name](spark, empty_folder).collect()) == rows
