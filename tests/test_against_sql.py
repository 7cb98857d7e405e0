"""Tests that every query expressible in plain SQL matches DuckDB's rows and column types."""

import pytest

from mintmart.analytics import queries as analytics
from mintmart.incremental import queries as incremental
from mintmart.ingest import queries as ingest
from mintmart.learning import queries as learning
from mintmart.models import queries as models
from mintmart.monitoring import queries as monitoring
from mintmart.plain_sql import build_plain_sql
from mintmart.plans import queries as plans
from mintmart.quality import queries as quality
from mintmart.streaming import queries as streaming
from tests.support import assert_same_rows, column

STATEMENTS = {
    ingest.backfill_resume_by_watermark: "backfilled_weeks",
    ingest.raw_clustered_table: "raw_contents_by_day",
    ingest.raw_gap_fill_from_journal: "journal_events_missing_in_raw",
    ingest.bronze_retention_tiers: "bronze_retention_tiers",
    models.stg_order_created: "stg_order_created",
    models.stg_card_catalog_entry_inserted: "stg_card_catalog_entry_inserted",
    models.stg_manufacturing_batch: "stg_manufacturing_batch",
    models.dim_card: "dim_card",
    models.fct_orders: "fct_orders",
    models.fct_batch_performance: "fct_batch_performance",
    models.dedupe_latest_event: "dedupe_latest_event",
    models.order_latest_state: "order_latest_state",
    models.order_amounts_exact: "order_amounts_exact",
    models.dim_card_history: "dim_card_history",
    models.orders_with_card_as_of: "orders_with_card_as_of",
    models.late_dimension_skus: "late_dimension_skus",
    plans.build_marts: "model_row_accounts",
    plans.transform_and_test: "transform_steps",
    incremental.merge_fct_orders: "orders_by_event",
    incremental.merge_fct_batch_performance: "batches_by_event",
    incremental.merge_dim_card: "dim_card",
    incremental.merge_dim_card_history: "dim_card_history",
    incremental.merge_daily_sku_revenue: "daily_sku_revenue",
    quality.data_test_report: "data_test_report",
    quality.null_values: "null_values",
    quality.repeated_keys: "repeated_keys",
    quality.unknown_statuses: "unknown_statuses",
    quality.negative_amounts: "negative_amounts",
    quality.impossible_defect_rates: "impossible_defect_rates",
    quality.facts_without_card: "facts_without_card",
    quality.source_freshness: "source_freshness",
    quality.freshness_by_source: "freshness_by_source",
    quality.adhoc_quality_checks: "health_summary",
    quality.volume_anomaly: "volume_anomaly",
    quality.daily_event_volume: "daily_event_volume",
    quality.revenue_anomaly: "revenue_anomaly",
    quality.defect_rate_anomaly: "defect_rate_anomaly",
    quality.quarantine_invalid_events: "invalid_events",
    quality.quarantine_corrections: "quarantine_corrections",
    quality.reconcile_daily_counts: "reconcile_daily_counts",
    quality.reconcile_missing_events: "reconcile_missing_events",
    quality.duplicate_delivery_report: "duplicate_delivery_report",
    quality.order_arrival_lateness: "order_arrival_lateness",
    quality.payload_schema_violations: "payload_schema_violations",
    monitoring.alarm_errors_and_throttles: "alarm_errors_and_throttles",
    monitoring.alarm_duration_p95: "alarm_duration_p95",
    monitoring.alarm_episodes: "alarm_episodes",
    monitoring.task_failure_alerts: "task_failure_alerts",
    monitoring.task_reliability: "task_reliability",
    streaming.stream_dedupe_latest: "latest_events",
    streaming.stream_revenue_windows: "hourly_sku_revenue",
    streaming.stream_production_dashboard: "daily_production",
    streaming.stream_orders_with_cards: "orders_with_cards",
    streaming.stream_alarm_errors: "count_alarm_states",
    analytics.top_skus_by_revenue: "top_skus_by_revenue",
    analytics.catalog_listing: "catalog_listing",
    analytics.weekly_demand_by_sku: "weekly_demand_by_sku",
    analytics.demand_by_player: "demand_by_player",
    analytics.demand_by_team: "demand_by_team",
    analytics.daily_revenue_by_status: "daily_revenue_by_status",
    analytics.monthly_net_revenue: "monthly_net_revenue",
    analytics.customer_purchasing: "customer_purchasing",
    analytics.customer_cohort_retention: "customer_cohort_retention",
    analytics.defect_summary_by_sku: "defect_summary_by_sku",
    analytics.batch_efficiency_daily: "batch_efficiency_daily",
    analytics.defects_by_card_attributes: "defects_by_card_attributes",
    analytics.supply_and_demand_by_sku: "supply_and_demand_by_sku",
    learning.sku_feature_store: "sku_features",
    learning.customer_feature_store: "customer_features",
}

# These use a different code path when a dimension is too large to broadcast or a key is skewed.
SIZE_DEPENDENT = [
    analytics.demand_by_player,
    incremental.merge_daily_sku_revenue,
    models.dim_card_history,
    models.orders_with_card_as_of,
    monitoring.alarm_duration_p95,
    quality.facts_without_card,
    quality.quarantine_corrections,
    streaming.stream_revenue_windows,
]


def assert_matches_sql(spark, input_dir, duck, query):
    actual = query(spark, input_dir).toArrow()
    expected = duck(build_plain_sql(STATEMENTS[query]))
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, folder, duck, query):
    assert_matches_sql(spark, folder, duck, query)


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=lambda query: query.__name__)
def test_query_matches_sql_on_large_input_code_path(
    spark, folder, duck, as_if_large, monkeypatch, query
):
    # With this many shuffle partitions, every key in the sample counts as skewed.
    monkeypatch.setattr(
        "mintmart.operators.ordered.shuffle_partitions", lambda _: 10**6
    )
    assert_matches_sql(spark, folder, duck, query)


@pytest.mark.parametrize(
    ("query", "sorted_by"),
    [
        (analytics.top_skus_by_revenue, "total_revenue"),
        (analytics.catalog_listing, "sku"),
        (analytics.defect_summary_by_sku, "avg_defect_rate"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_sort_order_matches_sql(spark, folder, duck, query, sorted_by):
    expected = column(duck(build_plain_sql(STATEMENTS[query])), sorted_by)
    assert column(query(spark, folder), sorted_by) == pytest.approx(expected)
