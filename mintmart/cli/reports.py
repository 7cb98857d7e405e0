"""CLI commands for reports and ad hoc queries."""

import importlib
import inspect
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mintmart.analytics import customers, estimates, production, sales
from mintmart.analytics.control_limits import control_limits
from mintmart.cli.options import (
    ALARM_OPTIONS,
    HEALTH_OPTIONS,
    CommandRegistry,
    Context,
    UsageError,
)
from mintmart.governance.catalog import column_catalog
from mintmart.ingest import live, messages
from mintmart.models import history, orders
from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.staging import BATCHES, CATALOG, ORDERS
from mintmart.monitoring import alarms, tasks
from mintmart.plans.build import publish_views
from mintmart.quality import (
    anomalies,
    delivery,
    freshness,
    offenders,
    quarantine,
    reconcile,
    registry,
)
from mintmart.quality.checks import health_summary
from mintmart.quality.trace import trace_events
from mintmart.sources.tables import SCHEMAS, read_table
from mintmart.thresholds import AlarmThresholds, HealthThresholds

commands = CommandRegistry()

# Maps each report to its function and argument names: models, input tables or `Context` attributes.
REPORTS = {
    "top_skus_by_revenue": (sales.top_skus_by_revenue, "fct_orders"),
    "catalog_listing": (sales.catalog_listing, "dim_card"),
    "weekly_demand_by_sku": (sales.weekly_demand_by_sku, "fct_orders"),
    "demand_by_player": (sales.demand_by_player, "fct_orders", "dim_card"),
    "demand_by_team": (sales.demand_by_team, "fct_orders", "dim_card"),
    "daily_revenue_by_status": (sales.daily_revenue_by_status, "fct_orders"),
    "monthly_net_revenue": (sales.monthly_net_revenue, ORDERS.name),
    "customer_purchasing": (customers.purchasing, "fct_orders"),
    "customer_cohort_retention": (customers.cohort_retention, "fct_orders"),
    "distinct_buyers": (estimates.distinct_buyers, "fct_orders", "dim_card"),
    "order_value_percentiles": (
        estimates.order_value_percentiles,
        "fct_orders",
        "dim_card",
    ),
    "defect_summary_by_sku": (
        production.defect_summary_by_sku,
        "fct_batch_performance",
    ),
    "batch_efficiency_daily": (production.daily_efficiency, "fct_batch_performance"),
    "defects_by_card": (
        production.defects_by_card_attributes,
        "fct_batch_performance",
        "dim_card",
    ),
    "defect_rate_control_limits": (control_limits, "fct_batch_performance", "dim_card"),
    "supply_and_demand": (
        production.supply_and_demand,
        "fct_orders",
        "fct_batch_performance",
        "dim_card",
    ),
    "order_latest_state": (orders.latest_state, ORDERS.name),
    "orders_with_recovered": (orders.with_recovered, RAW_TABLE),
    "dim_card_history": (history.dim_card_history, CATALOG.name),
    "late_dimension_skus": (
        history.late_dimension_skus,
        CATALOG.name,
        ORDERS.name,
        BATCHES.name,
    ),
    "model_catalog": (column_catalog, "models"),
    "null_values": (offenders.null_values, "models"),
    "repeated_keys": (offenders.repeated_keys, "models"),
    "unknown_statuses": (offenders.unknown_statuses, "models"),
    "negative_amounts": (offenders.negative_amounts, "models"),
    "impossible_defect_rates": (offenders.impossible_defect_rates, "models"),
    "facts_without_card": (offenders.facts_without_card, "models"),
    "health_summary": (health_summary, "models", "now", "health"),
    "freshness_by_source": (freshness.freshness_by_source, RAW_TABLE, "now", "health"),
    "daily_event_volume": (anomalies.daily_volume, RAW_TABLE),
    "revenue_anomaly": (anomalies.daily_revenue, "fct_orders", "health"),
    "defect_rate_anomaly": (
        anomalies.daily_defect_rate,
        "fct_batch_performance",
        "health",
    ),
    "quarantine_corrections": (quarantine.corrections, RAW_TABLE),
    "duplicate_deliveries": (delivery.duplicate_deliveries, RAW_TABLE),
    "conflicting_event_copies": (delivery.conflicting_copies, RAW_TABLE),
    "order_arrival_lateness": (delivery.arrival_lateness, ORDERS.name),
    "reconcile_daily_counts": (reconcile.daily_counts, "event_journal", RAW_TABLE),
    "reconcile_missing_events": (reconcile.missing_events, "event_journal", RAW_TABLE),
    "reconcile_changed_payloads": (
        reconcile.changed_payloads,
        "event_journal",
        RAW_TABLE,
    ),
    "payload_schema_report": (registry.fields_in_use, RAW_TABLE, "payload_fields"),
    "payload_schema_violations": (registry.violations, RAW_TABLE, "payload_fields"),
    "incoming_violations": (
        registry.incoming_violations,
        "broker_batches",
        "payload_fields",
    ),
    "ingest_dry_run": (messages.preview, "broker_batches"),
    "ingest_records": (live.dry_run, "broker_batches"),
    "ingest_document_records": (live.dry_run, "broker_documents"),
    "trace_events": (trace_events, "broker_batches", "bronze_files", RAW_TABLE, "now"),
    "ingest_landing_plan": (live.landing_plan, "broker_batches"),
    "alarm_errors_and_throttles": (alarms.count_breaches, "consumer_metrics", "alarms"),
    "alarm_duration_p95": (alarms.duration_breaches, "consumer_metrics", "alarms"),
    "alarm_episodes": (alarms.episodes, "consumer_metrics", "alarms"),
    "task_failure_alerts": (tasks.failure_alerts, "task_attempts"),
    "task_reliability": (tasks.reliability, "task_attempts"),
}

_QUERY_PACKAGES = (
    "ingest",
    "models",
    "plans",
    "incremental",
    "streaming",
    "quality",
    "monitoring",
    "analytics",
    "learning",
    "governance",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, folder)` functions in each `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"mintmart.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@commands.add(
    "report",
    "name",
    "warehouse",
    "raw",
    "inputs",
    "now",
    "output",
    *HEALTH_OPTIONS,
    *ALARM_OPTIONS,
)
def _report(job: Context) -> DataFrame | str:
    """Compute a report from the stored marts, the raw table and other input tables."""
    if job.args.name is None:
        return _format_listing(
            {name: function for name, (function, *_) in REPORTS.items()}
        )
    function, *arg_names = _get_choice(REPORTS, job.args.name)
    return function(*(_resolve_argument(job, name) for name in arg_names))


@commands.add("query", "name", "inputs", "output")
def _query(job: Context) -> DataFrame | str:
    """Run any job or report on a directory of input tables, writing only to scratch directories."""
    if job.args.name is None:
        return _format_listing(discover_queries())
    query = _get_choice(discover_queries(), job.args.name)
    input_dir = job.required("inputs")
    return query(job.spark, input_dir)


@commands.add("sql", "statement", "warehouse", "raw", "output")
def _sql(job: Context) -> DataFrame:
    """Run SQL on the warehouse tables and, if a raw table exists, the silver_ and gold_ views."""
    snapshot = job.warehouse.snapshot()
    for name in snapshot:
        snapshot.read(name).createOrReplaceTempView(name)
    if job.args.raw or RAW_TABLE in snapshot:
        publish_views(job.models)
    return job.spark.sql(job.args.statement)


@commands.add("folders", "warehouse")
def _folders(job: Context) -> str:
    """List the table version directories in the current warehouse snapshot."""
    return "\n".join(job.warehouse.snapshot().folders())


def _resolve_argument(
    job: Context, name: str
) -> DataFrame | Models | datetime | HealthThresholds | AlarmThresholds:
    if name in ("models", "now", "health", "alarms"):
        return getattr(job, name)
    if name in SCHEMAS and name != RAW_TABLE:
        return read_table(job.spark, job.required("inputs"), name)
    return job.models[name]


def _get_choice(choices: Mapping, name: str):
    if name not in choices:
        raise UsageError(f"there is no '{name}'; leave out --name for a list")
    return choices[name]


def _format_listing(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name:34}{f.__doc__.splitlines()[0]}" for name, f in functions.items()
    )
