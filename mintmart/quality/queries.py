"""Entry points that run each data test and quality check on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from mintmart.functions.periods import utc
from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.staging import ORDERS
from mintmart.quality import (
    anomalies,
    data_tests,
    delivery,
    freshness,
    offenders,
    quarantine,
    reconcile,
    registry,
)
from mintmart.quality.checks import health_summary
from mintmart.quality.trace import trace_events
from mintmart.rehearsal import create_scratch_warehouse
from mintmart.sources.tables import read_table


def data_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count for each declared test."""
    models = Models.from_folder(spark, folder).with_materialized()
    return data_tests.report(models, data_tests.declared_tests())


def null_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that fail a not-null test, with the columns needed to trace them."""
    return offenders.null_values(Models.from_folder(spark, folder).with_materialized())


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys that fail a uniqueness test."""
    return offenders.repeated_keys(
        Models.from_folder(spark, folder).with_materialized()
    )


def unknown_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order statuses outside the accepted values, with their row counts."""
    return offenders.unknown_statuses(Models.from_folder(spark, folder))


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged orders with a negative quantity or price, once per failing column."""
    return offenders.negative_amounts(Models.from_folder(spark, folder))


def impossible_defect_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged batches with a defect rate outside [0, 1]."""
    return offenders.impossible_defect_rates(Models.from_folder(spark, folder))


def facts_without_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned facts: orders and batches whose sku is not in the card dimension."""
    models = Models.from_folder(spark, folder).with_materialized(["dim_card"])
    return offenders.facts_without_card(models)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw table's freshness as of three timestamps in early July 2024."""
    as_of_times = [
        utc("2024-07-01T12:00"),
        utc("2024-07-02T06:00"),
        utc("2024-07-03T06:00"),
    ]
    return freshness.source_freshness(read_table(spark, folder, RAW_TABLE), as_of_times)


def freshness_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Report each producer's freshness and last-24-hour volume as of 2024-07-01 06:00."""
    return freshness.freshness_by_source(
        read_table(spark, folder, RAW_TABLE), utc("2024-07-01T06:00")
    )


def adhoc_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the health summary as of 2024-07-03 06:00."""
    return health_summary(Models.from_folder(spark, folder), utc("2024-07-03T06:00"))


def volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days with a spike or drop in raw event volume."""
    return anomalies.find_volume_anomalies(read_table(spark, folder, RAW_TABLE))


def daily_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily raw event volume with its rolling average."""
    return anomalies.daily_volume(read_table(spark, folder, RAW_TABLE))


def revenue_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, flagging anomalies against the rolling average."""
    return anomalies.daily_revenue(Models.from_folder(spark, folder)["fct_orders"])


def defect_rate_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily defect rate, flagging anomalies against the rolling average."""
    return anomalies.daily_defect_rate(
        Models.from_folder(spark, folder)["fct_batch_performance"]
    )


def quarantine_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid events separately and return the invalid ones with their reasons."""
    return quarantine.split_events(
        read_table(spark, folder, RAW_TABLE), create_scratch_warehouse(spark)
    )


def quarantine_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Match each 'bad_value' event to the later event that corrected it, if any."""
    return quarantine.corrections(read_table(spark, folder, RAW_TABLE))


def reconcile_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare journal and raw event counts per event type and day."""
    journal = read_table(spark, folder, "event_journal")
    return reconcile.daily_counts(journal, read_table(spark, folder, RAW_TABLE))


def reconcile_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events present only in the journal or only in the raw table."""
    journal = read_table(spark, folder, "event_journal")
    return reconcile.missing_events(journal, read_table(spark, folder, RAW_TABLE))


def reconcile_changed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events whose journal payload matches none of their raw records."""
    journal = read_table(spark, folder, "event_journal")
    return reconcile.changed_payloads(journal, read_table(spark, folder, RAW_TABLE))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate delivery rate per event type and day."""
    return delivery.duplicate_deliveries(read_table(spark, folder, RAW_TABLE))


def conflicting_event_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event ids that have conflicting duplicates."""
    return delivery.conflicting_copies(read_table(spark, folder, RAW_TABLE))


def order_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of order arrival lag per source."""
    return delivery.arrival_lateness(ORDERS.build(read_table(spark, folder, RAW_TABLE)))


def bronze_landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return queue latency and Bronze write latency per source and landing date."""
    return delivery.compute_landing_latency(read_table(spark, folder, "bronze_files"))


def payload_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """List every observed payload field and type, and whether the registry declares it."""
    declared_fields = read_table(spark, folder, "payload_fields")
    return registry.fields_in_use(read_table(spark, folder, RAW_TABLE), declared_fields)


def payload_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw event's missing required fields and type mismatches, deduplicated."""
    declared_fields = read_table(spark, folder, "payload_fields")
    return registry.violations(
        read_table(spark, folder, RAW_TABLE), declared_fields
    ).distinct()


def incoming_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize schema violations in pending deliveries per producer."""
    deliveries = read_table(spark, folder, "broker_batches")
    return registry.incoming_violations(
        deliveries, read_table(spark, folder, "payload_fields")
    )


def trace_events_across_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the furthest layer each event has reached and its wait time as of 2024-07-03."""
    layers = (
        read_table(spark, folder, name)
        for name in ("broker_batches", "bronze_files", RAW_TABLE)
    )
    return trace_events(*layers, utc("2024-07-03"))
