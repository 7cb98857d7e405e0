"""Reconcile the journal with the raw table to find missing events and payload mismatches.

The tables are unioned and aggregated rather than joined, which avoids many-to-many fan-out when
an id has duplicates on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.ingest.backfill import BACKFILL_SOURCE
from mintmart.operators.compare import union_all
from mintmart.quality.content import find_conflicting_duplicates


def daily_counts(journal: DataFrame, raw: DataFrame) -> DataFrame:
    """Count distinct event ids per type and day in journal, raw and live (non-backfill) rows."""
    count_columns = ("journal_events", "raw_events_seen", "live_events")
    group_keys = ["event_type", "event_date"]
    columns = ["event_type", F.to_date("inserted_at").alias("event_date"), "event_id"]
    is_live = ~F.col("source").eqNullSafe(BACKFILL_SOURCE)
    events = union_all(
        [
            journal.select(*columns, F.lit(True).alias("journal_events")),
            raw.select(
                *columns,
                F.lit(True).alias("raw_events_seen"),
                is_live.alias("live_events")
            ),
        ]
    )
    has_id = F.col("event_id").isNotNull()
    return (
        events.groupBy(*group_keys, "event_id")
        .agg(*(F.bool_or(name).alias(name) for name in count_columns))
        .groupBy(*group_keys)
        .agg(*(F.count_if(has_id & F.col(name)).alias(name) for name in count_columns))
        .withColumn("gap", F.col("journal_events") - F.col("raw_events_seen"))
    )


def missing_events(journal: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the event ids present in only one of the two tables.

    A raw-only id is reported only if it first appears within the journal's time range.
    """
    columns = ["event_id", "inserted_at"]
    events = union_all(
        [
            journal.select(*columns, F.lit(True).alias("in_journal")),
            raw.select(*columns),
        ]
    )
    counts = (
        events.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(
            F.count("in_journal").alias("in_journal"),
            F.min("inserted_at").alias("first_inserted_at"),
            F.count("*").alias("copies"),
        )
    )
    min_ts, max_ts = (
        journal.agg(agg_fn("inserted_at")).scalar() for agg_fn in (F.min, F.max)
    )
    in_journal = F.col("in_journal")
    finding = F.when(in_journal == F.col("copies"), "missing_in_raw").when(
        (in_journal == 0) & F.col("first_inserted_at").between(min_ts, max_ts),
        "missing_in_journal",
    )
    return counts.select(
        "event_id", finding.alias("finding"), "first_inserted_at", "copies"
    ).dropna(subset="finding")


def changed_payloads(journal: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the events in both tables with a journal payload that matches no raw record.

    Count reconciliation can't detect these mismatches, and backfilling them may change the marts.
    """
    event_keys = ["event_type", "event_id"]
    events = union_all(
        df.select(*event_keys, "payload", F.lit(in_raw).alias("in_raw"))
        for df, in_raw in ((journal, False), (raw, True))
    )
    return (
        find_conflicting_duplicates(events)
        .groupBy(*event_keys, "content")
        .agg(
            F.count_if("in_raw").alias("raw"),
            F.count_if(~F.col("in_raw")).alias("journal"),
        )
        .groupBy(*event_keys)
        .agg(
            F.sum("journal").alias("journal_copies"),
            F.sum("raw").alias("raw_copies"),
            F.count_if(F.col("raw") == 0).alias("unmatched_payloads"),
        )
        .filter((F.col("raw_copies") > 0) & (F.col("unmatched_payloads") > 0))
    )
