"""Load each Bronze file into the raw table exactly once."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.ingest.raw_table import EVENT_COLUMNS, append_events
from mintmart.ingest.records import is_valid_record, parse_records
from mintmart.operators.lookup import Dimension
from mintmart.session import checkpointed, in_parallel
from mintmart.sources.objects import list_objects, read_objects
from mintmart.sources.warehouse import Transaction, Warehouse

LOAD_HISTORY = "load_history"
REJECTED_RECORDS = "rejected_records"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Loaded and rejected row counts for a single load."""

    rows_loaded: int
    rows_rejected: int


def load_bronze(
    bronze: str, warehouse: Warehouse, since: date | None = None
) -> LoadReport:
    """Load the Bronze files that are not in the load history, without opening any others.

    With `since`, earlier date partitions are pruned from the listing and history, so the cost does
    not grow with Bronze. Late-arriving files in those partitions need a load without `since`.
    """
    with warehouse.update() as txn:
        listing = list_objects(warehouse.spark, bronze, since)
        if LOAD_HISTORY in txn:
            day, history = F.col("directory_day"), txn.read(LOAD_HISTORY)
            history = (
                history.filter(day.isNull() | (day >= since)) if since else history
            )
            listing = listing.join(
                history.select("object_key"), "object_key", "left_anti"
            )
        return _load(read_objects(listing, bronze), txn)


def load_arrivals(
    listing: DataFrame, bronze: str, warehouse: Warehouse, full_scan: bool
) -> LoadReport:
    """Like `load_bronze`, but for a micro-batch from `stream_listing`.

    With `full_scan`, also list all of Bronze to pick up the empty and hidden files the stream skips.
    """
    is_skipped = (F.col("bytes") == 0) | F.col("path").rlike(r"(^|/)[._]")
    candidates = listing.filter(~is_skipped)
    if full_scan:
        skipped = list_objects(warehouse.spark, bronze).filter(is_skipped)
        candidates = skipped.select(*listing.columns).unionByName(candidates)
    with warehouse.update() as txn:
        return _load(
            read_objects(_filter_new_files(checkpointed(candidates), txn), bronze), txn
        )


def load_files(files: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Like `load_bronze`, but for a DataFrame with one (object_key, content) row per file."""
    with warehouse.update() as txn:
        return _load(_filter_new_files(files.select("object_key", "content"), txn), txn)


def _parse_partition_date() -> Column:
    """Extract the partition date from object_key, or null if the path has no valid dt partition."""
    return F.regexp_extract(
        "object_key", r"(?:^|/)dt=([1-9]\d{3}-\d\d-\d\d)/", 1
    ).try_cast("date")


def _filter_new_files(files: DataFrame, txn: Transaction) -> DataFrame:
    """Drop loaded files via a key-only lookup in their history partitions. Expects few matches."""
    if LOAD_HISTORY not in txn:
        return files
    day = F.col("directory_day")
    days = files.agg(F.collect_set(_parse_partition_date())).first()[0]
    history = (
        txn.read(LOAD_HISTORY)
        .filter(day.isNull() | day.isin(days))
        .select("object_key")
    )
    loaded_keys = history.join(files.select("object_key"), "object_key", "left_semi")
    return Dimension(loaded_keys, ["object_key"]).orphans(files)


def _load(files: DataFrame, txn: Transaction) -> LoadReport:
    """Write valid records, rejected records and load history in one transaction for consistency."""
    reason = F.col("reject_reason")
    records = checkpointed(
        parse_records(files).select(
            "object_key",
            *EVENT_COLUMNS,
            is_valid_record().alias("good"),
            reason,
            F.when(reason.isNotNull(), F.col("record")).alias("record"),
        )
    )
    count_exprs = [
        F.count_if("good").alias("rows_loaded"),
        F.count(reason).alias("rows_rejected"),
    ]
    totals = records.agg(F.count("*"), *count_exprs).first()
    if totals[0] or LOAD_HISTORY not in txn:
        rejected = records.filter(reason.isNotNull()).select(
            "object_key", reason, "record"
        )
        history = _with_status(records.groupBy("object_key").agg(*count_exprs))
        writes = [
            lambda: append_events(txn, records.filter("good")),
            lambda: txn.append(REJECTED_RECORDS, rejected.hint("rebalance")),
            lambda: txn.append(LOAD_HISTORY, history, ["directory_day"]),
        ]
        in_parallel(txn.spark, lambda write: write(), writes)
    report = LoadReport(totals.rows_loaded, totals.rows_rejected)
    logger.info("%s", report)
    return report


def _with_status(counts: DataFrame) -> DataFrame:
    loaded = F.col("rows_loaded")
    rejected = F.col("rows_rejected")
    status = (
        F.when(loaded + rejected == 0, "empty")
        .when(rejected == 0, "loaded")
        .when(loaded == 0, "failed")
        .otherwise("partially_loaded")
    )
    return counts.select(
        "object_key",
        (loaded + rejected).alias("rows_parsed"),
        loaded,
        rejected,
        status.alias("status"),
        F.current_timestamp().alias("loaded_at"),
        _parse_partition_date().alias("directory_day"),
    )
