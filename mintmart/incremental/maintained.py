"""Upserted and derived incremental tables. Both rewrite only partitions affected by new rows.

A partition is a day or a hash bucket. Each `refresh` returns the partitions it overwrote, so
downstream tables know what to recompute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.models.staging import DEDUP_ORDER, EVENT_KEY
from mintmart.operators.latest import latest_per_key_repartitioned
from mintmart.operators.sieve import BloomFilter
from mintmart.session import checkpointed, in_parallel
from mintmart.sources.warehouse import PARTITION_COLUMN, Transaction

# Columns that every `UpsertTable` stores to rank an event against later duplicates.
RANKING_COLUMNS = ("event_type", "event_id", "source", "payload", "inserted_at")

# Changing the bucket count requires a full rebuild of existing tables.
_NUM_BUCKETS = 32

# The key index rolls over to a new generation at this many keys (about 1 GB).
_GENERATION_KEYS = 100_000_000

Partitioner = Callable[[], Column]


def partition_by_day(time: str) -> Partitioner:
    """Partition by day of a date or timestamp column, with a separate partition for nulls."""
    return lambda: F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("undated"))


def partition_by_bucket(key: str) -> Partitioner:
    """Hash-partition on `key` into a fixed number of buckets."""
    return lambda: F.pmod(F.xxhash64(key), _NUM_BUCKETS).cast("string")


def collect_partitions(rows: DataFrame, partition_expr: Column) -> set[str]:
    """Collect distinct partition values. The result is small, bounded by the day or bucket count."""
    return set(rows.agg(F.collect_set(partition_expr)).first()[0])


def upsert(
    txn: Transaction,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    partitions: set[str],
    matched_df: DataFrame | None = None,
) -> None:
    """Upsert `rows` by `keys`. `partitions` must cover both the incoming and the replaced rows.

    `matched_df` is the subset of `rows` whose keys already exist, if known to the caller.
    """
    unchanged_df = None
    if name in txn:
        updates_df = rows if matched_df is None else matched_df
        key_hash = F.xxhash64(*keys)
        candidates_df, unchanged_df = BloomFilter(updates_df, key_hash).split(
            txn.read(name, partitions), key_hash
        )
        updates_df = updates_df.select(F.struct(*keys).alias("_newer"))
        unmatched_df = candidates_df.join(
            updates_df, F.struct(*keys) == F.col("_newer"), "left_anti"
        )
        rows = unmatched_df.unionByName(rows)
        unchanged_df = unchanged_df.withColumn(PARTITION_COLUMN, partition_expr)
    txn.replace_parts(
        name,
        rows.withColumn(PARTITION_COLUMN, partition_expr),
        partitions,
        unchanged_df,
    )


class IncrementalTable(Protocol):
    """A table refreshed from changes to its `sources`, or from raw events if it has none."""

    name: str
    sources: tuple[str, ...]

    def refresh(self, txn: Transaction, *inputs: DataFrame | set[str]) -> set[str]: ...


@dataclass(frozen=True)
class UpsertTable:
    """Stores the highest-ranked version of each event, optionally filtered by `event_type`.

    `shape` transforms raw rows into table rows and must preserve the columns passed to it. A new
    version may belong to a different partition than the one it replaces, so the narrow index table
    `<name>_keys` maps each event's key hash to the partitions it has been written to.

    The index grows in generations, each with one partition per bucket. New keys are random and hit
    every bucket, so they are added only to the latest generation; earlier ones are immutable.
    """

    name: str
    layout: Partitioner
    event_type: str | None = None
    shape: Callable[[DataFrame, Sequence[str]], DataFrame] = (
        lambda rows, cols: rows.select(*cols)
    )
    sources: ClassVar[tuple[str, ...]] = ()

    def refresh(self, txn: Transaction, events_df: DataFrame) -> set[str]:
        """Merge raw events. Payloads are parsed last, and only for new or updated events."""
        copies = events_df.select(*EVENT_KEY, *DEDUP_ORDER.columns)
        if self.event_type:
            copies = copies.filter(F.col("event_type") == self.event_type)
        latest_df = latest_per_key_repartitioned(copies, EVENT_KEY, DEDUP_ORDER)
        if self.name in txn:
            latest_df = self._superseding(txn, checkpointed(latest_df))
        else:
            latest_df = latest_df.withColumn("_vacated", F.lit(None).cast("string"))
        changes_df = checkpointed(self.shape(latest_df, [*RANKING_COLUMNS, "_vacated"]))

        partition_sets = changes_df.agg(
            F.collect_set(self.layout()), F.collect_set("_vacated")
        ).first()
        partitions = {*partition_sets[0], *partition_sets[1]}
        if partitions or self.name not in txn:
            upserts_df = changes_df.drop("_vacated")
            matched_df = changes_df.dropna(subset="_vacated")
            writes = [
                lambda: upsert(
                    txn,
                    self.name,
                    upserts_df,
                    EVENT_KEY,
                    self.layout(),
                    partitions,
                    matched_df,
                ),
                lambda: self._remember(txn, changes_df),
            ]
            in_parallel(txn.spark, lambda write: write(), writes)
        return partitions

    @property
    def _keys(self) -> str:
        return f"{self.name}_keys"

    def _superseding(self, txn: Transaction, copies: DataFrame) -> DataFrame:
        """Return new or higher-ranked events, with the replaced row's partition as `_vacated`.

        Only events that may exist on both sides are joined, to avoid shuffling the other payloads.
        """
        key_hash = F.xxhash64(*EVENT_KEY)
        hashes_df = copies.select(key_hash.alias("key_hash"))
        buckets = collect_partitions(hashes_df, partition_by_bucket("key_hash")())
        index_partitions = {
            p for p in txn.parts(self._keys) if str(int(p) % _NUM_BUCKETS) in buckets
        }
        index_df = txn.read(self._keys, index_partitions)
        matches_df = checkpointed(index_df.join(hashes_df, "key_hash", "left_semi"))
        bloom_filter = BloomFilter(matches_df, F.col("key_hash"))
        existing_df, _ = bloom_filter.split(
            txn.read(self.name, collect_partitions(matches_df, F.col("part"))), key_hash
        )
        candidates_df, new_df = bloom_filter.split(copies, key_hash)
        key = F.struct(*EVENT_KEY)
        rank = DEDUP_ORDER.rank()
        existing_ranks_df = existing_df.select(
            key.alias("_key"), rank.alias("_rank"), self.layout().alias("_vacated")
        )
        return (
            candidates_df.join(existing_ranks_df, key == F.col("_key"), "left")
            .filter(F.col("_rank").isNull() | (rank > F.col("_rank")))
            .drop("_key", "_rank")
            .unionByName(new_df, allowMissingColumns=True)
        )

    def _remember(self, txn: Transaction, rows: DataFrame) -> None:
        new_or_moved_df = rows.filter(~self.layout().eqNullSafe(F.col("_vacated")))
        index_df = new_or_moved_df.select(
            F.xxhash64(*EVENT_KEY).alias("key_hash"), self.layout().alias("part")
        )
        offset = self._open_generation(txn) * _NUM_BUCKETS
        partition_expr = (partition_by_bucket("key_hash")().cast("int") + offset).cast(
            "string"
        )
        partitions = collect_partitions(index_df, partition_expr)
        if self._keys in txn:
            index_df = txn.read(self._keys, partitions).unionByName(index_df)
        txn.replace_parts(
            self._keys,
            index_df.withColumn(PARTITION_COLUMN, partition_expr),
            partitions,
        )

    def _open_generation(self, txn: Transaction) -> int:
        """Return the index generation for new keys: the latest, or the next if that one is full."""
        if self._keys not in txn:
            return 0
        generations = {p: int(p) // _NUM_BUCKETS for p in txn.parts(self._keys)}
        latest = max(generations.values(), default=0)
        index_df = txn.read(
            self._keys, [p for p in generations if generations[p] == latest]
        )
        return latest if index_df.count() < _GENERATION_KEYS else latest + 1


@dataclass(frozen=True)
class Derived:
    """A table in which each partition depends only on the source partition of the same name.

    Affected partitions are recomputed from the stored source. Applying deltas would be cheaper,
    but would accumulate floating-point error in sums and could not restore a SKU's previous
    catalog entry.
    """

    name: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    layout: Partitioner

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.source,)

    def refresh(self, txn: Transaction, partitions: set[str]) -> set[str]:
        """Recompute the `partitions` changed in the source, or build the table if it is missing."""
        if self.name not in txn:
            partitions = txn.parts(self.source)
        elif not partitions:
            return partitions
        df = self.build(txn.read(self.source, partitions))
        txn.replace_parts(
            self.name,
            checkpointed(df).withColumn(PARTITION_COLUMN, self.layout()),
            partitions,
        )
        return partitions
