"""Named Parquet tables under one root directory, with atomic multi-table commits.

Plain Parquet has no MERGE, and Spark's overwrite mode deletes a table before writing the new one.
Jobs therefore write only to new directories, then commit a manifest listing the directories of each
table. Until the commit, readers see the previous snapshot, so a failed job leaves tables unchanged.

    <root>/<table>/_version=<n>/             appended rows
    <root>/<table>/_version=<n>/_part=<p>/   one partition of a table overwritten by partition
    <root>/_manifest/<n>.json                the current directories of every table

Reads scan those directories directly. Concurrent writers are not supported. No files are deleted.
"""

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mintmart.functions.text import format_sql_literals
from mintmart.session import configure, create_literal_df
from mintmart.sources.state import Folder, SavedState

PARTITION_COLUMN = "_part"
_VERSION_COLUMN = "_version"
_TASKS_COLUMN = "_tasks"
_ROWS_PER_FILE = 1_000_000

# _ROWS_PER_FILE divided by this is the target row count for a lightly loaded task.
_SHARES_PER_FILE = 4

# Partitions are compacted once their file count reaches this multiple of the target.
_COMPACTION_FILE_RATIO = 4


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass
class _ManifestEntry:
    """A table's entry in the manifest."""

    schema: dict
    partition_by: list[str]
    sort_by: list[str]
    versions: list[str] = field(default_factory=list)
    version_of_part: dict[str, str] = field(default_factory=dict)
    taken_up_to: dict[str, str] = field(default_factory=dict)
    published_as: str | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Snapshot:
    """A point-in-time view of a warehouse's tables."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict | None) -> None:
        self.spark = spark
        self._root = root
        self._tables = {
            name: _ManifestEntry(**table)
            for name, table in deepcopy(manifest or {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        return self._scan(name, self._folders(name, partitions))

    def parts(self, name: str) -> set[str]:
        """Return the table's non-empty partitions, as `PARTITION_COLUMN` values."""
        return set(self._table(name).version_of_part)

    def folders(self) -> list[str]:
        """Return the data directories in use. Others can be vacuumed once they have no readers."""
        return [path for name in self for path in self._folders(name)]

    def published_views(self) -> dict[str, str]:
        """Map each published view name to the SQL that reads its table's current directories.

        Tables are published as views because a session caches a catalog table's location and would
        keep reading a stale version.
        """
        table_by_view = {
            table.published_as: name for name, table in self._tables.items()
        }
        return {
            view: self._statement(name) for view, name in table_by_view.items() if view
        }

    def _statement(self, name: str) -> str:
        table = self._table(name)
        is_empty = not self.read(name).inputFiles()
        columns = ", ".join(
            f"CAST({'NULL' if is_empty else column} AS {data_type}) AS {column}"
            for column, data_type in (
                (f"`{f.name}`", f.dataType.simpleString()) for f in table.struct
            )
        )
        if is_empty:
            return f"SELECT {columns} WHERE false"
        key_expr = (
            _VERSION_COLUMN
            if table.versions
            else f"concat({_VERSION_COLUMN}, '/', {PARTITION_COLUMN})"
        )
        current_keys = table.versions or [
            f"{v}/{partition}" for partition, v in table.version_of_part.items()
        ]
        source = f"parquet.`{self._root}/{name}`"
        return f"SELECT {columns} FROM {source} WHERE {key_expr} IN ({format_sql_literals(*current_keys)})"

    def _folders(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        table = self._table(name)
        partition_versions = table.version_of_part
        selected = sorted(
            partition_versions
            if partitions is None
            else partition_versions.keys() & partitions
        )
        append_paths = [self._folder(name, version) for version in table.versions]
        return append_paths + [
            f"{self._folder(name, partition_versions[p])}/{PARTITION_COLUMN}={p}"
            for p in selected
        ]

    def _table(self, name: str) -> _ManifestEntry:
        if name not in self:
            raise TableNotFoundError(f"no table {name} in {self._root}")
        return self._tables[name]

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self._tables[name].struct
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._root}/{name}"
        )
        return reader.parquet(*paths).select(*schema.names)

    def _folder(self, name: str, version: str) -> str:
        return f"{self._root}/{name}/{_VERSION_COLUMN}={version}"


class Transaction(Snapshot):
    """Uncommitted changes, visible only within this transaction. At most one write per table."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict | None, number: int
    ) -> None:
        super().__init__(spark, root, manifest)
        self.before = Snapshot(spark, root, manifest)
        self._version = f"{number:08d}-{uuid.uuid4().hex[:12]}"

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        published_as = self._tables.pop(name).published_as if name in self else None
        self._declare(name, df, partition_by, sort_by).published_as = published_as
        return self.append(name, df, partition_by, sort_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append `df` and return its rows read back from storage. The first write sets the layout."""
        table = self._declare(name, df, partition_by, sort_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        path = self._folder(name, self._version)
        df.write.partitionBy(*table.partition_by).parquet(path)
        table.versions.append(self._version)
        return self._scan(name, [path])

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partitions: Iterable[str] = (),
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in `df`'s `PARTITION_COLUMN` and drop any others in `partitions`.

        `df` is counted before it is written and must not change in between. Each partition gets one
        file, and one task, per million rows or so. All other partitions are left unchanged.

        `retained_df` holds additional rows to write, read from the table's own files. If it is
        large, it is copied without a shuffle, unless its partitions need compaction.
        """
        table = self._declare(name, df.drop(PARTITION_COLUMN))
        row_counts = _count_rows_by_partition(df)
        retained_counts = (
            Counter() if retained_df is None else _count_rows_by_partition(retained_df)
        )
        if retained_counts.total() > _ROWS_PER_FILE / _SHARES_PER_FILE and _is_compact(
            retained_df, retained_counts
        ):
            output_df = _repartition_for_write(df, row_counts).unionByName(retained_df)
        else:
            output_df = _repartition_for_write(
                df.unionByName(retained_df) if retained_counts else df,
                row_counts + retained_counts,
            )
        row_counts += retained_counts
        if row_counts:
            path = self._folder(name, self._version)
            output_df.write.partitionBy(PARTITION_COLUMN).parquet(
                path, compression="zstd"
            )
        for partition in partitions:
            table.version_of_part.pop(partition, None)
        table.version_of_part |= dict.fromkeys(row_counts, self._version)

    def take_new(self, name: str, reader: str) -> DataFrame:
        """Return the rows appended since `reader`'s last committed offset, and advance the offset.

        After the table is overwritten or compacted, all of its rows are returned again.
        """
        table = self._table(name)
        last_read_version = table.taken_up_to.get(reader, "")
        new_versions = [
            version for version in table.versions if version > last_read_version
        ]
        if new_versions:
            table.taken_up_to[reader] = new_versions[-1]
        return self._scan(
            name, [self._folder(name, version) for version in new_versions]
        )

    def compact(self, name: str) -> None:
        """Compact a table's appends into one version. `replace_parts` does its own compaction."""
        table, df = self._table(name), self.read(name)
        if not table.versions:
            return
        # The hash lets rows with identical partition and sort keys span several tasks.
        range_keys = [*table.partition_by, *table.sort_by, F.xxhash64(*df.columns)]
        self.replace(
            name, df.repartitionByRange(*range_keys), table.partition_by, table.sort_by
        )

    def publish_as(self, name: str, view_name: str) -> None:
        """Expose the table as a catalog view, starting with this transaction."""
        self._table(name).published_as = view_name

    def drop(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        del self._tables[name]

    def manifest(self) -> dict:
        """Return the manifest that committing this transaction would write."""
        return {name: asdict(table) for name, table in self._tables.items()}

    def _declare(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> _ManifestEntry:
        new_entry = _ManifestEntry(
            df.schema.jsonValue(), list(partition_by), list(sort_by)
        )
        table = self._tables.setdefault(name, new_entry)
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in table.struct
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return table


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = Folder(spark, root).uri
        self._manifest = SavedState(spark, f"{self.root}/_manifest")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._manifest.latest()[1])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        number, manifest = self._manifest.latest()
        transaction = Transaction(self.spark, self.root, manifest, number + 1)
        initial_manifest = transaction.manifest()
        yield transaction
        if transaction.manifest() != initial_manifest:
            self._manifest.write(number, transaction.manifest())
        for view, statement in transaction.published_views().items():
            self.create_view(view, statement)

    def publish(self, view_names: Mapping[str, str]) -> None:
        """Publish tables as catalog views, such as 'gold.dim_card', refreshed on every commit."""
        with self.update() as transaction:
            for table, name in view_names.items():
                transaction.publish_as(table, name)

    def create_view(self, name: str, statement: str) -> None:
        """Create or replace `<database>.<view>` in the session's catalog."""
        database = name.partition(".")[0]
        location = format_sql_literals(f"{self.root}/_catalog/{database}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")

    def replace(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df`, commit, and return the rows read back from storage."""
        with self.update() as transaction:
            return transaction.replace(name, df, sort_by=sort_by)


def _count_rows_by_partition(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy(PARTITION_COLUMN).count().collect()))


def _target_file_counts(row_counts: Counter[str]) -> dict[str, int]:
    return {
        partition: math.ceil(count / _ROWS_PER_FILE)
        for partition, count in row_counts.items()
    }


def _is_compact(stored_df: DataFrame, row_counts: Counter[str]) -> bool:
    return len(stored_df.inputFiles()) < _COMPACTION_FILE_RATIO * sum(
        _target_file_counts(row_counts).values()
    )


def _repartition_for_write(df: DataFrame, row_counts: Counter[str]) -> DataFrame:
    """Repartition `df` so each output file's rows share a task, given row counts per partition.

    The task count scales with the total row count, so no task gets much more than one full file.
    """
    spark = df.sparkSession
    min_tasks = math.ceil(row_counts.total() / _ROWS_PER_FILE * _SHARES_PER_FILE)
    num_tasks = max(spark.sparkContext.defaultParallelism, min_tasks)
    assignments_df = create_literal_df(
        spark,
        _assign_files_to_tasks(row_counts, num_tasks).items(),
        f"{PARTITION_COLUMN} string, {_TASKS_COLUMN} array<int>",
    )
    file_index = F.pmod(F.xxhash64(*df.columns), F.size(_TASKS_COLUMN)).cast("int")
    assigned_df = df.join(F.broadcast(assignments_df), PARTITION_COLUMN, "left")
    return assigned_df.repartitionById(
        num_tasks, F.get(_TASKS_COLUMN, file_index)
    ).select(df.columns)


def _assign_files_to_tasks(
    row_counts: Counter[str], num_tasks: int
) -> dict[str, list[int]]:
    """Assign each partition's files to tasks greedily: largest first, to the least-loaded task.

    Hash partitioning could cause skew, with several large files in one task and none in others.
    """
    file_counts = _target_file_counts(row_counts)
    task_loads = [(0.0, task) for task in range(num_tasks)]
    assignments = {partition: [] for partition in file_counts}
    for partition in sorted(
        file_counts, key=lambda p: row_counts[p] / file_counts[p], reverse=True
    ):
        for _ in range(file_counts[partition]):
            load, task = task_loads[0]
            heapq.heapreplace(
                task_loads,
                (load + row_counts[partition] / file_counts[partition], task),
            )
            assignments[partition].append(task)
    return assignments
