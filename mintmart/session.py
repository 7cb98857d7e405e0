"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Settings that affect results. All of them can be set at runtime.
SQL_SETTINGS = {
    # Use UTC for day, week and month boundaries, and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Pickle executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("mintmart")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the Python call site of every column makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure(builder.config(map=defaults | (settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` to a session. The library's readers call this automatically."""
    for name, value in SQL_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mintmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/mintmart/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so the result survives executor loss."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def materialized(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Like `checkpointed`, but write Parquet so readers can prune columns and partitions."""
    folder = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a job's status records."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
