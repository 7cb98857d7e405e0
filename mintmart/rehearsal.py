"""Replay static tables through the stateful jobs under production-like conditions.

In production, rows arrive late, duplicated and out of order, and jobs are stopped and restarted.
These helpers simulate that for a whole table, without inventing, modifying or dropping any row.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintmart.session import new_scratch_path
from mintmart.sources.state import Folder
from mintmart.sources.tables import read_table, stream_input
from mintmart.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def make_out_of_order_batches(
    events_df: DataFrame, start: datetime, end: datetime
) -> list[DataFrame]:
    """Return four batches: rows in [start, end), later rows, the rest, and the later rows again."""
    inserted_at = F.col("inserted_at")
    later_df = events_df.filter(inserted_at >= F.lit(end))
    return [
        events_df.filter((inserted_at >= F.lit(start)) & (inserted_at < F.lit(end))),
        later_df,
        events_df.filter(inserted_at.isNull() | (inserted_at < F.lit(start))),
        later_df,
    ]


def stream_with_restart(
    spark: SparkSession,
    folder: str,
    table: str,
    job: Callable[..., StreamingQuery],
    **job_kwargs,
) -> None:
    """Stream a table in two halves, stopping after the first and restarting from the checkpoint.

    `job` is called with the stream, a checkpoint location and `job_kwargs`. Rows are split by
    content hash rather than by timestamp, so the second half contains many late-arriving rows.
    """
    scratch_folder = Folder(spark, new_scratch_path(spark, "stream"))
    df = read_table(spark, folder, table)
    half = F.when(F.xxhash64(*df.columns) < 0, "first").otherwise("second")
    df.withColumn("half", half).write.partitionBy("half").parquet(
        f"{scratch_folder.uri}/waiting"
    )
    df.filter(F.lit(False)).write.parquet(f"{scratch_folder.uri}/inbox")
    for name in ("first", "second"):
        if scratch_folder.has(f"waiting/half={name}"):
            scratch_folder.rename(f"waiting/half={name}", f"inbox/{name}")
        stream_df = stream_input(spark, table, f"{scratch_folder.uri}/inbox")
        job(
            stream_df, checkpoint=f"{scratch_folder.uri}/checkpoint", **job_kwargs
        ).awaitTermination()
