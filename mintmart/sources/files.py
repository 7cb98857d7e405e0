"""Read text files with Spark's built-in file sources, best suited to a few large files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.session import configure, create_literal_df
from mintmart.sources.keys import file_object_key, relative_file_path
from mintmart.sources.state import Folder
from mintmart.sources.tables import file_stream_reader


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return `object_key` and `line` for every line under `folder`, or no rows if it is missing."""
    root = Folder(configure(spark), folder)
    if not root.has(""):
        return create_literal_df(spark, [], "object_key string, line string")
    lines_df = spark.read.text(root.uri, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        file_object_key(root.uri).alias("object_key"), F.col("value").alias("line")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read saved broker deliveries, one per file, as `delivery_id`, `received_at` and `content`."""
    return _as_documents(
        configure(spark).read.text(path, wholetext=True, recursiveFileLookup=True)
    )


def stream_documents(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_documents`, but stream files as they arrive under `input_path`."""
    return _as_documents(
        file_stream_reader(spark, files_per_batch).text(input_path, wholetext=True)
    )


def stream_listing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `path`, `object_key` and `bytes` for new files under `folder` without opening them.

    Empty files trigger a micro-batch but produce no row. Names starting with '.' or '_' are ignored.
    """
    uri = Folder(spark, folder).uri
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = file_stream_reader(spark, files_per_batch).load(
        uri, "binaryFile", schema
    )
    return files_df.select(
        relative_file_path(uri).alias("path"),
        file_object_key(uri).alias("object_key"),
        F.col("length").alias("bytes"),
    )


def _as_documents(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("delivery_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("content"),
    )
