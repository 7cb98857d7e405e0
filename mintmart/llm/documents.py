"""Shared helpers for reading and identifying documents in the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Coerce to valid UTF-8: nulls become empty strings and invalid sequences become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated.

    The key is a struct, so null fields compare equal. Rows with the same id and text share a key.
    Fields are nullable to match the stored schema, since a cast in a join would add a shuffle.
    """
    fields = F.struct("doc_id", F.xxhash64(sanitize_text()))
    return fields.cast("struct<doc_id: long, text_hash: long>")


def deduplicate_by_key(df: DataFrame, key_counts: DataFrame, key: str) -> DataFrame:
    """Return one row of `df` per `key` in the materialized table `key_counts`.

    `key_counts` holds each key's row count in `copies`. Any duplicates are dropped map-side before
    the shuffle to avoid hot keys. Without duplicates this is a plain join, whose skewed partitions
    Spark can split.
    """
    if not key_counts.filter(F.col("copies") > 1).isEmpty():
        df = df.dropDuplicates([key])
    return df.join(key_counts.select(key), key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string mod `n_folds` is `fold`; false for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
