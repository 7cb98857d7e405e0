"""Uniform random shuffle into exactly sized shards, using only DataFrame operations.

In a uniform permutation, the row counts sent from each source block to each target block follow a
multivariate hypergeometric distribution. After sampling that transfer matrix, it is enough to
permute each source block, split it into consecutive runs of the sampled lengths, and permute each
target block. No global sort or row numbering is needed.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from mintmart.session import materialized

# Maximum number of source or target blocks. Bounds the transfer matrix and its broadcast size.
_MAX_BLOCKS = 1024

# Duplicate rows are numbered within runs of 2 ** _RUN_BITS consecutive rows of one partition.
_RUN_BITS = 20


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign every row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one row. The order depends on `seed` and `key_columns`, not on
    input partitioning. Only key hashes are permuted; full rows are joined to their positions at
    the end, so they are shuffled once. A shard spans many target blocks, so it does not have to
    fit in a single task.

    Null, empty and very long texts get no special treatment. Rows with duplicate keys each get a
    unique position, determined in part by their other columns. Identical texts with different ids
    are placed independently. With fewer rows than shards, some shards are empty; empty input
    returns no rows. Input columns named `shard` or `slot` are replaced; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    hashed = df.select(
        F.xxhash64(F.lit(seed), *key_columns).alias("ticket"),
        F.struct("*").alias("row"),
    )
    key_counts = materialized(hashed.groupBy("ticket").count(), "tickets")
    unique_keys = key_counts.filter(F.col("count") == 1).select(
        "ticket", F.lit(0).alias("copy")
    )
    duplicate_keys = key_counts.filter(F.col("count") > 1).select("ticket")

    if duplicate_keys.isEmpty():
        positions, total_rows = _assign_shuffle_positions(unique_keys, num_shards, seed)
        positioned = hashed.join(positions, "ticket")
    else:
        duplicates = _number_duplicates(hashed.join(duplicate_keys, "ticket"))
        positions, total_rows = _assign_shuffle_positions(
            unique_keys.unionByName(duplicates.drop("row")), num_shards, seed
        )
        positions = materialized(positions, "places")
        positioned = hashed.join(positions.filter(F.col("copy") == 0), "ticket")
        positioned = positioned.unionByName(
            duplicates.join(positions, ["ticket", "copy"])
        )

    shard = _int_divide((F.col("place") + 1) * num_shards - 1, max(total_rows, 1))
    slot = F.col("place") - _int_divide(shard * total_rows, num_shards)
    row = F.col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    return positioned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one `shard=N` Parquet partition per shard, with file name order matching slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_transfer_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source block sends to each target block."""
    remaining_capacity = np.array(target_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    for source, size in enumerate(source_sizes):
        matrix[source] = _sample_hypergeometric(remaining_capacity, size, rng)
        remaining_capacity -= matrix[source]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's limit of one billion items.

    Bernoulli sampling gives a uniform subset of roughly `sample_size` items. Removing or adding a
    uniform subset to correct the size preserves uniformity.
    """
    if sample_size == 0:
        return np.zeros_like(population)
    sample = rng.binomial(population, sample_size / population.sum())
    surplus = sample.sum() - sample_size
    if surplus > 0:
        return sample - _sample_hypergeometric(sample, surplus, rng)
    return sample + _sample_hypergeometric(population - sample, -surplus, rng)


def _number_duplicates(duplicates: DataFrame) -> DataFrame:
    """Give each `row` a unique composite key of `ticket` (a hash) and `copy` (a one-based index).

    `ticket` is rehashed to include all atomic, non-variant columns, and rows that still share a
    hash are numbered per run. To avoid skew, only a hash's per-run counts go to a single task.
    """
    atomic_columns = [
        F.col("row")[field.name]
        for field in duplicates.schema["row"].dataType
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    id_columns = {
        "ticket": F.xxhash64("ticket", *atomic_columns),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = materialized(duplicates.withColumns(id_columns), "repeats")
    indexed = indexed.withColumn("run", F.shiftright("serial", _RUN_BITS))

    run_keys = ["ticket", "run"]
    run_offset = F.sum("count").over(
        Window.partitionBy("ticket").orderBy("run")
    ) - F.col("count")
    offsets_df = (
        indexed.groupBy(run_keys).count().select(*run_keys, run_offset.alias("earlier"))
    )
    copy_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(run_keys).orderBy("serial")
    )
    return indexed.join(offsets_df, run_keys).select(
        "ticket", copy_number.alias("copy"), "row"
    )


def _assign_shuffle_positions(
    keys_df: DataFrame, num_shards: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each (`ticket`, `copy`) with its `place` in a uniform permutation, and the row count."""

    def salted_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(salt), "ticket", "copy")

    def shuffle_window(block_column: str) -> Window:
        return Window.partitionBy(block_column).orderBy(
            salted_hash(f"within {block_column}"), "ticket", "copy"
        )

    bucket_counts = np.zeros(_MAX_BLOCKS, np.int64)
    for bucket, count in (
        keys_df.groupBy(F.pmod(salted_hash("source"), _MAX_BLOCKS)).count().collect()
    ):
        bucket_counts[bucket] = count
    total_rows = int(bucket_counts.sum())
    # Use a power of two so buckets merge evenly, sized to leave dozens of rows per matrix cell.
    num_sources = min(_MAX_BLOCKS, 1 << (math.isqrt(total_rows) // 16).bit_length())
    num_targets = min(_MAX_BLOCKS, num_shards * max(1, num_sources // num_shards))
    matrix = sample_transfer_matrix(
        bucket_counts.reshape(-1, num_sources).sum(axis=0),
        np.diff(np.arange(num_targets + 1) * total_rows // num_targets),
        np.random.default_rng(seed % (1 << 64)),
    )

    rank_window = Window.partitionBy("source").orderBy("rank")
    target_offset = _int_divide(F.col("target") * total_rows, num_targets)
    positions = (
        keys_df.withColumn("source", F.pmod(salted_hash("source"), num_sources))
        .withColumn(
            "rank", F.row_number().over(shuffle_window("source")).cast("long") - 1
        )
        .join(
            F.broadcast(_runs(keys_df.sparkSession, matrix)), ["source", "rank"], "left"
        )
        .withColumn("target", F.last("target", ignorenulls=True).over(rank_window))
        .withColumn(
            "place", target_offset + F.row_number().over(shuffle_window("target")) - 1
        )
    )
    return positions.select("ticket", "copy", "place"), total_rows


def _runs(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return the starting `rank` of the run of rows that each `source` sends to each `target`."""
    cells = F.split(F.lit(",".join(map(str, matrix.flat))), ",").cast("array<long>")
    num_targets = matrix.shape[1]
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    return (
        spark.range(1)
        .select(F.posexplode(cells).alias("cell", "size"))
        .filter(F.col("size") > 0)
        .withColumn("source", _int_divide(F.col("cell"), num_targets))
        .select(
            "source",
            (cumulative_size - F.col("size")).alias("rank"),
            (F.col("cell") % num_targets).cast("long").alias("target"),
        )
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
