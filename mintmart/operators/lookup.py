"""Skew-aware many-to-one joins from facts to a dimension of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from mintmart.session import checkpointed, shuffle_partitions

_KEY = "_key"
_SALT = "_salt"
_SALTS = "_salts"
_HASH = "_hash"

# Hash table overhead per row and per field, excluding strings and nested values.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 16, 8


class Dimension:
    """A dimension with one row per key, checkpointed and sized once for reuse across joins.

    A dimension within `spark.sql.autoBroadcastJoinThreshold` is broadcast. A larger one uses a
    shuffle join, with each hot key salted in proportion to its share of the fact rows.
    Null keys never match unless `match_nulls` is set.

    Hot key detection needs an extra pass, so the facts are checkpointed first. Set `stored` for
    facts read directly from a table to skip the checkpoint; only their keys are then read twice.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ) -> None:
        self._keys = list(keys)
        self.rows = checkpointed(
            rows if match_nulls else rows.dropna(subset=self._keys)
        )
        size_bytes = self.rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
        self._fits_broadcast = size_bytes <= _get_broadcast_threshold(rows.sparkSession)
        # A struct key lets nulls be matched and salted like any value. A plain column is faster.
        use_plain_key = len(keys) == 1 and self._fits_broadcast and not match_nulls
        self._key = F.col(keys[0]) if use_plain_key else F.struct(*keys)

    def enrich(self, facts_df: DataFrame, stored: bool = False) -> DataFrame:
        """Left join the dimension's non-key columns onto each fact row; null if unmatched."""
        return self._join(facts_df, "left", stored)

    def matching(self, facts_df: DataFrame, stored: bool = False) -> DataFrame:
        """Return the fact rows whose key exists in the dimension."""
        return self._join(facts_df, "left_semi", stored)

    def orphans(self, facts_df: DataFrame, stored: bool = False) -> DataFrame:
        """Return the fact rows whose key is missing from the dimension."""
        return self._join(facts_df, "left_anti", stored)

    def _join(self, facts_df: DataFrame, how: str, stored: bool) -> DataFrame:
        dim_df = self.rows.withColumn(_KEY, self._key).drop(*self._keys)
        if self._fits_broadcast:
            return (
                facts_df.withColumn(_KEY, self._key)
                .join(F.broadcast(dim_df), _KEY, how)
                .drop(_KEY)
            )

        keyed_df = (facts_df if stored else checkpointed(facts_df)).withColumn(
            _KEY, self._key
        )
        hot_keys_df = F.broadcast(checkpointed(_find_hot_keys(keyed_df)))
        num_salts = F.coalesce(F.col(_SALTS), F.lit(1))
        # The salt depends on row content and input partition, never on row order, so a retried
        # task sends each row to the same partition as the first attempt.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *facts_df.columns), num_salts
        ).cast("int")
        salted_df = (
            keyed_df.join(hot_keys_df, _KEY, "left")
            .withColumn(_SALT, salt)
            .drop(_SALTS)
        )
        replicated_dim_df = (
            dim_df.join(hot_keys_df, _KEY, "left")
            .withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .drop(_SALTS)
        )
        return salted_df.join(replicated_dim_df, [_KEY, _SALT], how).drop(_KEY, _SALT)


class KeyFilter:
    """A semi-join filter that restricts other tables to the keys found in a DataFrame.

    Only key hashes are stored, so far more keys fit in a broadcast. Null is treated as a regular
    key. A hash collision is a false positive: all rows with the colliding key pass, in every table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._hash = F.xxhash64(*keys).alias(_HASH)
        self._hashes = Dimension(rows.select(self._hash).distinct(), [_HASH])

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus rare false positives."""
        return self._hashes.matching(rows.select("*", self._hash), stored=True).drop(
            _HASH
        )


def _find_hot_keys(keyed_df: DataFrame) -> DataFrame:
    """Return the keys too large for one salt bucket and the number of salts each needs.

    A bucket is a quarter of an average shuffle partition. There are always fewer hot keys than
    buckets, which bounds the result at any data size.
    """
    num_buckets = 4 * shuffle_partitions(keyed_df.sparkSession)
    counts_df = keyed_df.groupBy(_KEY).count()
    total_rows = counts_df.agg(F.sum("count")).scalar()
    num_salts = F.ceil(F.col("count") / total_rows * num_buckets).cast("int")
    return counts_df.select(_KEY, num_salts.alias(_SALTS)).filter(F.col(_SALTS) > 1)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in a broadcast, in bytes."""
    size_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size_bytes


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number = setting.rstrip("kmgtpb")
    unit = setting.removeprefix(number)[:1] or "b"
    return int(number) * 1024 ** "bkmgtp".index(unit)
