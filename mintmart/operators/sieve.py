"""Bloom filter for pruning most non-matching rows before a join shuffles them."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.session import checkpointed

_HASH, _SLOT, _WORD = "_hash", "_slot", "_word"

# Four 6-bit fields of the hash each select a bit within a word; the higher bits select the word.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24


class BloomFilter:
    """A Bloom filter over the 64-bit `hashes` of materialized rows, as a table of 64-bit words.

    False positives are possible, but false negatives are not. The size is capped at `max_words`, so
    the filter can always be broadcast; exceeding its capacity only raises the false positive rate.
    """

    def __init__(
        self,
        rows: DataFrame,
        hashes: Column,
        bits_per_row: int = 16,
        max_words: int = 1 << 19,
    ) -> None:
        self._size = min(rows.count() * bits_per_row // 64 + 1, max_words)
        grouped = rows.groupBy(self._slot(hashes).alias(_SLOT))
        self._words = checkpointed(
            grouped.agg(F.bit_or(_bit_mask(hashes)).alias(_WORD))
        )

    def split(self, rows: DataFrame, hashes: Column) -> tuple[DataFrame, DataFrame]:
        """Split materialized `rows` into possible matches and non-matches, without a shuffle."""
        join_condition = self._slot(F.col(_HASH)) == F.col(_SLOT)
        mask = _bit_mask(F.col(_HASH))
        joined_df = rows.withColumn(_HASH, hashes).join(
            F.broadcast(self._words), join_condition, "left"
        )
        might_match = F.zeroifnull(_WORD).bitwiseAND(mask) == mask
        return joined_df.filter(might_match).select(rows.columns), joined_df.filter(
            ~might_match
        ).select(rows.columns)

    def words(self) -> np.ndarray:
        """Collect the filter into a NumPy array for `probe_bloom_filter`."""
        sparse_words = self._words.toArrow()
        words = np.zeros(self._size, np.int64)
        words[sparse_words[_SLOT].to_numpy()] = sparse_words[_WORD].to_numpy()
        return words.view(np.uint64)

    def _slot(self, hashes: Column) -> Column:
        return F.shiftrightunsigned(hashes, _SLOT_SHIFT) % self._size


def probe_bloom_filter(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the unsigned `hashes` that may be in the Bloom filter `words`. Runs within a task."""
    probed_words = words[((hashes >> _SLOT_SHIFT) % len(words)).view(np.int64)]
    for shift in _BIT_SHIFTS:
        is_set = (probed_words >> (hashes >> shift & 63) & 1).astype(bool)
        hashes = hashes[is_set]
        probed_words = probed_words[is_set]
    return hashes


def _bit_mask(hashes: Column) -> Column:
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        bit_index = F.shiftright(hashes, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return mask
