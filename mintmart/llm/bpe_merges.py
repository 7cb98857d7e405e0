"""Encode pre-tokens to ids by repeatedly merging the adjacent pair with the lowest BPE rank."""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from mintmart.llm.batches import to_list_array, offsets, flatten_utf8_bytes

# Maximum pre-token length for the vectorized merge, whose cost is quadratic in the length.
_SHORT_BYTES = 128

_NO_RANK = np.iinfo(np.int32).max


def tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array, with nulls for unused ids and a trailing null sentinel."""
    tokens = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


class BpeEncoder:
    """Batch BPE encoder that encodes each distinct pre-token only once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = tokens_by_id(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * len(self._tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_RANK], np.int32)

    def encode(self, rows: pa.ListArray) -> pa.ListArray:
        """Encode each row's pre-tokens to token ids, preserving order."""
        dict_array = rows.flatten().dictionary_encode()
        ids = self._encode_each(dict_array.dictionary.cast(pa.binary())).take(
            dict_array.indices
        )
        row_offsets = offsets(pc.list_value_length(rows).to_numpy())
        return pa.ListArray.from_arrays(ids.offsets.take(row_offsets), ids.values)

    def _encode_each(self, pretokens: pa.Array) -> pa.ListArray:
        data, sizes = flatten_utf8_bytes(pretokens)
        starts = offsets(sizes)
        # A pre-token never has more ids than bytes, so its ids are written at its byte offset.
        ids = np.full(len(data), _NO_RANK, np.int32)
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(_NO_RANK).to_numpy()
        is_token = vocab_ids != _NO_RANK
        ids[starts[:-1][is_token]] = vocab_ids[is_token]

        is_short = ~is_token & (sizes <= _SHORT_BYTES)
        self._merge_together(
            self._byte_ids[data], starts[:-1][is_short], sizes[is_short], ids
        )
        for i in np.flatnonzero(~is_token & ~is_short):
            merged = merge(pretokens[i].as_py(), self._ranks)
            ids[starts[i] : starts[i] + len(merged)] = merged
        is_id = ids != _NO_RANK
        return to_list_array(ids[is_id], np.diff(offsets(is_id)[starts]))

    def _merge_together(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Run vectorized BPE merges on the given pre-tokens, writing the results into `ids`.

        Pre-tokens with the same number of parts form the rows of a matrix. Each iteration merges
        the lowest-ranked pair in every row, removes rows with no mergeable pair, and adds the
        pre-tokens whose length matches the new width.
        """
        max_size = int(sizes.max(initial=1))
        row_starts = starts[:0]
        parts = np.empty((0, max_size), np.int32)
        ranks = parts[:, 1:]
        for width in range(max_size, 1, -1):
            new_starts = starts[sizes == width]
            if not len(row_starts) + len(new_starts):
                continue
            new_parts = byte_ids[new_starts[:, None] + np.arange(width)]
            row_starts = np.append(row_starts, new_starts)
            parts = np.append(parts, new_parts).reshape(len(row_starts), width)
            ranks = np.append(
                ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])
            ).reshape(len(row_starts), -1)

            row = np.arange(len(row_starts))
            best = ranks.argmin(axis=1)
            merged_ids = ranks[row, best]
            is_done = merged_ids == _NO_RANK
            ids[row_starts[is_done, None] + np.arange(width)] = parts[is_done]

            # At either end of a row, these overwrite the merged pair's own rank, which is dropped.
            prev_pair = np.maximum(best - 1, 0)
            next_pair = np.minimum(best + 1, width - 2)
            ranks[row, prev_pair] = self._rank(parts[row, prev_pair], merged_ids)
            ranks[row, next_pair] = self._rank(merged_ids, parts[row, next_pair + 1])
            parts[row, best + 1] = merged_ids
            keep_mask = (np.arange(width) != best[:, None]) & ~is_done[:, None]
            row_starts = row_starts[~is_done]
            parts = parts[keep_mask]
            ranks = ranks[keep_mask[:, :-1]]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair as a flat array."""
        pair_keys = left.astype(np.int64) * len(self._tokens) + right
        return self._pair_ranks[self._pairs.get_indexer(pair_keys.ravel())]


def merge(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token to ids, using a heap to keep the runtime near linear in its length."""
    if pretoken in ranks:
        return [ranks[pretoken]]
    size, get_rank = len(pretoken), ranks.get
    # Parts are indexed by start offset. An end of 0 marks a part merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[pretoken[start:end]] for start, end in enumerate(ends) if end]
