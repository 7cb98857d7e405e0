"""Executor-side helpers for Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 2 << 20

# Per-row overhead, so that a batch of empty strings is also bounded.
_ROW_BYTES = 32


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices, each totalling less than `limit` plus its first item's size."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array, limit: int = BATCH_BYTES) -> list[slice]:
    """Return slices of about `limit` bytes without splitting any text. Texts must be non-null."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes in `column`."""
    for batch in batches:
        for row_slice in slice_texts(batch[column], limit):
            yield batch[row_slice]
        # Python workers are reused and would otherwise retain their peak memory across jobs.
        pa.default_memory_pool().release_unused()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    starts = offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group flat `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    texts = texts.cast(pa.large_binary())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ], np.diff(byte_offsets)


def split_words(
    texts: pa.Array, separators: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words and a word count per text.

    Splits on ASCII whitespace and on any of the ASCII characters in `separators`.
    """
    if separators:
        data, lengths = flatten_utf8_bytes(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        buffers = [None, pa.py_buffer(offsets(lengths)), pa.py_buffer(normalized)]
        texts = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
            pa.string()
        )
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_non_empty(string_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the non-empty strings and their count per list."""
    strings = string_lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    list_offsets = offsets(pc.list_value_length(string_lists).to_numpy())
    return strings.filter(is_non_empty), np.diff(offsets(is_non_empty)[list_offsets])
