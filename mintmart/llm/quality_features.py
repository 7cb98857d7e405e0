"""Language-independent, document-level features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mintmart.llm.batches import (
    to_list_array,
    owners,
    split_words,
    flatten_utf8_bytes,
    slice_texts,
    flatten_non_empty,
)

# Byte classes used for ratio features. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "stops": b".,;:?",
    "exclamations": b"!",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "control_characters",
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "short_words",
    "long_words",
    "words_without_letters",
    "repeated_lines",
)

# Include each ratio's square root so that the first few occurrences can be weighted differently.
FEATURES = (
    *_RATIO_FEATURES,
    *(f"root_of_{name}" for name in _RATIO_FEATURES),
    "log_words",
    "brevity",
)


def features(text: Column) -> Column:
    """Return the `FEATURES` vector for a non-null text, or null if it has no words."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = [
            _extract_features(texts[chunk_slice]) for chunk_slice in slice_texts(texts)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

    return compute_features(text)


def _extract_features(texts: pa.Array) -> pa.Array:
    words, n_words = split_words(texts)
    lines, n_lines = flatten_non_empty(pc.split_pattern(texts, "\n"))
    n_distinct_lines, _ = _distinct_and_mode_counts(
        _dictionary_encode(lines)[0], n_lines
    )
    duplicate_line_ratio = (n_lines - n_distinct_lines) / n_lines.clip(min=1)

    ratios = np.column_stack(
        [_byte_ratios(texts), _word_ratios(words, n_words), duplicate_line_ratio]
    )
    feature_matrix = np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(n_words) / 10, 1 / (1 + n_words)]
    )
    feature_vectors = to_list_array(
        feature_matrix.ravel(), np.full(len(texts), len(FEATURES))
    )
    return pc.if_else(n_words > 0, feature_vectors, None)


def _byte_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES) + 1
    class_by_byte = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        class_by_byte[list(class_bytes)] = class_id
    data, n_bytes = flatten_utf8_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, n_bytes)
    bin_indices += class_by_byte[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts / n_bytes.clip(min=1)[:, None]


def _word_ratios(words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    word_ids, vocab = _dictionary_encode(words)
    text_indices = owners(n_words)
    lengths = pc.utf8_length(vocab).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(vocab, r"\pL").to_numpy(zero_copy_only=False)
    is_consecutive_duplicate = np.diff(text_indices << 32 | word_ids, prepend=-1) == 0
    n_distinct, mode_counts = _distinct_and_mode_counts(word_ids, n_words)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(n_words))

    counts = [
        n_words - n_distinct,
        count_per_text(is_consecutive_duplicate),
        (mode_counts - 1).clip(min=0),
        count_per_text(lengths <= 3),
        count_per_text(lengths >= 20),
        count_per_text(~has_letter[word_ids]),
    ]
    return np.column_stack(counts) / n_words.clip(min=1)[:, None]


def _dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _distinct_and_mode_counts(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and the frequency of the mode for each segment of `ids`."""
    keys, counts = np.unique(owners(lengths) << 32 | ids, return_counts=True)
    mode_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(mode_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(lengths)), mode_counts
