"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

Each text is split on ASCII whitespace, with A-Z lowercased and an end token appended. With zero
weights this is an add-one smoothed unigram model over all training tokens plus an unknown token.
The n-gram and skip-gram features of `maxent` then learn to adjust those probabilities for context.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.llm import maxent
from mintmart.llm.batches import (
    BATCH_BYTES,
    rebatch_by_size,
    to_list_array,
    offsets,
    flatten_utf8_bytes,
)
from mintmart.llm.documents import select_texts
from mintmart.session import materialized

# Longer words are never broadcast, which bounds the broadcast in bytes as well as in words.
_HEAD_WORD_BYTES = 64

# Bounds on the default number of weights per template. At the maximum, the model takes
# 32 MiB and the gradient takes 128 MiB per training task.
_MIN_WEIGHTS, _MAX_WEIGHTS = 1 << 19, 1 << 21

# Batch size for packed ranks, holding roughly as many tokens as a batch of text.
_RANK_BYTES = BATCH_BYTES // 2

# Approximate token limit per training task, so that a retry takes minutes at worst.
_TOKENS_PER_TASK = 200_000_000

# The gradient is summed in slices and fetched to the driver one partition at a time.
_GRADIENT_SLICES, _GRADIENT_FETCHES = 64, 8
_SLICE_SCHEMA = "slice int, counts binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, made up of distributed tables and bounded-size in-memory parameters.

    `vocabulary` holds the `count` of every training `word`. `rare_words` holds the `rank` of each
    `word` not stored in `classes`. `training_texts` holds the training set's materialized ranks.
    """

    vocabulary: DataFrame
    rare_words: DataFrame
    train_tokens: int
    classes: maxent.WordClasses
    weights: np.ndarray
    training_texts: DataFrame


def train(
    docs: DataFrame,
    width: int = 32,
    hash_rows: int | None = None,
    steps: int = 6,
    penalty: float = 8.0,
    head_words: int = 1 << 18,
) -> LanguageModel:
    """Build the vocabulary of `docs`, then train on all tokens in `steps` gradient updates.

    Words are predicted by a hierarchical softmax with `width` outcomes per node and `hash_rows`
    weight rows per template. Each step uses a disjoint mini-batch of documents. Its exact gradient
    is summed across tasks, so the model is independent of partitioning up to rounding. `penalty`
    regularizes the weights of rare features towards zero. At most `head_words` words are
    broadcast; the rest are looked up with a join, and still serve as both targets and context.
    By default each template has one weight per training token, clamped between `_MIN_WEIGHTS` and
    `_MAX_WEIGHTS`.

    Null or empty text is a single end token. Long texts are not truncated and rows are not
    deduplicated. Empty input yields a model with only the unknown token. Other columns are ignored.
    """
    if (
        width < 2
        or min(steps, penalty) <= 0
        or (hash_rows is not None and hash_rows <= 0)
    ):
        raise ValueError(
            "width must be at least 2, and hash_rows, steps and penalty positive"
        )
    texts_df = select_texts(docs)
    sc = docs.sparkSession.sparkContext
    vocabulary = _build_vocabulary(texts_df)
    train_tokens, classes, rare_words = _build_word_classes(
        vocabulary, head_words, width
    )
    if hash_rows is None:
        hash_rows = math.ceil(
            min(max(train_tokens, _MIN_WEIGHTS), _MAX_WEIGHTS) / width
        )
    weights = np.zeros((len(maxent.TEMPLATES), hash_rows, width), np.float32)
    precision = np.full_like(weights, penalty)
    shape = (2, len(maxent.TEMPLATES), width, hash_rows)

    batched_df = texts_df.withColumn(
        "step", F.pmod(F.xxhash64("doc_id", "text"), steps)
    )
    head_ranks_df, rare_ranks_df = _ranked(
        batched_df, classes, rare_words, partition_by=["step"]
    )
    rare_ranks_df = materialized(rare_ranks_df, "rare_ranks", compression="zstd")
    classes_bc = sc.broadcast(vars(classes))
    n_tasks = _choose_task_count(
        train_tokens / steps, weights.size, sc.defaultParallelism
    )
    for step in range(steps if train_tokens else 0):
        in_minibatch = F.col("step") == step
        minibatch_df = _combine_ranked(
            head_ranks_df.filter(in_minibatch), rare_ranks_df.filter(in_minibatch)
        ).coalesce(n_tasks)
        weights_bc = sc.broadcast(weights)
        _apply_gradient_step(
            weights,
            precision,
            _feature_counts(minibatch_df, classes_bc, weights_bc, shape),
        )
        weights_bc.destroy()
    classes_bc.destroy()
    training_texts = _combine_ranked(head_ranks_df, rare_ranks_df).drop("step")
    return LanguageModel(
        vocabulary, rare_words, train_tokens, classes, weights, training_texts
    )


def score(
    docs: DataFrame, model: LanguageModel, with_training: bool = False
) -> DataFrame:
    """Compute each text's log10 probability under the model (`score`) and unigrams (`base_score`).

    Also returns `doc_id`, `n_tokens` and `n_known`, the number of in-vocabulary tokens. Frequent
    words are broadcast; rare words' ranks, and hence their exact counts, come from a join.
    `with_training` also scores the model's training texts, reusing their materialized ranks.

    Null or empty text is a single end token. Long texts are not truncated. Identical texts get the
    same score up to rounding. Returns one row per input row, including null ids and duplicates;
    empty input yields no rows. Other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (vars(model.classes), model.weights)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_fields, weights = model_bc.value
        classes = maxent.WordClasses(**class_fields)
        weights = maxent.cache_aligned_copy(weights)
        for batch in rebatch_by_size(batches, "ranks", _RANK_BYTES):
            yield _score_batch(batch, classes, weights)

    ranked_df = _combine_ranked(
        *_ranked(select_texts(docs), model.classes, model.rare_words)
    )
    if with_training:
        ranked_df = model.training_texts.unionByName(ranked_df)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return ranked_df.mapInArrow(score_batches, schema)


def _build_vocabulary(rows: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, limit=4 * BATCH_BYTES):
            tokens = maxent.Tokens.of(batch["text"])
            yield pa.record_batch(
                {"word": tokens.spellings, "count": np.bincount(tokens.numbers)}
            )

    partial_counts_df = rows.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return materialized(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
    )


def _build_word_classes(
    vocabulary: DataFrame, head_words: int, width: int
) -> tuple[int, maxent.WordClasses, DataFrame]:
    """Return the token count, the word classes, and the `rank` of each `word` outside the head.

    The head vocabulary consists of as many top frequency buckets as fit within `head_words`.
    """
    bucket = F.floor(16 * F.log2("count"))
    is_short = F.octet_length("word") <= _HEAD_WORD_BYTES
    histogram = vocabulary.groupBy(bucket).agg(
        F.count_if(is_short), F.count("*"), F.sum("count")
    )
    histogram = np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(
        -1, 4
    )
    buckets, short_word_counts, word_counts, token_counts = histogram.T
    cutoff_bucket = int(
        buckets[short_word_counts.cumsum() > head_words].max(initial=-1)
    )

    in_head = is_short & (bucket > cutoff_bucket)
    head = vocabulary.filter(in_head).toArrow()
    rare_df = vocabulary.filter(~in_head)
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    # Safe to collect: n tokens have fewer than sqrt(2 n) distinct word counts.
    rare_histogram = sorted(
        map(tuple, rare_df.groupBy("count").agg(F.count("*")).collect()), reverse=True
    )
    smoothed_total = int(token_counts.sum() + word_counts.sum() + 1)
    words = head["word"].combine_chunks()
    counts = head["count"].to_numpy()
    classes = maxent.WordClasses(words, counts, smoothed_total, width, rare_histogram)
    return int(token_counts.sum()), classes, _assign_word_ranks(rare_df, len(head))


def _assign_word_ranks(words_df: DataFrame, start_rank: int) -> DataFrame:
    """Assign each `word` a `rank` from `start_rank`, ordered by descending count, then by word."""
    sorted_df = words_df.orderBy(F.desc("count"), "word")
    sorted_df = materialized(
        sorted_df.withColumn("id", F.monotonically_increasing_id()), "rare_words"
    )
    # The upper bits hold the partition id, and the lower 33 bits the row index within it.
    partition_id = F.shiftright("id", 33).cast("int")
    row_idx = F.col("id") % (1 << 33)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    rank_offsets = start_rank + offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0))]
    )
    return sorted_df.select(
        "word", (F.lit(rank_offsets.tolist())[partition_id] + row_idx).alias("rank")
    )


def _ranked(
    rows: DataFrame,
    classes: maxent.WordClasses,
    rare_words: DataFrame,
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Encode texts as word ranks, returning two DataFrames keyed by `row`.

    The first holds each text's `doc_id` and packed head vocabulary `ranks`. The second holds the
    `rare_ranks` of tokens outside the head, in token order, and omits texts that have none.
    Both retain the `partition_by` columns.
    """
    classes_bc = rows.sparkSession.sparkContext.broadcast(vars(classes))
    passthrough_cols = ["doc_id", *partition_by]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = maxent.WordClasses(**classes_bc.value)
        for batch in rebatch_by_size(batches, limit=4 * BATCH_BYTES):
            tokens = maxent.Tokens.of(batch["text"])
            ranks = head.ranks(tokens)
            bounds = offsets(tokens.lengths)
            packed = _pack_ranks(ranks, bounds)
            is_rare = ranks == len(head.words)
            n_rare = np.diff(offsets(is_rare)[bounds])
            rare_tokens = to_list_array(
                tokens.spellings.take(tokens.numbers[is_rare]), n_rare
            )
            yield batch.select(passthrough_cols).append_column(
                "ranks", packed
            ).append_column("rare", rare_tokens)

    schema = f"{rows.select(passthrough_cols).schema.toDDL()}, ranks binary, rare array<string>"
    encoded_df = rows.mapInArrow(encode_batches, schema)
    encoded_df = encoded_df.withColumn("row", F.monotonically_increasing_id())
    encoded_df = materialized(encoded_df, "ranks", partition_by, "zstd")
    classes_bc.destroy()
    # Pack position and rank into one long, which is much cheaper to collect and sort than a struct.
    n_ranks = F.lit(classes.unknown + 1).cast("long")
    sort_key = F.col("place") * n_ranks + F.coalesce("rank", F.lit(classes.unknown))
    ordered_ranks = F.transform(
        F.sort_array(F.collect_list(sort_key)), lambda key: key % n_ranks
    )
    rare_ranks_df = (
        encoded_df.select(
            "row", *partition_by, F.posexplode("rare").alias("place", "word")
        )
        .join(rare_words, "word", "left")
        .groupBy("row", *partition_by)
        .agg(ordered_ranks.alias("rare_ranks"))
    )
    return encoded_df.drop("rare"), rare_ranks_df


def _combine_ranked(head_ranks_df: DataFrame, rare_ranks_df: DataFrame) -> DataFrame:
    """Join the outputs of `_ranked`, avoiding a broadcast as arrays exceed their on-disk size."""
    return head_ranks_df.join(
        rare_ranks_df.select("row", "rare_ranks").hint("merge"), "row", "left"
    )


def _flatten_ranks(
    batch: pa.RecordBatch, classes: maxent.WordClasses
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ranks and per-text token counts of a `_combine_ranked` batch."""
    ranks, lengths = _unpack_ranks(batch["ranks"])
    ranks[ranks == len(classes.words)] = batch["rare_ranks"].flatten().to_numpy()
    return ranks, lengths


def _pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode the ranks between consecutive `bounds`; frequent words take 1-2 bytes."""
    sizes = np.ones(len(ranks), np.int8)
    for bits in range(7, int(ranks.max(initial=0)).bit_length(), 7):
        sizes += ranks >= 1 << bits
    starts = offsets(sizes)
    packed = np.empty(starts[-1], np.uint8)
    write_offsets = starts[:-1]
    while len(ranks):
        has_continuation = ranks > 127
        packed[write_offsets] = (
            ranks.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        remaining = np.flatnonzero(has_continuation)
        ranks = ranks[remaining] >> 7
        write_offsets = write_offsets[remaining] + 1
    buffers = [None, pa.py_buffer(starts[bounds]), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_ranks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_pack_ranks` into flattened ranks and per-text token counts."""
    packed, sizes = flatten_utf8_bytes(column)
    last_byte_idx = np.flatnonzero(packed < 128)
    ranks = packed[last_byte_idx].astype(np.int64)
    widths = np.diff(last_byte_idx, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > offset)
        ranks[remaining] = (
            ranks[remaining] << 7 | packed[last_byte_idx[remaining] - offset] & 127
        )
    return ranks, np.diff(np.searchsorted(last_byte_idx, offsets(sizes)))


def _choose_task_count(n_tokens: float, n_weights: int, n_cores: int) -> int:
    """Choose the number of tasks per training step.

    Each task emits a gradient as large as the model, so use one task per core regardless of corpus
    size, provided each gets at least one token per weight and at most `_TOKENS_PER_TASK` tokens.
    """
    return math.ceil(
        max(min(n_tokens / n_weights, n_cores), n_tokens / _TOKENS_PER_TASK)
    )


def _apply_gradient_step(
    weights: np.ndarray, precision: np.ndarray, counts: np.ndarray
) -> None:
    """Apply a gradient step in place, one template at a time to keep temporary arrays small."""
    for template_weights, template_precision, observed, expected in zip(
        weights, precision, *counts
    ):
        # Scale each update by the accumulated curvature. The current step's curvature is counted
        # once per template, because every template may be making the same correction.
        curvature = (observed + expected) / 2
        template_weights += (observed - expected) / (
            template_precision + len(maxent.TEMPLATES) * curvature
        )
        template_precision += curvature


def _feature_counts(
    share: DataFrame,
    class_fields: Broadcast,
    weights: Broadcast,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute each weight's observed and expected feature counts over the mini-batch `share`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = maxent.WordClasses(**class_fields.value)
        aligned_weights = maxent.cache_aligned_copy(weights.value)
        counts = np.zeros(shape)
        for batch in rebatch_by_size(batches, "ranks", _RANK_BYTES):
            for step in maxent.choices(
                classes, aligned_weights, *_flatten_ranks(batch, classes)
            ):
                maxent.accumulate_feature_counts(step, *counts)
        for slice_id, slice_counts in enumerate(
            np.array_split(counts.reshape(-1), _GRADIENT_SLICES)
        ):
            yield _serialize_slice(slice_id, slice_counts)

    def sum_slice_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        payloads = (payload.as_py() for batch in batches for payload in batch["counts"])
        total = sum(
            _deserialize_slice(payload).astype(np.float64) for payload in payloads
        )
        yield _serialize_slice(key[0].as_py(), total)

    partial_counts_df = share.select("ranks", "rare_ranks").mapInArrow(
        count_features, _SLICE_SCHEMA
    )
    grouped = partial_counts_df.repartition(_GRADIENT_FETCHES, "slice").groupBy("slice")
    counts = np.zeros(shape, np.float32)
    slices = np.array_split(counts.reshape(-1), _GRADIENT_SLICES)
    totals_rdd = grouped.applyInArrow(sum_slice_counts, _SLICE_SCHEMA).rdd
    for slice_id, payload in totals_rdd.toLocalIterator(True):
        slices[slice_id][:] = _deserialize_slice(payload)
    # Clean up now, or shuffle files from every step would accumulate until garbage collection.
    totals_rdd.cleanShuffleDependencies(blocking=True)
    return counts.swapaxes(-1, -2)


def _serialize_slice(number: int, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize a slice as compressed floats, byte-shuffled first to group similar bytes."""
    byte_planes = counts.astype("<f4").view(np.uint8).reshape(-1, 4).T.tobytes()
    payload = len(byte_planes).to_bytes(8) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )
    return pa.record_batch(
        {"slice": pa.array([number], pa.int32()), "counts": [payload]}
    )


def _deserialize_slice(payload: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True
    )
    return (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .view("<f4")
        .ravel()
    )


def _score_batch(
    batch: pa.RecordBatch, classes: maxent.WordClasses, weights: np.ndarray
) -> pa.RecordBatch:
    ranks, lengths = _flatten_ranks(batch, classes)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets(lengths)[:-1])

    base_scores = sum_per_text(classes.log_unigrams(ranks))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "n_known": sum_per_text(ranks < classes.unknown),
            "base_score": base_scores,
            "score": base_scores
            + sum_per_text(
                maxent.log_probability_ratios(classes, weights, ranks, lengths)
            ),
        }
    )
