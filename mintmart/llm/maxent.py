"""Numerical routines for the maximum-entropy language model, applied to one batch of texts.

Tokens are predicted with a hierarchical softmax: first the word class, then successively smaller
subclasses, down to the word itself. The logits at each step are the log of a unigram prior plus one
weight row per context feature. Rows are selected by feature hashing, so the model size does not
depend on the number of contexts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mintmart.llm.batches import offsets, split_words

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

# Context feature templates, as distances back from the token: bigram, trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, an odd constant that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of tokens per softmax batch.
_STRIDE = 1 << 16

# Number of tokens per block, sized so that their probabilities fit in the CPU cache.
_BLOCK = 1 << 10

# Memory alignment in bytes: a pair of cache lines, which the CPU fetches together.
_ALIGNMENT = 128


class Tokens(NamedTuple):
    """Concatenated, dictionary-encoded tokens of a batch; `numbers` indexes into `spellings`."""

    numbers: np.ndarray
    spellings: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Split each text into words and append `END`."""
        words, n_words = split_words(texts)
        encoded = words.dictionary_encode()
        vocab = pa.concat_arrays([encoded.dictionary, pa.array([END], words.type)])
        token_ids = np.insert(
            encoded.indices.to_numpy(), offsets(n_words)[1:], len(vocab) - 1
        )
        return cls(token_ids, vocab, n_words + 1)


class SoftmaxBatch(NamedTuple):
    """A batch of softmaxes with their weight `rows`, observed `outcomes` and counts (`repeats`).

    `chances` holds the probabilities, with axes (outcome, softmax).
    """

    rows: list[np.ndarray]
    chances: np.ndarray
    outcomes: np.ndarray
    repeats: np.ndarray


class _NGrams(NamedTuple):
    """N-grams sorted by word rank (`ranks`), with their `contexts` and counts (`repeats`).

    `tokens` holds the position of every occurrence, grouped by n-gram in the same order.
    """

    ranks: np.ndarray
    contexts: list[np.ndarray]
    repeats: np.ndarray
    tokens: np.ndarray


class _SoftmaxStep(NamedTuple):
    """One softmax per n-gram index in `grams`; `parts` holds each one's row index into `priors`."""

    grams: np.ndarray
    rows: list[np.ndarray]
    priors: np.ndarray
    parts: np.ndarray
    outcomes: np.ndarray


@dataclass(frozen=True)
class WordClasses:
    """The most frequent `words`, ordered by their `counts`, and the total token count.

    The remaining words take the next ranks. `rare` stores them only as (count, number of words)
    pairs in rank order. The last rank is reserved for the unknown token. `total` includes add-one
    smoothing for each distinct token and for the unknown token.

    The ranks are split into `width` classes of similar frequency, and each class is recursively
    split into `width` subclasses until every leaf is a single word.
    """

    words: pa.Array
    counts: np.ndarray
    total: int
    width: int
    rare: Sequence[tuple[int, int]] = ()

    @property
    def unknown(self) -> int:
        """The rank assigned to tokens not seen in training."""
        return len(self.words) + sum(n_words for _, n_words in self.rare)

    def ranks(self, tokens: Tokens) -> np.ndarray:
        """Return each token's index in `words`, or `len(words)` if it is missing."""
        vocab_ranks = pc.index_in(tokens.spellings, self.words).fill_null(
            len(self.words)
        )
        return vocab_ranks.to_numpy().astype(np.int64)[tokens.numbers]

    def cumulative(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping a rank to the cumulative smoothed count of all lower ranks."""
        run_starts = np.flatnonzero(np.diff(self.counts, prepend=-1))
        rare_counts, rare_sizes = np.array(self.rare, np.int64).reshape(-1, 2).T
        run_lengths = np.append(
            np.diff(run_starts, append=len(self.counts)), rare_sizes
        )
        prefix_sums = offsets(
            run_lengths * (np.append(self.counts[run_starts], rare_counts) + 1)
        )
        return partial(
            np.interp,
            xp=offsets(np.append(run_lengths, 1)),
            fp=np.append(prefix_sums, self.total),
        )

    def log_unigrams(self, ranks: np.ndarray) -> np.ndarray:
        """Return the log10 unigram probability of each rank, with add-one smoothing."""
        cumulative_count = self.cumulative()
        smoothed_counts = np.append(self.counts + 1.0, 0).take(ranks, mode="clip")
        tail_indices = np.flatnonzero(smoothed_counts == 0)
        smoothed_counts[tail_indices] = cumulative_count(
            ranks[tail_indices] + 1
        ) - cumulative_count(ranks[tail_indices])
        return np.log10(smoothed_counts / self.total)

    def layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the class boundary ranks and each class's capacity, a power of `width`."""
        cumulative_count = self.cumulative()
        end = self.unknown + 1
        powers = np.array([1])
        while powers[-1] < end:
            powers = np.append(powers, powers[-1] * self.width)
        bounds, start = np.full(self.width + 1, end), 0
        for class_id in range(self.width):
            if start >= end:
                break
            bounds[class_id] = start
            target_count = (self.total - cumulative_count(start)) / (
                self.width - class_id
            )
            start += powers[
                np.abs(
                    np.log(
                        (cumulative_count(start + powers) - cumulative_count(start))
                        / target_count
                    )
                ).argmin()
            ]
        return bounds, powers[np.searchsorted(powers, np.diff(bounds))]


def cache_aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return an aligned copy, so that random row reads touch as few cache lines as possible."""
    buffer = np.empty(weights.nbytes + _ALIGNMENT, np.uint8)
    aligned = np.ndarray(
        weights.shape, weights.dtype, buffer, -buffer.ctypes.data % _ALIGNMENT
    )
    aligned[...] = weights
    return aligned


def choices(
    classes: WordClasses, weights: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
) -> Iterator[SoftmaxBatch]:
    """Yield every token's softmax steps in batches. `weights` has axes (template, row, outcome)."""
    ngrams, pending_steps = _unique_ngrams(ranks, lengths), []
    for step in _iter_hierarchy_steps(classes, weights.shape[1], ngrams):
        pending_steps.append(step)
        # Accumulating feature counts takes a pass over all weights, so batch small steps together.
        if sum(len(pending.grams) for pending in pending_steps) >= _STRIDE:
            yield _compute_probabilities(weights, pending_steps, ngrams.repeats)
            pending_steps = []
    if pending_steps:
        yield _compute_probabilities(weights, pending_steps, ngrams.repeats)


def log_probability_ratios(
    classes: WordClasses, weights: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return log10 of the ratio of each token's conditional to its unigram probability."""
    ngrams = _unique_ngrams(ranks, lengths)
    row_offsets = np.arange(_BLOCK) * classes.width
    log_ratios = -classes.log_unigrams(ngrams.ranks)
    token_log_ratios = np.empty(len(ranks))
    for step in _iter_hierarchy_steps(classes, weights.shape[1], ngrams):
        probs = [
            exp_logits.take(row_offsets[: len(exp_logits)] + step.outcomes[block])
            / totals
            for block, exp_logits, totals in _iter_unnormalized_probs(weights, step)
        ]
        log_ratios[step.grams] += np.log10(np.concatenate(probs))
    token_log_ratios[ngrams.tokens] = log_ratios.repeat(ngrams.repeats)
    return token_log_ratios


def accumulate_feature_counts(
    batch: SoftmaxBatch, observed: np.ndarray, expected: np.ndarray
) -> None:
    """Add the batch's observed and model-expected feature counts to the arrays in place.

    Their difference is the gradient of the log-likelihood. Both arrays have axes
    (template, outcome, row).
    """
    n_rows = observed.shape[-1]
    counts = batch.repeats.astype(np.float64)
    for template, rows in enumerate(batch.rows):
        np.add.at(
            observed[template].reshape(-1), batch.outcomes * n_rows + rows, counts
        )
    weighted_probs = np.empty_like(counts)
    for outcome, probs in enumerate(batch.chances):
        np.multiply(probs, counts, out=weighted_probs)
        for template, rows in enumerate(batch.rows):
            expected[template, outcome] += np.bincount(rows, weighted_probs, n_rows)


def _unique_ngrams(ranks: np.ndarray, lengths: np.ndarray) -> _NGrams:
    """Deduplicate tokens by word and context to avoid recomputing identical probabilities."""
    contexts, position_bits = _context_hashes(ranks, lengths), len(ranks).bit_length()
    # Sorting rank, context and position packed into one integer is much faster than `lexsort`.
    rank_bits = int(ranks.max(initial=1)).bit_length()
    sort_keys = (sum(contexts) >> (rank_bits + position_bits)) << position_bits
    sort_keys |= ranks.astype(np.uint64) << (64 - rank_bits)
    sort_keys |= np.arange(len(ranks), dtype=np.uint64)
    sort_keys.sort()
    positions = sort_keys.view(np.int64) & ((1 << position_bits) - 1)

    columns = [column.take(positions) for column in (ranks, *contexts)]
    is_new = np.ones(len(ranks), bool)
    is_new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    run_starts = np.flatnonzero(is_new)
    ranks, *contexts = (column[run_starts] for column in columns)
    return _NGrams(
        ranks, contexts, np.diff(run_starts, append=len(positions)), positions
    )


def _iter_hierarchy_steps(
    classes: WordClasses, n_rows: int, ngrams: _NGrams
) -> Iterator[_SoftmaxStep]:
    """Yield the softmax steps from classes down to words, one batch and tree level at a time."""
    cumulative_count, (bounds, capacities) = classes.cumulative(), classes.layout()
    class_priors = np.diff(cumulative_count(bounds)).astype(np.float32)[None]
    for start in range(0, len(ngrams.ranks), _STRIDE):
        ranks = ngrams.ranks[start : start + _STRIDE]
        ngram_ids = np.arange(start, start + len(ranks))
        keys = [
            hashes[start : start + _STRIDE] * _HASH_MULTIPLIER
            for hashes in ngrams.contexts
        ]
        # Rank order groups n-grams by word (shared tree path) and words by node (shared priors).
        run_starts = np.flatnonzero(np.diff(ranks, prepend=-1) > 0)
        word_ranks = ranks[run_starts]
        counts = np.diff(run_starts, append=len(ranks))
        word_class = np.searchsorted(bounds, word_ranks, "right") - 1
        rows = _hash_to_weight_rows(keys, np.uint64(0), n_rows)
        yield _SoftmaxStep(
            ngram_ids,
            rows,
            class_priors,
            np.zeros_like(ngram_ids),
            word_class.repeat(counts),
        )

        node_start = bounds[word_class]
        node_size = capacities[word_class]
        while (is_internal := node_size > 1).any():
            if not is_internal.all():
                active_mask = is_internal.repeat(counts)
                ngram_ids, *keys = (
                    column[active_mask] for column in (ngram_ids, *keys)
                )
                word_ranks = word_ranks[is_internal]
                counts = counts[is_internal]
            node_start = node_start[is_internal]
            node_size = node_size[is_internal] // classes.width
            is_new = np.diff(node_start, prepend=-1) > 0
            child_bounds = node_start[is_new, None] + node_size[
                is_new, None
            ] * np.arange(classes.width + 1)
            priors = np.diff(cumulative_count(child_bounds)).astype(np.float32)
            node_ids = is_new.cumsum() - 1
            salt = (
                node_start.astype(np.uint64) * _HASH_MULTIPLIER
                + node_size.astype(np.uint64)
            ) * _HASH_MULTIPLIER
            rows = _hash_to_weight_rows(keys, salt.repeat(counts), n_rows)
            child_index = (word_ranks - node_start) // node_size
            yield _SoftmaxStep(
                ngram_ids,
                rows,
                priors,
                node_ids.repeat(counts),
                child_index.repeat(counts),
            )
            node_start += child_index * node_size


def _compute_probabilities(
    weights: np.ndarray, steps: list[_SoftmaxStep], ngram_counts: np.ndarray
) -> SoftmaxBatch:
    """Compute the probabilities for all `steps` as one batch, given the count of every n-gram."""
    ngram_ids, outcomes, *rows = map(
        np.concatenate,
        zip(*((step.grams, step.outcomes, *step.rows) for step in steps)),
    )
    probs = np.empty((weights.shape[-1], len(ngram_ids)), np.float32)
    start = 0
    for step in steps:
        for _, exp_logits, totals in _iter_unnormalized_probs(weights, step):
            np.divide(
                exp_logits.T, totals, out=probs[:, start : start + len(exp_logits)]
            )
            start += len(exp_logits)
    return SoftmaxBatch(rows, probs, outcomes, ngram_counts[ngram_ids])


def _context_hashes(ranks: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hash each token's context for every template, padding with 0 before the start of a text."""
    lagged = [ranks.astype(np.uint64) + np.uint64(1)]
    starts = offsets(lengths[lengths > 0])[:-1]
    for _ in range(max(map(max, TEMPLATES))):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][starts] = 0
    contexts = []
    for distances in TEMPLATES:
        keys = np.zeros(len(ranks), np.uint64)
        for distance in distances:
            keys += lagged[distance]
            keys *= _HASH_MULTIPLIER
            keys ^= keys >> np.uint64(29)
        contexts.append(keys)
    return contexts


def _hash_to_weight_rows(
    keys: list[np.ndarray], salt: np.ndarray, n_rows: int
) -> list[np.ndarray]:
    """Map each template's salted `keys` to weight row indices using their upper 32 bits."""
    salted = [hashes + salt for hashes in keys]
    for hashes in salted:
        hashes >>= np.uint64(32)
        hashes *= np.uint64(n_rows)
        hashes >>= np.uint64(32)
    return [hashes.view(np.int64) for hashes in salted]


def _iter_unnormalized_probs(
    weights: np.ndarray, step: _SoftmaxStep
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each block's slice, unnormalised outcome probabilities and per-token totals."""
    for start in range(0, len(step.grams), _BLOCK):
        block = slice(start, start + _BLOCK)
        scores = weights[0].take(step.rows[0][block], axis=0)
        for table, rows in zip(weights[1:], step.rows[1:]):
            scores += table.take(rows[block], axis=0)
        np.exp(scores, out=scores)
        scores *= step.priors.take(step.parts[block], axis=0)
        yield block, scores, np.einsum("ij->i", scores)
