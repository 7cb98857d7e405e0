"""Tests that the language model is normalized, has exact counts and generalizes to unseen text."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from mintmart.llm import language_model, maxent, queries
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text

CLASSES = maxent.WordClasses(
    pa.array([*"abcdef", ""]), np.array([9, 7, 5, 4, 3, 2, 2]), 45, width=3
)


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), base_score


def assert_unigram_scores(scores, expected):
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores]
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:2])) for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def random_weights():
    return (
        np.random.default_rng(0)
        .normal(size=(len(maxent.TEMPLATES), 5, 3))
        .astype(np.float32)
    )


def test_next_token_probabilities_sum_to_one():
    unigram_probs = (
        np.append(CLASSES.counts + 1, CLASSES.total - (CLASSES.counts + 1).sum()) / 45
    )
    log_ratios = [
        maxent.log_probability_ratios(
            CLASSES, random_weights(), np.array([2, 7, 0, rank]), np.array([4])
        )[-1]
        for rank in range(len(unigram_probs))
    ]
    assert np.ptp(log_ratios) > 0.1
    assert unigram_probs @ 10 ** np.array(log_ratios) == pytest.approx(1, abs=1e-6)


def test_rare_words_have_distinct_probabilities():
    rare_histogram = [(2, 10), (1, 90)]
    classes = maxent.WordClasses(CLASSES.words, CLASSES.counts, 250, 3, rare_histogram)
    unigram_probs = np.array([*CLASSES.counts + 1, *[3] * 10, *[2] * 90, 1]) / 250
    weights = np.random.default_rng(0).normal(size=(len(maxent.TEMPLATES), 999, 3))
    ranks = np.array([[2, 50, 0, rank] for rank in range(len(unigram_probs))])
    lengths = np.full(len(ranks), 4)
    log_ratios = maxent.log_probability_ratios(
        classes, weights.astype(np.float32), ranks.ravel(), lengths
    )[3::4]
    assert len(set(log_ratios)) == len(unigram_probs)
    assert unigram_probs @ 10**log_ratios == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("head_words", [0, 1 << 18])
def test_context_disambiguates_equally_rare_words(spark, head_words):
    common_text = " ".join(f"common{i}" for i in range(1100))
    pairs = [f"key{i} value{i}" for i in range(20)]
    train_df = documents(spark, enumerate([common_text] * 40 + pairs * 30))
    model = language_model.train(train_df, steps=2, head_words=head_words)
    test_df = documents(spark, enumerate(["key3 value3", "key3 value4", "key4 value3"]))
    matched_row, *mismatched_rows = sorted(
        language_model.score(test_df, model).collect()
    )
    for row in mismatched_rows:
        assert matched_row.base_score == pytest.approx(row.base_score)
        assert matched_row.score > row.score + 0.3


def test_observed_minus_expected_counts_match_numerical_gradient():
    tokens = maxent.Tokens.of(pa.array(["a b c a rare f e", "", "d d b"]))
    batch = (CLASSES.ranks(tokens), tokens.lengths)
    weights = random_weights()
    counts = np.zeros((2, len(maxent.TEMPLATES), 3, 5))
    for step in maxent.choices(CLASSES, weights, *batch):
        maxent.accumulate_feature_counts(step, *counts)

    for index, gradient in np.ndenumerate((counts[0] - counts[1]).swapaxes(1, 2)):
        perturbation = np.zeros_like(weights)
        perturbation[index] = 0.01
        f_plus, f_minus = (
            maxent.log_probability_ratios(CLASSES, weights + delta, *batch)
            for delta in (perturbation, -perturbation)
        )
        assert (f_plus - f_minus).sum() * math.log(10) / 0.02 == pytest.approx(
            gradient, abs=1e-3
        )


def test_duplicate_ngrams_are_evaluated_once_and_counted_per_occurrence():
    def evaluate(texts):
        tokens = maxent.Tokens.of(pa.array(texts))
        args = (CLASSES, random_weights(), CLASSES.ranks(tokens), tokens.lengths)
        counts = np.zeros((2, len(maxent.TEMPLATES), 3, 5))
        n_softmaxes = 0
        for step in maxent.choices(*args):
            maxent.accumulate_feature_counts(step, *counts)
            n_softmaxes += len(step.outcomes)
        return counts, maxent.log_probability_ratios(*args), n_softmaxes

    texts = ["a b c a rare f e", "", "d a b c a"]
    counts, log_ratios, n_softmaxes = evaluate(texts * 50)
    per_text_counts, per_text_log_ratios, _ = zip(*(evaluate([text]) for text in texts))
    np.testing.assert_allclose(counts, 50 * sum(per_text_counts))
    np.testing.assert_allclose(log_ratios, np.concatenate(per_text_log_ratios * 50))
    assert n_softmaxes == evaluate(texts)[2]


def test_token_ranks_are_computed_once_for_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    original_ranked = language_model._ranked
    original_train = language_model.train
    ranked_row_counts = []
    models = []

    def ranked_spy(df, *args, **kwargs):
        ranked_row_counts.append(df.count())
        return original_ranked(df, *args, **kwargs)

    def train_small_model(docs):
        models.append(original_train(docs, 4, 64, steps=2, head_words=20))
        return models[-1]

    monkeypatch.setattr(language_model, "_ranked", ranked_spy)
    monkeypatch.setattr(language_model, "train", train_small_model)
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *((n, generate_text(50, n)) for n in range(30))]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    assert sum(ranked_row_counts) == docs.count()
    rescored_df = language_model.score(docs, models[0])
    assert Counter(scores_df.select(rescored_df.columns).collect()) == Counter(
        rescored_df.collect()
    )


def test_skip_gram_features_capture_context_across_noise_word(spark):
    def make_text(seed, shift):
        rng = random.Random(seed)
        keys = rng.choices(range(8), k=60)
        return " ".join(
            f"k{key} n{rng.randrange(5000)} v{(key + shift) % 8}" for key in keys
        )

    train_df = documents(spark, [(seed, make_text(seed, 0)) for seed in range(100)])
    model = language_model.train(train_df, width=8, hash_rows=512, steps=4)
    test_df = documents(spark, [(0, make_text(-1, 0)), (1, make_text(-1, 1))])
    unshifted, shifted = sorted(language_model.score(test_df, model).collect())
    assert (
        unshifted.score - unshifted.base_score > shifted.score - shifted.base_score + 30
    )

    repartitioned_model = language_model.train(
        train_df.repartition(3), width=8, hash_rows=512, steps=4
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-4)


@pytest.mark.parametrize("head_words", [0, 20])
def test_counts_are_exact_outside_broadcast_vocabulary(spark, head_words):
    train_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(100_000, 1)),
        (2, f"{'long' * 50} " * 9000),
    ]
    rows = [*train_rows, (3, f"never seen {'long' * 50} {generate_text(40, 2)}")]
    model = language_model.train(
        documents(spark, train_rows), 4, 64, steps=2, head_words=head_words
    )
    scores = language_model.score(documents(spark, rows), model).collect()
    assert len(model.classes.words) <= head_words
    assert_unigram_scores(scores, unigram_scores(train_rows, rows))
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize(("n_texts", "hash_rows"), [(800, 25_000), (2200, 1 << 16)])
def test_weight_table_scales_with_corpus_size_up_to_limit(spark, n_texts, hash_rows):
    docs = spark.range(n_texts).selectExpr(
        "id as doc_id", "repeat('a b c ', 333) as text"
    )
    assert language_model.train(docs, steps=1).weights.shape[1] == hash_rows


def test_rank_and_gradient_serialization_is_lossless():
    ranks = np.array([0, 127, 128, 16_383, 16_384, 1 << 18, (1 << 31) - 1, 5])
    packed = language_model._pack_ranks(ranks, np.array([0, 2, 4, 8]))
    assert [len(payload) for payload in packed.to_pylist()] == [2, 4, 12]
    unpacked, lengths = language_model._unpack_ranks(packed[1:])
    assert (unpacked.tolist(), lengths.tolist()) == (ranks[2:].tolist(), [2, 4])
    for counts in (random_weights().ravel(), np.zeros(0)):
        serialized = language_model._serialize_slice(0, counts)["counts"][0].as_py()
        assert language_model._deserialize_slice(serialized).tolist() == counts.tolist()


def test_training_step_cleans_up_shuffle_files(spark, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    original_feature_counts = language_model._feature_counts
    leaked_files = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(str(local_dir)).glob("*/shuffle*.data")
        }

    def feature_counts_spy(*args):
        files_before = list_shuffle_files()
        counts = original_feature_counts(*args)
        leaked_files.append(list_shuffle_files() - files_before)
        return counts

    monkeypatch.setattr(language_model, "_feature_counts", feature_counts_spy)
    language_model.train(
        documents(spark, [(n, generate_text(50, n)) for n in range(20)]), 4, 64, steps=2
    )
    assert leaked_files == [set(), set()]


def test_train_and_score_handle_empty_input(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).collect() == []
    oov_scores_df = language_model.score(documents(spark, [(1, "a b")]), model)
    assert oov_scores_df.collect() == [(1, 3, 0, 0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_sample(
    spark, sample, sample_rows
):
    rows = sample_rows("documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = queries.language_model_scores(spark, sample).collect()
    assert_unigram_scores(scores, unigram_scores(train_rows, rows))
    assert scores[0].train_tokens == sum(
        len(tokenize_text(text)) for _, text in train_rows
    )
    gains = [row.score - row.base_score for row in scores if row.held_out]
    assert len(gains) == len(rows) - len(train_rows)
    assert np.mean(np.array(gains) > 0) > 0.9
