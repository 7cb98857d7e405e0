"""Tests for the pairwise ranking model, its threshold calibration and its held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintmart.llm import quality, queries
from mintmart.llm.documents import in_fold, read_corpus_table
from mintmart.llm.quality_features import FEATURES
from mintmart.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    generate_text,
    with_clashing_columns,
)

FEATURES_SCHEMA = "doc_id long, features array<double>"


def labels(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, good int")
    ).withColumn("quality", F.col("good"))


def make_low_quality_text(text):
    """Return a synthetic low-quality version of `text`."""
    return text.upper().replace(" ", "!! ")


def test_computes_features_for_short_text(spark):
    (row,) = quality.measure(documents(spark, [(1, "Go go 42!\nok\nok")])).collect()
    expected = {
        "capitals": 1 / 15,
        "digits": 2 / 15,
        "exclamations": 1 / 15,
        "repeated_words": 2 / 5,
        "doubled_words": 2 / 5,
        "commonest_word": 1 / 5,
        "words_without_letters": 1 / 5,
        "repeated_lines": 1 / 3,
    }
    actual = dict(zip(FEATURES, row.features, strict=True))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, len(FEATURES)))
    true_weights = rng.normal(size=len(FEATURES)) / 4
    a, b = rng.integers(600, size=(2, 30_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((features[b] - features[a]) @ true_weights)
    )
    pairs = zip(np.where(a_wins, a, b).tolist(), np.where(a_wins, b, a).tolist())
    weights = quality.fit_weights(
        create_literal_df(spark, enumerate(features.tolist()), FEATURES_SCHEMA),
        create_literal_df(spark, pairs, "winner_id long, loser_id long"),
    )
    assert weights == pytest.approx(true_weights, abs=0.05)


@pytest.mark.parametrize("quantile, rejected", [(0, 0), (0.3, 30), (0.6, 50), (1, 100)])
def test_threshold_matches_quantile_without_splitting_ties(spark, quantile, rejected):
    strengths = [min(i, 50) / 10 for i in range(100)]
    features_df = create_literal_df(
        spark, [(1, [strength]) for strength in strengths], FEATURES_SCHEMA
    )
    model = quality.calibrate_threshold((1.0,), features_df, quantile)
    assert model.quantile == rejected / 100
    assert (
        features_df.filter(
            model.score(F.col("features")) < quality.MIN_QUALITY_SCORE
        ).count()
        == rejected
    )


def test_filter_handles_edge_case_documents_and_labels(spark):
    good_docs = [(i, generate_text(5 + 7 * i, i)) for i in range(30)]
    bad_docs = [(100 + i, make_low_quality_text(text)) for i, text in good_docs]
    long_docs = [
        (200, generate_text(200_000, 1)),
        (
            201,
            f"{generate_text(500, 2)} {make_low_quality_text(generate_text(200_000, 3))}",
        ),
    ]
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in good_docs[::2] + bad_docs[::2]
    ]
    label_rows += [(0, 1), (1, None), (None, 0), (3, 0), (3, 1), (9001, 1), (777, 0)]
    docs = documents(spark, good_docs + bad_docs + long_docs + EDGE_CASE_DOCUMENTS)
    model = quality.train(quality.measure(docs), labels(spark, label_rows))
    filtered_df = quality.drop_low_quality(docs, model)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs.columns
    assert {doc_id for doc_id in ids if doc_id in range(9004)} == {*range(30), 200}
    assert (ids.count(9004), ids.count(None)) == (2, 1)


@pytest.mark.parametrize("rows, marks", [([], []), (EDGE_CASE_DOCUMENTS, [(9004, 1)])])
def test_keeps_all_non_blank_texts_without_preference_pairs(spark, rows, marks):
    docs = documents(spark, rows)
    model = quality.train(quality.measure(docs), labels(spark, marks))
    filtered_df = quality.drop_low_quality(docs, model)
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        row for row in rows if (row[1] or "").split()
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, sample_rows, tmp_path):
    true_labels = dict(sample_rows("labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample).collect()
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [row for row in scores if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0

    flipped_quality = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = read_corpus_table(spark, sample, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert row_multiset(queries.quality_scores(spark, str(tmp_path))) == row_multiset(
        scores
    )
