"""A quality classifier trained on pairwise document preferences (Bradley-Terry).

Each document gets a linear score from its features, and the probability that one is preferred to
another is the logistic function of the score difference. This only ranks documents relative to each
other, so the rejection threshold is set at a quantile of the corpus's linear scores.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmart.llm.documents import select_texts, sanitize_text
from mintmart.llm.quality_features import FEATURES, features
from mintmart.session import materialized

# Quality score of a document whose linear score equals the threshold.
MIN_QUALITY_SCORE = 0.7

# Bin width and limit of the linear score histogram used for quantiles. Outliers go in the outer bins.
_STEP, _OUTER_BIN = 1 / 256, 1 << 14

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES`, a decision threshold, and the fraction of the corpus below it."""

    weights: tuple[float, ...]
    threshold: float
    quantile: float

    def score(self, features_col: Column) -> Column:
        """Return a quality score from 0 to 1, scaled so the threshold maps to `MIN_QUALITY_SCORE`.

        Texts without words have null features and score 0.
        """
        negative_margin = self.threshold - _linear_score(features_col, self.weights)
        return F.coalesce(
            MIN_QUALITY_SCORE
            / (MIN_QUALITY_SCORE + (1 - MIN_QUALITY_SCORE) * F.exp(negative_margin)),
            F.lit(0.0),
        )


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `features`, materialised so that training and scoring share one pass.

    Long texts are not truncated. Null and empty texts get null features. There is one output row
    per input row, including null ids and duplicate rows. Other columns are ignored.
    """
    features_df = select_texts(docs).select(
        "doc_id", features(F.col("text")).alias("features")
    )
    return materialized(features_df, "features")


def train(
    features_df: DataFrame,
    labels_df: DataFrame,
    quantile: float | None = None,
    max_pairs: int = 100_000,
) -> QualityModel:
    """Train a model on the output of `measure` and `labels_df` (`doc_id`, `quality` 0 or 1).

    Weights are fitted on at most `max_pairs` positive-negative document pairs. The threshold is the
    given `quantile` of all linear scores. By default, it is chosen to misclassify the fewest
    labelled documents, with ties broken by the widest score gap. Documents with equal scores are
    always classified the same way.

    Null and conflicting labels are ignored, as are labels with no matching text that has words.
    Duplicate labels count once. If either class is missing, as with an empty table, no ranking can
    be learned and every text with words passes.
    """
    valid_labels = labels_df.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    valid_labels = (
        valid_labels.agg(F.avg("quality"))
        .toDF("doc_id", "quality")
        .filter("quality IN (0, 1)")
    )
    labelled_df = features_df.filter(F.col("features").isNotNull()).join(
        valid_labels, "doc_id", "left"
    )
    preferences_df = preferences_from_labels(labelled_df, max_pairs)
    return calibrate_threshold(
        fit_weights(features_df, preferences_df, max_pairs), labelled_df, quantile
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter `docs` to rows scoring at least `MIN_QUALITY_SCORE`, preserving all columns.

    Scores depend only on the text, so duplicates are treated alike. Rows without words are dropped.
    """
    return docs.filter(model.score(features(sanitize_text())) >= MIN_QUALITY_SCORE)


def preferences_from_labels(
    labels_df: DataFrame, max_pairs: int, pairs_per_doc: int = 8
) -> DataFrame:
    """Build about `max_pairs` pairs of a `winner_id` (quality 1) and a `loser_id` (quality 0).

    Up to `max_pairs / pairs_per_doc` documents are sampled from each class by id hash. Each document
    in the larger class is paired round-robin with `pairs_per_doc` documents from the smaller one.
    """

    def sample_class(quality: int, id_col: str) -> tuple[int, DataFrame]:
        hash_order = F.xxhash64("doc_id"), "doc_id"
        ids_df = (
            labels_df.filter(F.col("quality") == quality).select("doc_id").distinct()
        )
        sample_df = ids_df.orderBy(*hash_order).limit(
            max(1, max_pairs // pairs_per_doc)
        )
        indexed_df = sample_df.select(
            "doc_id", F.row_number().over(Window.orderBy(*hash_order)) - 1
        )
        indexed_df = materialized(indexed_df.toDF(id_col, "seat"), "seats")
        return indexed_df.count(), indexed_df

    class_samples = sample_class(1, "winner_id"), sample_class(0, "loser_id")
    (n_minority, minority_df), (_, majority_df) = sorted(
        class_samples, key=lambda entry: entry[0]
    )
    join_keys = F.array(
        *(
            (F.col("seat") * pairs_per_doc + offset) % max(n_minority, 1)
            for offset in range(pairs_per_doc)
        )
    )
    pairs_df = majority_df.withColumn(
        "seat", F.explode(F.array_distinct(join_keys))
    ).join(minority_df, "seat")
    return pairs_df.select("winner_id", "loser_id")


def fit_weights(
    features_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-3,
) -> tuple[float, ...]:
    """Fit weights that minimise the mean logistic loss on (`winner_id`, `loser_id`) pairs.

    Collects at most `max_pairs` feature differences, sampled by hash. `penalty` is the L2 penalty.
    Pairs with an unknown document or null features are skipped; if none remain, weights are zero.
    """
    valid_df = features_df.select("doc_id", "features").dropna()
    pairs_df = (
        preferences_df.select("winner_id", "loser_id")
        .join(valid_df.toDF("winner_id", "winner"), "winner_id")
        .join(valid_df.toDF("loser_id", "loser"), "loser_id")
        .withColumn("difference", F.zip_with("winner", "loser", lambda a, b: a - b))
        .select(F.xxhash64("winner_id", "loser_id").alias("lot"), "difference")
    )
    sample = (
        pairs_df.orderBy("lot", "difference").limit(max_pairs).toArrow()["difference"]
    )
    differences = (
        sample.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )

    weights = np.zeros(len(FEATURES))
    ridge = penalty * max(len(differences), 1)
    for _ in range(_NEWTON_STEPS):
        misrank_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - misrank_probs @ differences
        hessian = (differences.T * (misrank_probs * (1 - misrank_probs))) @ differences
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def calibrate_threshold(
    weights: tuple[float, ...], features_df: DataFrame, quantile: float | None = None
) -> QualityModel:
    """Return a model whose threshold is closest to the given score `quantile` of texts with words.

    To select the quantile from labels, omit it and give `features_df` a `quality` column (0/1/null).
    """
    if quantile is not None and not 0 <= quantile <= 1:
        raise ValueError("quantile must be from 0 to 1")
    score_bin = F.floor(_linear_score(F.col("features"), weights) / _STEP)
    score_bin = F.greatest(F.lit(-_OUTER_BIN), F.least(F.lit(_OUTER_BIN), score_bin))
    quality = F.col("quality") if quantile is None else F.lit(None)
    histogram = (
        features_df.filter(F.col("features").isNotNull())
        .groupBy(score_bin)
        .agg(F.count("*"), F.count_if(quality == 1) - F.count_if(quality == 0))
        .collect()
    )
    if not histogram or not any(weights):
        return QualityModel(weights, threshold=-1.0, quantile=0.0)

    bins, counts, net_positives = np.array(sorted(histogram)).T
    # Candidate thresholds lie below all bins, midway between adjacent bins, and above all bins.
    thresholds = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    quantiles = np.append(0, counts.cumsum()) / counts.sum()
    if quantile is None:
        errors = np.append(0, net_positives.cumsum())
        gaps = np.diff(bins, prepend=bins[0], append=bins[-1])
        best_index = np.lexsort([-gaps, errors])[0]
    else:
        best_index = np.abs(quantiles - quantile).argmin()
    return QualityModel(
        weights, float(thresholds[best_index] * _STEP), float(quantiles[best_index])
    )


def _linear_score(features_col: Column, weights: tuple[float, ...]) -> Column:
    terms = F.zip_with(
        features_col, F.lit(list(weights)), lambda value, weight: value * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
