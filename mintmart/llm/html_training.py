"""Train the `html_extraction` block classifier on pages labelled with their main text."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.llm.html_extraction import BlockWeights, build_labelled_blocks

# Quantization levels per feature unit. Two features are continuous and the rest are binary, so
# there are at most 33 * 9 * 2**7 bins regardless of the number of blocks.
_QUANTIZATION_LEVELS = 8

_MAX_STEPS, _TOLERANCE = 100, 1e-8


def fit_block_weights(
    pages: DataFrame, prior: BlockWeights = BlockWeights(), penalty: float = 1.0
) -> BlockWeights:
    """Fit weights that minimize the logistic loss over all blocks of `pages` (`html`, `text`).

    `text` is the expected extraction output: a block is content if it matches one of its lines.
    `penalty` is the strength of L2 regularization towards `prior`, so unobserved features keep
    their prior weights. Spark counts blocks per feature vector, and only those counts are collected.

    Pages with a null `text` or no blocks are ignored, and an empty `text` labels all of a page's
    blocks as boilerplate. Long pages are not truncated and rows are not deduplicated. Empty input
    returns `prior`. Other columns are ignored.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    prior_weights = asdict(prior)
    bin_cols = [
        F.rint(F.col(name) * _QUANTIZATION_LEVELS) / _QUANTIZATION_LEVELS
        for name in prior_weights
    ]
    bins_df = (
        build_labelled_blocks(pages)
        .groupBy(*bin_cols)
        .agg(F.count("*"), F.count_if("is_content"))
    )
    bins = np.array(sorted(bins_df.collect()), float).reshape(
        -1, len(prior_weights) + 2
    )
    weights = _fit_logistic_regression(
        bins[:, :-2], *bins[:, -2:].T, np.array([*prior_weights.values()]), penalty
    )
    return BlockWeights(*weights.tolist())


def _fit_logistic_regression(
    features: np.ndarray,
    block_counts: np.ndarray,
    content_counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit the weights with Newton's method, given total and content block counts per bin."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        delta = weights - prior
        return (
            block_counts @ np.logaddexp(0, log_odds)
            - content_counts @ log_odds
            + penalty * delta @ delta / 2
        )

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (block_counts * probs - content_counts) @ features + penalty * (
            weights - prior
        )
        hessian = (features.T * (block_counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(prior)), gradient)
        # Backtrack: a confidently wrong prior gives low curvature, so a full step overshoots.
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
