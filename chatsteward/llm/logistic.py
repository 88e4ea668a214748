"""In-memory logistic regression for data of bounded size, such as a capped sample or a histogram."""

from __future__ import annotations

import numpy as np

from chatsteward.llm.batches import chunk_slices

_MAX_ITERATIONS = 50
_BATCH_SIZE = 2048


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-np.asarray(probability))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    offset: np.ndarray | float = 0.0,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights by Newton's method so that `sigmoid(offset + features @ weights)` best predicts `targets`.

    Targets may be probabilities, and `counts` holds each row's frequency weight. L2 regularisation shrinks towards
    the offset, so predictions stay near it when there is little or no data. `features` is not copied.
    """
    batch_slices = list(chunk_slices(len(features), _BATCH_SIZE)) or [slice(0)]

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return offset + np.concatenate(
            [features[row_slice] @ weights for row_slice in batch_slices]
        )

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = compute_log_odds(weights)
        return (
            np.sum(counts * (np.logaddexp(0, log_odds) - targets * log_odds))
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(compute_log_odds(weights))
        errors = counts * (predicted - targets)
        variances = counts * predicted * (1 - predicted)
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for row_slice in batch_slices:
            gradient += errors[row_slice] @ features[row_slice]
            hessian += (features[row_slice].T * variances[row_slice]) @ features[
                row_slice
            ]
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights
