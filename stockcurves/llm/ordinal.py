"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector produces a latent score ``s``, which ordered thresholds map to a grade:
``P(grade > k) = sigmoid(s - threshold[k])``.
"""

from dataclasses import dataclass

import numpy as np

from stockcurves.llm.batches import sizes_to_offsets

_RIDGE_PENALTY = 0.01
_MAX_STEP = 1.0
_SCALES = (1.0, 0.98, 1.01, 1.03, 1.1, 1.3)


@dataclass
class SparseRows:
    """A sparse matrix in COO format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit_cumulative_logit(
    features: SparseRows,
    labels: np.ndarray,
    penalty: float,
    max_iterations: int = 100,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to zero-based ``labels``. Every grade must occur.

    Minimises the negative log-likelihood with L1 regularisation of strength ``penalty``, using
    coordinate descent with Newton steps. Weights with the largest gradients are updated first, so
    few ever become nonzero. When grades are nearly separable, all parameters must grow together,
    so each iteration ends with a line search over a common scale factor.
    """
    weights, scores = np.zeros(features.shape[1]), np.zeros(features.shape[0])
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    if not len(thresholds):
        return weights, thresholds
    column_order = np.argsort(features.columns, kind="stable")
    rows = features.rows[column_order]
    values = features.values[column_order]
    column_offsets = sizes_to_offsets(
        np.bincount(features.columns, minlength=len(weights))
    )

    loss = np.inf
    for _ in range(max_iterations):
        bounds = _bounds(thresholds, labels)
        grads = (1 - sigmoid(bounds - scores).sum(axis=0))[features.rows]
        abs_gradient = np.abs(
            np.bincount(features.columns, features.values * grads, len(weights))
        )
        active = np.flatnonzero((weights != 0) | (abs_gradient > penalty))
        for column in active[np.argsort(-abs_gradient[active], kind="stable")]:
            entries = slice(column_offsets[column], column_offsets[column + 1])
            row_ids, x = rows[entries], values[entries]
            step = _weight_step(
                weights[column], x, bounds[:, row_ids] - scores[row_ids], penalty
            )
            weights[column] += step
            scores[row_ids] += step * x
        thresholds = thresholds + _threshold_step(thresholds, labels, bounds - scores)

        losses = [
            _loss(k * weights, k * thresholds, k * scores, labels, penalty)
            for k in _SCALES
        ]
        scale = _SCALES[np.argmin(losses)]
        previous_loss = loss
        loss = min(losses)
        weights, thresholds, scores = (
            scale * weights,
            scale * thresholds,
            scale * scores,
        )
        if abs(previous_loss - loss) < tolerance:
            break
    return weights, thresholds


def _loss(
    weights: np.ndarray,
    thresholds: np.ndarray,
    scores: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> float:
    """Compute the regularised negative log-likelihood.

    Each row contributes a logistic loss at both of its thresholds, minus a term for their gap.
    """
    lower, upper = _bounds(thresholds, labels) - scores
    nll = (
        np.logaddexp(0, lower)
        + np.logaddexp(0, -upper)
        - np.log(-np.expm1(lower - upper))
    )
    return (
        nll.sum()
        + penalty * np.abs(weights).sum()
        + _RIDGE_PENALTY / 2 * weights @ weights
    )


def _bounds(thresholds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the lower and upper thresholds of each row's grade."""
    padded = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return np.stack([padded[labels], padded[labels + 1]])


def _weight_step(
    weight: float, values: np.ndarray, margins: np.ndarray, penalty: float
) -> float:
    lower, upper = sigmoid(margins)
    gradient = values @ (1 - lower - upper) + _RIDGE_PENALTY * weight
    curvature = (values * values) @ (
        lower * (1 - lower) + upper * (1 - upper)
    ) + _RIDGE_PENALTY
    target = weight - gradient / curvature
    soft_thresholded = np.copysign(max(abs(target) - penalty / curvature, 0), target)
    return min(max(soft_thresholded - weight, -_MAX_STEP), _MAX_STEP)


def _threshold_step(
    thresholds: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Compute a Newton step for all thresholds, damped to preserve their order."""
    lower, upper = sigmoid(margins)

    def sum_by_threshold(
        upper_terms: np.ndarray, lower_terms: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(labels, upper_terms)[:-1] + np.bincount(labels, lower_terms)[1:]
        )

    gaps = np.diff(thresholds)
    diff_matrix = np.diff(np.eye(len(thresholds)), axis=0)
    gap_gradient = np.bincount(labels)[1:-1] / np.expm1(gaps)
    gradient = sum_by_threshold(upper - 1, lower) - gap_gradient @ diff_matrix
    hessian = np.diag(sum_by_threshold(upper * (1 - upper), lower * (1 - lower)) + 1e-9)
    hessian += diff_matrix.T * (gap_gradient / -np.expm1(-gaps)) @ diff_matrix
    step = -np.linalg.solve(hessian, gradient)
    return step / max(1, np.abs(step).max() / _MAX_STEP, *(-2 * np.diff(step) / gaps))
