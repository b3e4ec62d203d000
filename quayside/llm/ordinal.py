"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features, with an elastic-net penalty.

All grades share one weight vector: ``P(grade <= k) = sigmoid(thresholds[k] - weights . features)``.
"""

from typing import NamedTuple

import numpy as np

from quayside.llm.words import lengths_to_offsets

_MAX_PASSES = 30
_NEW_FEATURES_PER_PASS = 64
_SWEEPS_PER_PASS = 8
_CONVERGENCE_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    return np.diff(sigmoid(thresholds - scores[:, None]), axis=1, prepend=0, append=1)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, l1_penalty: float, l2_penalty: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights and thresholds. Labels and column indices must be contiguous from 0.

    Uses coordinate descent with Newton steps. Each pass adds to the active set the features whose
    gradient exceeds ``l1_penalty`` the most, so most weights of a large vocabulary are never updated.
    ``l2_penalty`` spreads weight across correlated features.
    """
    rows, values, indptr = _to_csc(features)
    weights = np.zeros(len(indptr) - 1)
    scores = np.zeros(len(labels))
    cdf = np.cumsum(np.bincount(labels))[:-1] / max(1, len(labels))
    thresholds = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
    for _ in range(_MAX_PASSES):
        gradients, hessians = _loss_derivatives(scores, labels, thresholds)
        kkt_violations = (
            np.abs(
                np.add.reduceat(
                    gradients.astype(values.dtype)[rows] * values, indptr[:-1]
                )
            )
            - l1_penalty
        )
        hessian_diag = np.add.reduceat(
            hessians.astype(values.dtype)[rows] * values * values, indptr[:-1]
        )
        gains = np.where(weights == 0, kkt_violations, 0) / np.sqrt(hessian_diag + 1)
        new_features = np.argsort(-gains, kind="stable")[
            : min(_NEW_FEATURES_PER_PASS, np.count_nonzero(gains > 0))
        ]
        active_set = np.concatenate([new_features, np.flatnonzero(weights)])
        prev_weights = weights.copy()
        for _ in range(_SWEEPS_PER_PASS):
            for column in active_set:
                entries = slice(indptr[column], indptr[column + 1])
                gradients, hessians = _loss_derivatives(
                    scores[rows[entries]], labels[rows[entries]], thresholds
                )
                gradient = values[entries] @ gradients + l2_penalty * weights[column]
                step = _proximal_newton_step(
                    weights[column],
                    gradient,
                    values[entries] ** 2 @ hessians + l2_penalty,
                    l1_penalty,
                )
                weights[column] += step
                scores[rows[entries]] += step * values[entries]
            _update_thresholds(scores, labels, thresholds)
        if np.abs(weights - prev_weights).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return weights, thresholds[1:-1]


def _to_csc(features: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert to compressed sparse column (CSC) format: row indices, values and column offsets."""
    indptr = lengths_to_offsets(np.bincount(features.columns))
    order = np.argsort(features.columns, kind="stable")
    return features.rows[order], features.values[order], indptr


def _loss_derivatives(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's loss with respect to its score."""
    lower_cdf = sigmoid(thresholds[labels] - scores)
    upper_cdf = sigmoid(thresholds[labels + 1] - scores)
    return 1 - lower_cdf - upper_cdf, lower_cdf * (1 - lower_cdf) + upper_cdf * (
        1 - upper_cdf
    )


def _proximal_newton_step(
    weight: float, gradient: float, hessian: float, l1_penalty: float
) -> float:
    hessian += 1e-9
    target = weight - gradient / hessian
    return min(
        1.0,
        max(
            -1.0,
            np.sign(target) * max(0.0, abs(target) - l1_penalty / hessian) - weight,
        ),
    )


def _update_thresholds(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> None:
    """Apply a Newton step to each threshold in place, clipped to half the adjacent gap to preserve ordering."""
    for k in range(1, len(thresholds) - 1):
        lower_mask = labels == k - 1
        upper_mask = labels == k
        cdf = sigmoid(thresholds[k] - scores[lower_mask | upper_mask])
        gaps = np.diff(thresholds[k - 1 : k + 2])
        class_counts = np.array([lower_mask.sum(), upper_mask.sum()])
        gap_terms = 1 / np.expm1(gaps)
        gradient = cdf.sum() - class_counts[0] + class_counts * gap_terms @ (-1, 1)
        hessian = cdf @ (1 - cdf) + class_counts @ (gap_terms * (1 + gap_terms)) + 1e-9
        thresholds[k] += np.clip(
            -gradient / hessian, -min(1, gaps[0] / 2), min(1, gaps[1] / 2)
        )
