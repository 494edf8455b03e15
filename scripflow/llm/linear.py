"""Convex solvers for fitting small linear models on samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NEWTON_STEPS = 30
CONJUGATE_GRADIENT_STEPS = 30
TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map `scores` to the probability of label 1.

    The targets are smoothed to lie just inside 0 and 1, so separable data has a finite fit.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, design @ coefs) - targets * (design @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = (
            design.T * sample_weights * probs * (1 - probs)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (sample_weights * (targets - probs)))
        coefs = _backtracking_line_search(loss, coefs, step)
    return coefs


def fit_svm(features: np.ndarray, signed_labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear support vector machine with squared hinge loss and return its weights.

    Uses Newton's method in the primal: each step solves a ridge problem on the points inside the
    margin.
    """

    def loss(weights: np.ndarray) -> float:
        slack = np.maximum(1 - signed_labels * (features @ weights), 0)
        return weights @ weights / 2 + cost * slack @ slack

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(NEWTON_STEPS):
        margins = features @ weights
        in_margin = signed_labels * margins < 1
        support_vectors = features[in_margin]
        neg_gradient = (
            2 * cost * ((signed_labels - margins)[in_margin] @ support_vectors)
            - weights
        )
        prev_loss = loss(weights)
        weights = _backtracking_line_search(
            loss, weights, _solve_ridge(support_vectors, 2 * cost, neg_gradient)
        )
        if loss(weights) >= prev_loss * (1 - TOLERANCE):
            break
    return weights


def _solve_ridge(features: np.ndarray, scale: float, rhs: np.ndarray) -> np.ndarray:
    """Solve (I + scale * X'X) w = rhs by conjugate gradients, where X is `features`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        residual_sq = residual @ residual
        if residual_sq <= TOLERANCE**2 * (rhs @ rhs):
            break
        matvec = direction + scale * ((features @ direction) @ features)
        step_size = residual_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / residual_sq * direction
    return solution


def _backtracking_line_search(
    loss: Callable[[np.ndarray], float], start: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Move along `step`, halving it until the loss decreases. Return `start` if it never does."""
    initial_loss = loss(start)
    candidates = (start + step / 2**halvings for halvings in range(20))
    return next((point for point in candidates if loss(point) < initial_loss), start)
