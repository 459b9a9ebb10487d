"""Linear classifiers fitted with Newton's method on a feature matrix of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Maps margins to per-example losses and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

TOLERANCE = 1e-5
BLOCK_ROWS = 2048


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_linear(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    loss: Loss,
) -> tuple[np.ndarray, float]:
    """Return the coefficients w and bias that minimize the sample-weighted loss plus the L2 penalty ||w||^2 / 2."""
    signs = np.where(is_positive, 1, -1).astype(np.float32)
    # The bias is almost unregularized; its small penalty keeps the Hessian invertible.
    ridge = np.append(np.ones(features.shape[1]), 1e-3)

    def iter_blocks(params: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield label-signed features with their weighted losses and derivatives, in blocks to save memory."""
        for block in (
            slice(start, start + BLOCK_ROWS)
            for start in range(0, len(features), BLOCK_ROWS)
        ):
            signed = np.column_stack(
                [features[block] * signs[block, None], signs[block]]
            )
            yield signed, *(
                sample_weights[block] * values
                for values in loss(signed @ params.astype(signed.dtype))
            )

    def objective(params: np.ndarray) -> float:
        return ridge @ params**2 / 2 + sum(
            losses.sum() for _, losses, _, _ in iter_blocks(params)
        )

    params = np.zeros(len(ridge))
    prev_objective = np.inf
    curr_objective = objective(params)
    while prev_objective - curr_objective > TOLERANCE * curr_objective:
        gradient, hessian = ridge * params, np.diag(ridge)
        for signed, _, first_derivs, second_derivs in iter_blocks(params):
            gradient += first_derivs.astype(signed.dtype) @ signed
            scaled = (signed * np.sqrt(second_derivs, dtype=signed.dtype)[:, None])[
                second_derivs > 0
            ]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        prev_objective = curr_objective
        while (curr_objective := objective(params - step)) > prev_objective:
            step /= 2
        params -= step
    return params[:-1], float(params[-1])
