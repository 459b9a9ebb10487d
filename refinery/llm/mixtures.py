"""Estimate mixing proportions of fixed components by expectation-maximization (EM), vectorized across groups.

`likelihoods` has shape (n_components, n_observations). Each group's observations are contiguous, and `sizes` holds
the observation count per group, which must be nonzero. Results have one column per group.
"""

from __future__ import annotations

import numpy as np

from refinery.llm.batches import sizes_to_offsets, segment_sums

TOLERANCE = 1e-3


def responsibilities(
    likelihoods: np.ndarray, sizes: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each component for each observation."""
    joint = likelihoods * np.repeat(proportions, sizes, axis=1)
    joint /= joint.sum(axis=0)
    return joint


def fit_mixtures(
    likelihoods: np.ndarray, sizes: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood proportions of the `allowed` components and the resulting log-likelihood.

    Convergence is checked per group, so each group's result is independent of the others.
    """
    proportions = (allowed / allowed.sum(axis=0)).astype(likelihoods.dtype)
    active = np.arange(len(sizes))
    active_likelihoods = likelihoods
    while len(active):
        counts = sizes[active]
        updated = (
            segment_sums(
                responsibilities(active_likelihoods, counts, proportions[:, active]),
                sizes_to_offsets(counts),
            )
            / counts
        )
        not_converged = np.abs(updated - proportions[:, active]).max(axis=0) > TOLERANCE
        proportions[:, active] = updated
        active = active[not_converged]
        active_likelihoods = _select_groups(active_likelihoods, counts, not_converged)
    marginals = (likelihoods * np.repeat(proportions, sizes, axis=1)).sum(axis=0)
    return proportions, segment_sums(
        np.log(marginals).astype(np.float64), sizes_to_offsets(sizes)
    )


def select_mixtures(
    likelihoods: np.ndarray, sizes: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the proportions for the component subset that maximizes log-likelihood minus a per-component penalty.

    Components are added in descending order of their proportion in the full mixture. The full mixture's
    log-likelihood is an upper bound, so a group stops early once another component cannot improve its penalized score.
    """
    full_proportions, upper_bound = fit_mixtures(
        likelihoods, sizes, np.ones((len(likelihoods), len(sizes)), bool)
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    best_proportions = np.zeros_like(full_proportions)
    best_scores = np.full(len(sizes), -np.inf)
    for n_components in range(1, len(likelihoods) + 1):
        can_improve = upper_bound - n_components * penalties > best_scores
        if not can_improve.any():
            break
        groups = np.flatnonzero(can_improve)
        active_likelihoods = _select_groups(likelihoods, sizes, can_improve)
        proportions, log_likelihoods = fit_mixtures(
            active_likelihoods, sizes[groups], ranks[:, groups] < n_components
        )
        scores = log_likelihoods - n_components * penalties[groups]
        is_better = scores > best_scores[groups]
        best_proportions[:, groups[is_better]], best_scores[groups[is_better]] = (
            proportions[:, is_better],
            scores[is_better],
        )
    return best_proportions


def _select_groups(
    likelihoods: np.ndarray, sizes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return (
        likelihoods
        if mask.all()
        else likelihoods.compress(np.repeat(mask, sizes), axis=1)
    )
