"""Calibrate raw scores into probabilities."""

from __future__ import annotations

import numpy as np

_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 100


def fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to held-out positive and negative counts per score, and return its slope and intercept.

    Labels are smoothed as in Platt (1999), which keeps the coefficients finite when the classes are perfectly
    separable. Both coefficients are 0 if there are no observations.
    """
    n_positive = positives.sum()
    n_negative = negatives.sum()
    trials = positives + negatives
    smoothed_positives = positives * (n_positive + 1) / (n_positive + 2) + negatives / (
        n_negative + 2
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 * (1 + np.tanh(design @ coefficients / 2))
        gradient = (
            design.T @ (trials * probs - smoothed_positives)
            + _RIDGE_PENALTY * coefficients
        )
        hessian = design.T @ (
            design * (trials * probs * (1 - probs))[:, None]
        ) + _RIDGE_PENALTY * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
