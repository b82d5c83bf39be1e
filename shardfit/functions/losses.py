"""What a row costs, as a function of its label and its margin (weights times features).

Trainers know a loss only by its value and its first two derivatives in the
margin, so a further one needs no change to them::

    PSEUDO_HUBER = Loss(
        value=lambda b, t: np.sqrt(1 + (b - t) ** 2) - 1,
        slope=lambda b, t: (t - b) / np.sqrt(1 + (b - t) ** 2),
        curvature=lambda b, t: (1 + (b - t) ** 2) ** -1.5,
    )

All three take and return NumPy arrays of equal length. A loss must be convex in the margin.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shardfit.functions.linalg import log_likelihood_terms, sigmoid

Terms = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Loss:
    value: Terms
    slope: Terms
    curvature: Terms


def _logistic_curvature(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    s = sigmoid(margin)
    return s * (1.0 - s)


# The squared residual.
SQUARED = Loss(
    value=lambda label, margin: (margin - label) ** 2,
    slope=lambda label, margin: 2.0 * (margin - label),
    curvature=lambda label, margin: np.full_like(margin, 2.0),
)
# Minus the log-likelihood of a label of 0 or 1.
LOGISTIC = Loss(
    value=lambda label, margin: -log_likelihood_terms(label, margin),
    slope=lambda label, margin: sigmoid(margin) - label,
    curvature=_logistic_curvature,
)


def one_against_rest(label: float) -> Loss:
    """The logistic loss where ``label`` counts as 1 and every other as 0."""
    is_it = lambda labels: (labels == label).astype(np.float64)
    return Loss(*(lambda b, t, f=f: f(is_it(b), t) for f in (LOGISTIC.value, LOGISTIC.slope, LOGISTIC.curvature)))
