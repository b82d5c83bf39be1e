"""Small dense linear algebra on the driver: p x p systems built from aggregated statistics."""

from __future__ import annotations

import numpy as np


def ridge_solve(gram: np.ndarray, xtb: np.ndarray, penalty: float) -> np.ndarray:
    """(X^T X + penalty I)^-1 X^T b."""
    p = gram.shape[0]
    return np.linalg.solve(gram + penalty * np.eye(p), xtb)


def curvature_ratio(hessians: np.ndarray) -> float:
    """Largest eigenvalue of mean(H_i) mean(H_i^-1) over the stacked m x p x p Hessians.

    The product of two symmetric positive definite matrices has real positive
    eigenvalues; it is at least 1 and equals 1 when all shards share one Hessian.
    """
    mean_h = hessians.mean(axis=0)
    mean_inv = np.linalg.inv(hessians).mean(axis=0)
    return float(np.max(np.linalg.eigvals(mean_h @ mean_inv).real))


def sigmoid(t: np.ndarray) -> np.ndarray:
    """Logistic function that neither overflows nor returns NaN."""
    e = np.exp(-np.abs(t))
    return np.where(t >= 0, 1.0, e) / (1.0 + e)


def log_likelihood_terms(label: np.ndarray, t: np.ndarray) -> np.ndarray:
    """label ln s + (1 - label) ln(1 - s), s = sigmoid(t), finite for any margin."""
    return label * t - np.maximum(t, 0.0) - np.log1p(np.exp(-np.abs(t)))


def center(v: np.ndarray) -> np.ndarray:
    """Subtract the mean over shards (axis 0)."""
    return v - v.mean(axis=0, keepdims=True)
