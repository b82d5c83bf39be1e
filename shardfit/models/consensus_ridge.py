"""Consensus ridge regression from per-shard sufficient statistics.

Shard i minimises ``sum (b - x.y)^2 + eta |y|^2 + q_i . y``; the dual offsets q
are moved by a Newton-like step until all shard models agree. With the star
graph's pseudo-inverse the update reduces to centring over shards:

    y_i = P_i^-1 (c_i - q_i / 2),   P_i = sum x x^T + eta I,  c_i = sum b x
    q   = q + s * center(H_i center(y)_i),   H_i = 2 P_i

Every quantity depends on the rows only through (P_i, c_i), so one aggregation
over the data (:mod:`shardfit.operators.moments`) serves all iterations; the loop
itself works on m small p x p blocks. The limit is ridge regression with penalty
``m * eta`` on all rows, because each shard adds its own penalty.

The iteration converges when ``0 < s < 2 / kappa`` with kappa the largest
eigenvalue of mean(H_i) mean(H_i^-1); larger steps are rejected up front.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from shardfit.functions.linalg import center, curvature_ratio
from shardfit.operators.moments import Block


class UnstableStep(ValueError):
    """The consensus step is at or above the stability bound 2 / kappa."""

    def __init__(self, step: float, kappa: float):
        self.step = step
        self.kappa = kappa
        super().__init__(f"consensus step {step} is not below 2/kappa = {2.0 / kappa:.6g} (kappa = {kappa:.6g})")


class Diverged(ArithmeticError):
    """Weights became NaN or infinite."""


@dataclass
class RidgeShards:
    """Per-shard statistics stacked in shard order (lowest shard id first, the hub)."""

    shards: list
    gram: np.ndarray  # m x p x p, sum x x^T
    xtb: np.ndarray  # m x p
    btb: np.ndarray  # m
    n: np.ndarray  # m

    @classmethod
    def from_blocks(cls, blocks: dict) -> "RidgeShards":
        keys = sorted(blocks)
        bs = [blocks[k] for k in keys]
        return cls(
            shards=keys,
            gram=np.stack([b.gram for b in bs]),
            xtb=np.stack([b.xtb for b in bs]),
            btb=np.array([b.btb for b in bs]),
            n=np.array([b.n for b in bs]),
        )

    @property
    def m(self) -> int:
        return len(self.shards)

    @property
    def p(self) -> int:
        return self.gram.shape[1]

    def penalised(self, eta: float) -> np.ndarray:
        return self.gram + eta * np.eye(self.p)[None, :, :]

    def total(self) -> Block:
        return Block(n=int(self.n.sum()), gram=self.gram.sum(0), xtb=self.xtb.sum(0), btb=float(self.btb.sum()))


def stability(shards: RidgeShards, eta: float) -> float:
    """kappa for ridge consensus: largest eigenvalue of mean(H_i) mean(H_i^-1), H_i = 2 P_i."""
    return curvature_ratio(2.0 * shards.penalised(eta))


@dataclass
class IterationRecord:
    iteration: int
    y: np.ndarray
    q: np.ndarray


@dataclass
class ConsensusResult:
    shards: list
    y: np.ndarray  # m x p, last iteration's local models
    q: np.ndarray  # m x p, offsets after the last iteration
    iterations: int  # number of iterations done in total (last index + 1)
    kappa: float
    history: list = field(default_factory=list)


def fit_consensus_ridge(
    shards: RidgeShards,
    eta: float,
    step: float,
    steps: int,
    q0: np.ndarray | None = None,
    start: int = 0,
    check_stability: bool = True,
    keep_history: bool = False,
    on_iteration=None,
    kappa: float | None = None,
) -> ConsensusResult:
    """Run iterations ``start .. steps - 1`` from offsets ``q0`` (zero by default).

    ``on_iteration(t, y, q)`` is called after each iteration (for saving state).
    ``kappa`` is that of an earlier call with the same shards and penalty, if there was one.
    """
    p_mat = shards.penalised(eta)
    kappa = stability(shards, eta) if kappa is None else kappa
    if check_stability and step >= 2.0 / kappa:
        raise UnstableStep(step, kappa)
    c = shards.xtb
    q = np.zeros_like(c) if q0 is None else np.array(q0, dtype=np.float64)
    history = []
    y = np.zeros_like(c)
    for t in range(start, steps):
        y = np.linalg.solve(p_mat, (c - q / 2.0)[..., None])[..., 0]
        z = center(y)
        r = center(2.0 * np.einsum("sij,sj->si", p_mat, z))
        q = q + step * r
        if not (np.all(np.isfinite(y)) and np.all(np.isfinite(q))):
            raise Diverged(f"consensus ridge weights are not finite at iteration {t}")
        if keep_history:
            history.append(IterationRecord(t, y.copy(), q.copy()))
        if on_iteration is not None:
            on_iteration(t, y, q)
    return ConsensusResult(shards.shards, y, q, steps, kappa, history)


def ridge_trace_metrics(total: Block, hub: np.ndarray) -> tuple[float, float]:
    """Gradient norm |X^T X y - X^T b| and squared error of ``hub`` from the totals.

    The error ``b^T b - 2 y^T X^T b + y^T X^T X y`` is clamped at zero; it is used for
    traces, where a few lost digits in a nearly exact fit do not matter.
    """
    g = total.gram @ hub - total.xtb
    err = total.btb - 2.0 * hub @ total.xtb + hub @ total.gram @ hub
    return float(np.linalg.norm(g)), float(max(err, 0.0))


def consensus_error(y: np.ndarray) -> float:
    """Largest |y_ij - mean_i y_ij| over shards and features."""
    return float(np.max(np.abs(center(y)))) if y.size else 0.0
