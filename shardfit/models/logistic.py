"""Trainers for the logistic loss and others: per-shard damped Newton, consensus Newton, gradient ascent, minimisation.

Unlike least squares, every step needs a pass over the rows. Trainers
are written as generators that yield a :class:`~shardfit.operators.loss_pass.Request`
per pass and receive its statistics; :func:`run_lockstep` advances any number of
trainers together so that one Spark job serves all of them (one scan per round
of steps, however many configurations are trained). Where a task can hold a whole shard, trainers
yield a :class:`~shardfit.operators.whole_shards.ShardTask` instead, and one job takes all steps between two exchanges.

Every step of a configuration runs. A caller that passes ``tol`` above zero
lets training end early: inner steps stop once one changes no weight by more than
``tol`` relative to the weights, and a state that a whole iteration leaves
unchanged to that measure is repeated for the remaining iterations.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from functools import partial

import numpy as np

from shardfit.functions.linalg import center
from shardfit.functions.losses import LOGISTIC, Loss
from shardfit.models.consensus_ridge import Diverged
from shardfit.operators.loss_pass import PackedRows, Request
from shardfit.operators.whole_shards import ShardTask, WholeShards, fits

# Latest passes of a trainer whose statistics are kept.
KNOWN_PASSES = 8
# Steps of an ascent that one pass over the rows evaluates ahead, and how far, relative to
# the weights, a model may be from the one that was evaluated for it.
AHEAD = 64
AHEAD_TOL = 1e-10


@dataclass
class LogisticRun:
    """Outcome of one trainer: final weights, per-iteration trace and saved states."""

    shards: list = field(default_factory=list)
    y: np.ndarray | None = None
    q: np.ndarray | None = None
    iterations: int = 0
    trace: list = field(default_factory=list)  # (iteration, gradient_norm, error, consensus_error)
    passes: int = 0
    seconds: float = 0.0
    error: str | None = None


def _small(delta: np.ndarray, ref: np.ndarray, tol: float) -> bool:
    return tol > 0 and float(np.max(np.abs(delta))) <= tol * max(1.0, float(np.max(np.abs(ref))))


def _check(y: np.ndarray, what: str, t: int):
    if not np.all(np.isfinite(y)):
        raise Diverged(f"{what} weights are not finite at iteration {t}")


def newton_steps(dataset, m, shards, y, q, hub=None, *, eta, alpha, inner_steps, tol=0.0):
    """``inner_steps`` damped Newton steps per shard from ``y`` with offsets ``q``.

    Yields requests; returns (y, last Hessians, steps taken, hub statistics of the
    first pass). The Hessian returned is the one of the last step taken, computed
    before that step's update.
    """
    p = y.shape[1]
    hess_last = None
    hub_stats = None
    taken = 0
    for k in range(inner_steps):
        models = np.zeros((m, p))
        models[shards] = y
        stats, hs = yield Request(dataset, m, models, True, hub if k == 0 else None)
        if k == 0:
            hub_stats = hs
        grad = stats.grad[shards] + 2.0 * eta * y + q
        hess = stats.hess[shards] + 2.0 * eta * np.eye(p)[None, :, :]
        delta = alpha * np.linalg.solve(hess, grad[..., None])[..., 0]
        hess_last = hess
        y = y - delta
        taken += 1
        if not np.all(np.isfinite(y)):
            raise Diverged(f"logistic weights are not finite after inner step {k + 1}")
        if _small(delta, y, tol):
            break
    return y, hess_last, taken, hub_stats


def minimise(dataset, m, shards, y, q, hub=None, *, eta, loss: Loss = LOGISTIC, tol=1e-10, limit=500):
    """Per shard, the weights with the least loss plus ``eta * |y|^2 + q . y``, by Newton steps from ``y``.

    A step that doesn't lower this sum is halved until it does, so a loss may be flat far
    from its minimum. Ends once no step changes weights by more than ``tol``; raises
    ``Diverged`` if that takes more than ``limit`` passes. Yields and returns as :func:`newton_steps`.
    """
    p = y.shape[1]
    hub_stats, taken, known, start = None, 0, None, y
    step = np.zeros_like(y)
    for turn in range(limit):
        models = np.zeros((m, p))
        models[shards] = start - step
        stats, found = yield Request(dataset, m, models, True, hub if turn == 0 else None, loss)
        hub_stats = found if turn == 0 else hub_stats
        new = models[shards]
        total = stats.value[shards] + eta * (new * new).sum(axis=1) + (q * new).sum(axis=1)
        grad = stats.grad[shards] + 2.0 * eta * new + q
        hess = stats.hess[shards] + 2.0 * eta * np.eye(p)
        if not np.all(np.isfinite(total)):
            raise Diverged(f"the loss is not finite after {turn} passes")
        if known is None:
            known, gone = [total, grad, hess], np.ones(len(new), bool)
        else:
            # Sums of many rows are rounded, so a difference in the last digits is no rise.
            gone = total <= known[0] + 1e-13 * np.abs(known[0])
            for old, now in zip(known, (total, grad, hess)):
                old[gone] = now[gone]
        start = np.where(gone[:, None], new, start)
        step = np.where(gone[:, None], np.linalg.solve(known[2], known[1][..., None])[..., 0], step / 2)
        taken += 1
        if _small(step, start, tol):
            return start, known[2], taken, hub_stats
    raise Diverged(f"weights still change after {limit} passes")


def discover_shards(dataset: str, m: int, p: int):
    """One pass that finds the non-empty shards of a dataset, and whether a task can hold each of them."""
    stats, _ = yield Request(dataset, m, np.zeros((m, p)), False, None)
    present = [int(s) for s in np.flatnonzero(stats.n > 0)]
    return present, fits(stats.n, p)


def solve_shards(solve, dataset, m, shards, y, q, whole, hub=None, loss: Loss = LOGISTIC, width=None):
    """What ``solve`` returns, from one job if tasks hold whole shards and from a pass per step if not."""
    if whole:
        y, hess, taken, hub_stats = yield ShardTask(dataset, m, shards, y, q, solve, hub, loss, width)
        if not np.all(np.isfinite(y)):
            raise Diverged("weights are not finite")
        return y, hess, taken, hub_stats
    return (yield from solve(dataset, m, shards, y, q, hub))


def fit_loss(dataset, p, penalty, loss: Loss = LOGISTIC, tol=1e-10):
    """The weights that minimise the loss over a whole dataset plus ``penalty * |theta|^2``."""
    run = LogisticRun(shards=[0])
    run.y, _, run.iterations, _ = yield from minimise(dataset, 1, [0], np.zeros((1, p)), np.zeros((1, p)), eta=penalty, loss=loss, tol=tol)
    return run


def shard_newton(dataset, m, p, eta, alpha, inner_steps, tol=0.0):
    """Independent per-shard penalised logistic fits by K damped Newton steps from zero."""
    run = LogisticRun()
    shards, whole = yield from discover_shards(dataset, m, p)
    y = np.zeros((len(shards), p))
    q = np.zeros_like(y)
    if shards:
        solve = partial(newton_steps, eta=eta, alpha=alpha, inner_steps=inner_steps, tol=tol)
        y, _h, _k, _ = yield from solve_shards(solve, dataset, m, shards, y, q, whole)
    run.shards, run.y, run.q, run.iterations = shards, y, q, inner_steps
    return run


def consensus_logistic(
    dataset, m, p, eta, step, steps, alpha, inner_steps, y0=None, q0=None, start=0, trace=False, tol=0.0,
    shards=None, on_iteration=None,
):
    """Consensus logistic regression; see the module docstring for ``tol``.

    Each outer iteration runs ``inner_steps`` damped Newton steps per shard from the
    current models (warm start) with the current offsets, then moves the offsets by
    ``step * center(H_i center(y)_i)`` with each shard's last-used Hessian.
    ``y0``/``q0``/``start`` resume a saved state (weights and offsets after
    iteration ``start - 1``). ``on_iteration(t, y, q)`` receives every state.
    """
    solve = partial(newton_steps, eta=eta, alpha=alpha, inner_steps=inner_steps, tol=tol)
    return consensus(dataset, m, p, solve, step, steps, y0, q0, start, trace, tol, shards, on_iteration)


def consensus(
    dataset, m, p, solve, step, steps, y0=None, q0=None, start=0, trace=False, tol=0.0, shards=None, on_iteration=None,
    loss: Loss = LOGISTIC,
):
    """Consensus training with any loss, ``solve`` finding each shard's model for its offsets.

    Other arguments are those of :func:`consensus_logistic`.
    """
    run = LogisticRun()
    present, whole = yield from discover_shards(dataset, m, p)
    shards = present if shards is None else shards
    whole = whole and shards == present
    ms = len(shards)
    run.shards = shards
    y = np.zeros((ms, p)) if y0 is None else np.array(y0, dtype=np.float64)
    q = np.zeros((ms, p)) if q0 is None else np.array(q0, dtype=np.float64)
    if ms == 0:
        run.y, run.q, run.iterations = y, q, start
        return run
    pending_hub = None  # hub model of the previous iteration, measured in this iteration's first pass
    t = start
    fixed = False
    while t < steps:
        y_prev, q_prev = y.copy(), q.copy()
        y, hess, taken, hub_stats = yield from solve_shards(
            solve, dataset, m, shards, y, q, whole, pending_hub if trace else None, loss
        )
        if trace and pending_hub is not None:
            run.trace.append(_trace_row(t - 1, hub_stats, y_prev))
        q = q + step * center(np.einsum("sij,sj->si", hess, center(y)))
        _check(q, "offset", t)
        if on_iteration is not None:
            on_iteration(t, y, q)
        pending_hub = y[0].copy()
        fixed = _small(y - y_prev, y, tol) and _small(q - q_prev, q, tol) and taken == 1
        t += 1
        if fixed:
            break
    last_done = t - 1
    if trace:
        _, hub_stats = yield Request(dataset, m, None, False, pending_hub, loss)
        row = _trace_row(last_done, hub_stats, y)
        run.trace.append(row)
        for extra in range(t, steps):
            run.trace.append((extra, row[1], row[2], row[3]))
    if fixed and on_iteration is not None:
        for extra in range(t, steps):
            on_iteration(extra, y, q)
    run.y, run.q, run.iterations = y, q, steps
    return run


def agreement(dataset, m, p, eta, loss: Loss, tol=1e-9, limit=100):
    """Consensus training with any loss that goes on until no weight of a shard is further than ``tol`` from the mean.

    Every iteration finds each shard's minimum for its offsets. The offsets then
    move as if the shards' losses were quadratic, so that all would meet in one point; if
    that leaves them further apart than before, the move is halved. The shards agree on the
    minimum of the whole loss plus ``m * eta * |theta|^2``, m counting shards with rows.
    """
    run = LogisticRun()
    run.shards, whole = yield from discover_shards(dataset, m, p)
    y = q = start = move = np.zeros((len(run.shards), p))
    closest = np.inf
    solve = partial(minimise, eta=eta, loss=loss)
    for run.iterations in range(1, limit + 1):
        y, hess, _, _ = yield from solve_shards(solve, dataset, m, run.shards, y, q, whole, loss=loss)
        apart = float(np.max(np.abs(center(y)), initial=0.0))
        if apart <= tol * max(1.0, float(np.max(np.abs(y), initial=0.0))):
            run.y, run.q = y, q
            return run
        if apart < closest:
            meeting = np.linalg.solve(hess.sum(axis=0), np.einsum("sij,sj->i", hess, y))
            closest, start, move = apart, q, np.einsum("sij,sj->si", hess, y - meeting)
        else:
            move = move / 2
        q = start + move
    raise Diverged(f"shards do not agree after {limit} iterations")


def _trace_row(t, hub_stats, y):
    return (t, float(np.linalg.norm(hub_stats.grad)), -float(hub_stats.value), float(np.max(np.abs(center(y)))))


def ascent_steps(dataset, m, shards, y, q, hub=None, *, eta, step, steps, penalty_sign=-1, step_per_row=False, trace=False):
    """Ascent steps for a single shard that holds the whole dataset; see :func:`logistic_ascent`.

    In place of Hessians it returns a row per step: the weights after it, the length
    of their gradient and their log-likelihood (both NaN without ``trace``).
    """
    theta, way = y[0], np.full((steps, y.shape[1] + 2), np.nan)
    for t in range(steps + (1 if trace else 0)):
        stats, _ = yield Request(dataset, 1, theta[None, :], False, None)
        n = float(stats.n[0])
        if trace and t > 0:
            way[t - 1, -2:] = np.linalg.norm(stats.grad[0]), -stats.value[0]
        if t == steps:
            break
        s = step / n if step_per_row else step
        ascent = -stats.grad[0] + penalty_sign * eta * theta
        theta = theta + (s / n) * ascent
        if not np.all(np.isfinite(theta)):
            raise Diverged(f"logistic ascent weights are not finite after step {t + 1}")
        way[t, :-2] = theta
    return theta[None, :], way[None], steps, None


def ascent_ahead(dataset, m, shards, y, q, hub=None, *, eta, step, steps, penalty_sign=-1, step_per_row=False, trace=False):
    """The steps of :func:`ascent_steps` in far fewer passes.

    A pass evaluates not only the current model but also those expected after the next steps.
    Steps count as taken as long as the expected models were right; from the first that was not, the gradients
    found (moved to the right place by the Hessian) give better expectations for the next pass. The
    current model is always among those evaluated, so every pass takes a step at least.
    """
    theta, way = y[0], np.full((steps, y.shape[1] + 2), np.nan)
    taken, last = 0, steps + (1 if trace else 0)
    expected = theta[None, :]
    while taken < last:
        stats, found = yield Request(dataset, 1, expected[:1], True, expected)
        n, hess = float(stats.n[0]), stats.hess[0]
        s = step / n if step_per_row else step
        model, right, coming = theta, True, []
        for k in range(len(expected) + AHEAD):
            at = min(k, len(expected) - 1)
            gap = model - expected[at]
            right = right and k < len(expected) and float(np.max(np.abs(gap))) <= AHEAD_TOL * max(1.0, float(np.max(np.abs(model))))
            grad = found.grad[at] + hess @ gap
            if right:
                if trace and taken > 0:
                    way[taken - 1, -2:] = np.linalg.norm(grad), -(found.value[at] + found.grad[at] @ gap)
                if taken == steps:
                    return model[None, :], way[None], steps, None
            elif len(coming) == min(AHEAD, last - taken) or not np.all(np.isfinite(model)):
                break
            else:
                coming.append(model)
            model = model + (s / n) * (-grad + penalty_sign * eta * model)
            if right:
                if not np.all(np.isfinite(model)):
                    raise Diverged(f"logistic ascent weights are not finite after step {taken + 1}")
                theta = way[taken, :-2] = model
                taken += 1
                if taken == last:
                    break
        expected = np.array(coming)
    return theta[None, :], way[None], steps, None


def logistic_ascent(dataset, p, eta, step, steps, penalty_sign=-1, step_per_row=False, trace=False, theta0=None, on_step=None):
    """theta += (s / n) (sum (b - sigmoid(theta.x)) x + sign * eta * theta), from ``theta0`` or zero.

    With ``step_per_row`` the step is ``step / n`` before the division by n.
    If a task can hold the dataset, it takes all steps at once; else a pass serves as many steps as it
    foresees (:func:`ascent_ahead`). The trace row of step t (the model after update t + 1) comes from the
    next evaluation, which is at that model anyway.
    """
    run = LogisticRun(shards=[0], iterations=steps)
    theta = np.zeros(p) if theta0 is None else np.array(theta0, dtype=np.float64)
    present, whole = yield from discover_shards(dataset, 1, p)
    run.y = theta[None, :]
    if present:
        settings = {"eta": eta, "step": step, "steps": steps, "penalty_sign": penalty_sign, "step_per_row": step_per_row, "trace": trace}
        solve = partial(ascent_steps if whole else ascent_ahead, **settings)
        run.y, way, _, _ = yield from solve_shards(solve, dataset, 1, [0], run.y, np.zeros((1, p)), whole, width=p + 2)
        for t, (*weights, norm, likelihood) in enumerate(way[0]):
            if trace:
                run.trace.append((t, float(norm), float(likelihood), None))
            if on_step is not None:
                on_step(t, np.array(weights))
    return run


def _answers(trainer, statistics, known: dict):
    """The trainer's next request whose statistics aren't ``known``; StopIteration if it ends before.

    A converged trainer asks for the same models again and again. The same models
    over the same rows give the same sums, so these steps need no new pass.
    """
    while True:
        request = trainer.send(statistics)
        if isinstance(request, ShardTask):
            key = (id(request.solve), request.y.tobytes(), request.q.tobytes(), None if request.hub is None else request.hub.tobytes())
        else:
            key = tuple(v.tobytes() if isinstance(v, np.ndarray) else v for v in vars(request).values())
        if key not in known:
            return key, request
        statistics = known[key]


def run_lockstep(rows, trainers: dict, key_col: str = "obs_id", on_round=None) -> dict:
    """Advance every trainer generator together, one Spark pass per round.

    ``trainers`` maps a name to a generator. Returns name -> LogisticRun (or the
    exception that stopped it), with the run's own passes and the seconds until it ended.
    ``on_round()`` is called whenever all trainers have gone as far as their statistics let them.
    """
    results: dict = {}
    waiting = {name: None for name in trainers}
    known: dict = {name: {} for name in trainers}
    begun, passes = time.time(), 0
    whole, packed = WholeShards(rows, key_col), PackedRows(rows, key_col)
    while waiting:
        requests = {}
        for name, statistics in waiting.items():
            try:
                requests[name] = _answers(trainers[name], statistics, known[name])
            except StopIteration as done:
                results[name] = done.value
                done.value.passes, done.value.seconds = passes, time.time() - begun
            except (Diverged, np.linalg.LinAlgError) as err:
                results[name] = err
        if on_round is not None:
            on_round()
        waiting = {}
        if requests:
            passes += 1
            for kind, answer in ((ShardTask, whole.solve), (Request, packed.run)):
                # Trainers that ask the same, as all of a dataset do at first, share the answer.
                own = {key: request for key, request in requests.values() if isinstance(request, kind)}
                answers = dict(zip(own, answer(list(own.values())))) if own else {}
                waiting |= {name: answers[key] for name, (key, _) in requests.items() if key in answers}
        for name, statistics in waiting.items():
            known[name][requests[name][0]] = statistics
            if len(known[name]) > KNOWN_PASSES:
                del known[name][next(iter(known[name]))]
    whole.close()
    packed.close()
    return results
