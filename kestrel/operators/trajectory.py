"""Exact fixed-step logistic gradient descent, solved as a whole trajectory.

Each step ``theta_{t+1} = theta_t - step * g(theta_t)`` needs the gradient over
all training rows, so running 100,000 steps one Spark job at a time would take
hours of scheduling alone, and evaluating 100,000 gradients would take hours of
arithmetic on tens of millions of rows. Instead the steps are solved in windows of
``W`` steps as one system of equations (a parallel-in-time Newton iteration):

1. Guess the window's iterates from a local quadratic model at its start
   (gradient and Hessian from one pass).
2. In one distributed pass over all rows, evaluate the exact gradient and Hessian at
   a few dozen of the guessed iterates (Chebyshev points of the window).
   Once the first steps are done, iterates change smoothly from step to step, so that the
   gradients of all steps between follow by polynomial interpolation, to rounding error.
3. Re-run the recurrence of all ``W`` steps on the driver with these gradients, each
   corrected to first order for the difference between the new and the guessed
   iterate. The corrected trajectory is the next guess.
4. Repeat, with other Chebyshev points each time, until the trajectory no longer
   changes (relative change below ``tolerance``). Then it satisfies the step recurrence and
   does not depend on where gradients were taken: both the Newton iteration and the
   interpolation have converged, so the window's last iterate is the exact descent's iterate.

The first windows are so short that every step has its own gradient. A window that does
not settle is halved. If steps jump about, so that even short windows do not settle, the
gradient is evaluated at *every* guessed iterate of a window instead.

Only (W x (d+1))-sized arrays travel: the guessed iterates go out as a
broadcast and the per-task gradient sums are combined with a tree reduction.
The training rows stay in executor memory for the whole fit, as NumPy blocks of one
Arrow batch each; they are rebuilt from their lineage if an executor is lost. Iterates are saved
about every 10,000 steps (at the given marks when there are any) and at the
end, so a stopped fit resumes from the last save.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterates import IterateStore
from kestrel.session import spread

POINTS_PER_CHUNK = 64
ROWS_PER_SLICE = 1_024
# Without marks, an iterate is saved about every this many steps (and at the end).
SAVE_EVERY_STEPS = 10_000
# Gradients evaluated in a smooth window, in turn: two sets of Chebyshev points share only their ends.
NODES = (28, 31)
# Sweeps after which a smooth window that still changes is halved.
SMOOTH_SWEEPS = 10
# Steps whose interpolated Hessians are held at once.
STEPS_AT_ONCE = 4_096

# The per-task functions below are shipped to executors by value, so the fit
# works on a cluster where this package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Arrow batch as the bytes of one matrix, so that no row becomes a Python object."""
    for batch in batches:
        matrix = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        yield pa.RecordBatch.from_pydict({"rows": [matrix.tobytes()]})


def _unpack(packed: bytes, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Features with a constant 1, one row per feature, and labels, of one batch."""
    matrix = np.frombuffer(packed).reshape(-1, k).T.copy()
    y = matrix[-1].copy()
    matrix[-1] = 1.0
    return matrix, y


def _sigmoid_inplace(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.negative(z, out=z)
        np.exp(z, out=z)
        z += 1.0
        np.reciprocal(z, out=z)
    return z


def _partial_sums(block, points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Per task: sum over its rows of r z at every point and of w z z' at the anchors.

    Rows are processed in fixed-size slices and points in chunks, so memory per
    task stays bounded (a few MB) however many rows the task holds.
    """
    x_all, y_all = block
    k, n = x_all.shape
    m = points.shape[0]
    grads = np.zeros((m, k))
    upper, lower = np.triu_indices(k)
    hs = np.zeros((len(anchors), len(upper)))
    for r0 in range(0, n, ROWS_PER_SLICE):
        x = x_all[:, r0 : r0 + ROWS_PER_SLICE]
        y = y_all[r0 : r0 + ROWS_PER_SLICE]
        # Hessians at the anchors: sum_i w_i z_i z_i' = W (upper triangle of z z' flattened).
        outer = x[upper] * x[lower]
        for lo in range(0, m, POINTS_PER_CHUNK):
            hi = min(m, lo + POINTS_PER_CHUNK)
            p = _sigmoid_inplace(points[lo:hi] @ x)
            first, last = np.searchsorted(anchors, (lo, hi))
            if first < last:
                at = p[anchors[first:last] - lo]
                hs[first:last] += (at * (1.0 - at)) @ outer.T
            p -= y
            grads[lo:hi] += p @ x.T
    return np.concatenate([grads.ravel(), hs.ravel(), [float(n)]])


class _Evaluator:
    def __init__(self, df: DataFrame, features: list[str], label: str):
        self.sc = df.sparkSession.sparkContext
        cols = [F.col(c).cast("double") for c in features] + [F.col(label).cast("double")]
        # Every core should hold a share of the rows: small inputs often arrive
        # as a single partition, which would serialise the whole fit.
        rows = spread(df.select(*cols))
        self.k = k = len(features) + 1
        packed = rows.toDF(*[f"c{i}" for i in range(k)]).mapInArrow(_pack, "rows binary")
        self.blocks = packed.rdd.map(lambda r: _unpack(r["rows"], k)).persist(StorageLevel.MEMORY_AND_DISK)

    def __call__(self, points: np.ndarray, anchors: np.ndarray):
        bp = self.sc.broadcast(points)
        ba = self.sc.broadcast(anchors)
        try:
            partials = self.blocks.map(lambda b: _partial_sums(b, bp.value, ba.value))
            # A tree of partial sums keeps the driver's fan-in bounded on many partitions.
            total = partials.treeReduce(np.add, depth=2)
        finally:
            bp.destroy()
            ba.destroy()
        m, k = points.shape[0], self.k
        n = total[-1]
        if n == 0:
            raise ValueError("no training rows")
        grads = total[: m * k].reshape(m, k) / n
        hs = np.empty((len(anchors), k, k))
        upper, lower = np.triu_indices(k)
        hs[:, upper, lower] = hs[:, lower, upper] = total[m * k : -1].reshape(len(anchors), len(upper)) / n
        return grads, hs

    def close(self):
        self.blocks.unpersist()


def _relax(start, old, grads, hs, anchors, step):
    """One corrected pass of the recurrence over a window; returns the new iterates.

    ``grads[t]`` is the gradient at the guessed iterate t (``start`` for t = 0, else
    ``old[t - 1]``) and is corrected to first order for the distance to the new iterate.
    """
    length, k = old.shape
    new = np.empty_like(old)
    cur = start.copy()
    a = 0
    h = hs[0]
    for t in range(length):
        if a + 1 < len(anchors) and t >= anchors[a + 1]:
            a += 1
            h = hs[a]
        base = start if t == 0 else old[t - 1]
        nxt = cur - step * (grads[t] + h @ (cur - base))
        new[t] = nxt
        cur = nxt
    return new


def _nodes(length: int, count: int) -> np.ndarray:
    """``count`` Chebyshev points among the steps 0 .. length - 1; all steps of a short window."""
    if length <= count:
        return np.arange(length)
    angles = np.linspace(0.0, np.pi, count)
    return np.unique(np.rint((length - 1) * (1.0 - np.cos(angles)) / 2.0).astype(int))


def _interpolation(nodes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Weights of the values at ``nodes`` in the polynomial through them, one row per step in ``at``."""
    scaled = 4.0 * nodes / max(1, nodes[-1])
    gaps = scaled[:, None] - scaled[None, :]
    np.fill_diagonal(gaps, 1.0)
    distance = (at[:, None] - nodes[None, :]).astype(float)
    hit = distance == 0
    distance[hit] = 1.0
    shares = 1.0 / gaps.prod(axis=1) / distance
    shares /= shares.sum(axis=1, keepdims=True)
    on_node = hit.any(axis=1)
    shares[on_node] = hit[on_node]
    return shares


def _smooth_sweep(evaluate, theta, guess, step, count):
    """One corrected pass over a window, with exact gradients and Hessians at ``count`` of its steps.

    Also returns the last of these points with its gradient and Hessian.
    """
    length, k = guess.shape
    nodes = _nodes(length, count)
    points = np.vstack([theta[None, :], guess[:-1]])[nodes]
    grads, hs = evaluate(points, np.arange(len(nodes)))
    # Near each node the gradient is offset + h @ (iterate - theta); both parts change smoothly.
    offsets = grads - np.einsum("nij,nj->ni", hs, points - theta)
    models = np.hstack([offsets, hs.reshape(len(nodes), k * k)])
    moved = np.empty_like(guess)
    cur = np.zeros(k)
    for lo in range(0, length, STEPS_AT_ONCE):
        at = np.arange(lo, min(length, lo + STEPS_AT_ONCE))
        between = step * (_interpolation(nodes, at) @ models)
        factors = np.eye(k) - between[:, k:].reshape(len(at), k, k)
        for t, factor, offset in zip(at, factors, between[:, :k]):
            cur = factor @ cur - offset
            moved[t] = cur
    return theta + moved, (points[-1], grads[-1], hs[-1])


def _first_guess(theta, known, length, step):
    """Iterates of a quadratic loss, given its gradient and Hessian at a point near ``theta``."""
    point, gradient, hessian = known
    guess = np.empty((length, len(theta)))
    cur = theta
    for t in range(length):
        cur = cur - step * (gradient + hessian @ (cur - point))
        guess[t] = cur
    return guess


def _change(new: np.ndarray, old: np.ndarray) -> float:
    return float(np.max(np.abs(new - old))) / max(1.0, float(np.max(np.abs(new))))


def _settle_smooth(evaluate, theta, guess, step, tolerance):
    """The window's iterates, the sweeps they took and the last point with its gradient and Hessian.

    None if they do not settle.
    """
    previous = np.inf
    for sweeps in range(1, SMOOTH_SWEEPS + 1):
        with np.errstate(all="ignore"):
            new, last = _smooth_sweep(evaluate, theta, guess, step, NODES[sweeps % 2])
        if not np.all(np.isfinite(new)):
            return None
        change = _change(new, guess)
        guess = new
        if change <= tolerance:
            return guess, sweeps, last
        # Newton sweeps that have come this close contract fast, unless the polynomials differ.
        if change < 1e-5 and change > 0.3 * previous:
            return None
        previous = change
    return None


def _settle_every_step(evaluate, theta, guess, step, tolerance, anchor_every, max_sweeps):
    """The window's iterates, with an exact gradient at every step, or None if they do not settle."""
    anchors = np.arange(0, len(guess), anchor_every)
    previous = None
    for _ in range(max_sweeps):
        points = np.vstack([theta[None, :], guess[:-1]])
        grads, hs = evaluate(points, anchors)
        new = _relax(theta, guess, grads, hs, anchors, step)
        if not np.all(np.isfinite(new)):
            raise ValueError("the logistic fit became non-finite")
        change = _change(new, guess)
        guess = new
        # Once the sweeps contract fast, the next change (the error left in
        # ``new``) is about change * (change / previous): stop when that is
        # far below the tolerance instead of paying a sweep to confirm it.
        if change <= tolerance or (previous is not None and change < 1e-6 and change * change / previous <= tolerance * 1e-2):
            return guess
        previous = change
    return None


def logistic_descent(
    df: DataFrame,
    features: list[str],
    label: str,
    steps: int,
    step: float,
    store: IterateStore | None = None,
    window: int = 1_000,
    max_window: int = 40_000,
    anchor_every: int = 50,
    tolerance: float = 1e-11,
    max_sweeps: int = 60,
    marks: list[int] | None = None,
    at_marks: dict[int, np.ndarray] | None = None,
) -> np.ndarray:
    """Weights after exactly ``steps`` logistic gradient steps from zero (intercept last).

    Smooth windows grow up to ``max_window`` steps while they settle in few sweeps. Where not even
    a short one settles, ``window`` steps are solved with a gradient at each of them and a
    Hessian at every ``anchor_every``-th; if that has not settled after ``max_sweeps``, it is
    tried again at half its length. The iterates at the step counts in
    ``marks`` are taken from the converged windows, saved and put into
    ``at_marks``.
    """
    k = len(features) + 1
    wanted = sorted({m for m in (marks or []) if 0 <= m <= steps})
    done, theta = 0, np.zeros(k)
    if store is not None:
        saved = store.latest(steps)
        if saved is not None:
            done, theta = saved
    if at_marks is not None and 0 in wanted:
        at_marks[0] = np.zeros(k)
    if at_marks is not None and done in wanted:
        at_marks[done] = theta.copy()
    if done >= steps:
        return theta
    evaluate = _Evaluator(df, features, label)
    smooth, known = NODES[0], None
    try:
        while done < steps:
            if known is None:
                grads, hs = evaluate(theta[None, :], np.array([0]))
                known = theta, grads[0], hs[0]
            length = min(smooth, steps - done)
            found = _settle_smooth(evaluate, theta, _first_guess(theta, known, length, step), step, tolerance)
            if found is None and length > 2 * NODES[0]:
                smooth = length // 2
                continue
            if found is not None:
                guess, sweeps, known = found
                if sweeps <= 6:
                    smooth = min(max_window, smooth * 3)
            else:
                length = min(window, steps - done)
                guess = _first_guess(theta, known, length, step)
                guess = _settle_every_step(evaluate, theta, guess, step, tolerance, anchor_every, max_sweeps)
                if guess is None:
                    # A window of one step is the plain step itself, so halving always ends.
                    window = max(1, length // 2)
                    continue
                known = None
            theta = guess[-1].copy()
            # The converged window holds the exact iterate of every step in it.
            reached = [(m, guess[m - done - 1].copy()) for m in wanted if done < m <= done + length]
            done += length
            if at_marks is not None:
                at_marks.update(dict(reached))
            if store is not None:
                if done == steps and all(m != done for m, _ in reached):
                    reached.append((done, theta.copy()))
                elif not wanted and done % SAVE_EVERY_STEPS < length:
                    reached.append((done, theta.copy()))
                store.save_many(reached)
    finally:
        evaluate.close()
    return theta
