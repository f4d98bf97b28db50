"""Linear and logistic regression fitted by full-batch gradient descent.

Both fits start from zero and update all weights and the intercept from the
same residual ``r`` of every training row:

    b   <- b   - step * mean(r)
    w_j <- w_j - step * mean(r * x_j)

with ``r = x.w + b - y`` (least squares) or ``r = sigmoid(x.w + b) - y``
(logistic). Writing ``z = (x, 1)`` and ``theta = (w, b)``:

* **Least squares.** The gradient is ``G theta - c`` with ``G = mean(z z')``
  and ``c = mean(z y)``. One aggregate over the data gives ``G`` and ``c`` (a
  (d+1)x(d+1) matrix), after which every step is the affine map
  ``theta <- (I - step G) theta + step c``: any number of steps is a matrix
  power on the driver, and a million steps cost one pass over the data. The
  iteration converges exactly when ``step < 2 / lambda_max(G)``; a larger step
  is rejected before any work is done.
* **Logistic.** The gradient has no fixed-size summary, so the exact steps are
  solved as a whole trajectory (see :mod:`kestrel.operators.trajectory`), and
  the converged optimum is found by Newton's method with one aggregate per
  iteration (gradient, Hessian and loss together).

Every aggregate is a single ``agg`` of built-in expressions over the training
rows; only (d+1)-sized vectors and matrices reach the driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
# A Newton step that moves no row's margin by this much ends a fit. Steps towards a minimum at
# infinity move some margin by about 1, however far they have come.
SEPARATING_STEP = 1e-2
# Rows that touch the border between the classes move by rounding errors only.
TOUCHING = 1e-8


@dataclass(frozen=True)
class Moments:
    """Means over the training rows of z z', z y and y^2, with z = (x, 1)."""

    n: int
    zz: np.ndarray
    zy: np.ndarray
    yy: float

    def fingerprint(self) -> str:
        h = hashlib.sha256()
        for a in (np.array([self.n], dtype=np.float64), self.zz, self.zy, np.array([self.yy])):
            h.update(np.ascontiguousarray(a, dtype=np.float64).tobytes())
        return h.hexdigest()[:32]


def _z(features: list[str]) -> list[Column]:
    return [F.col(c).cast("double") for c in features] + [F.lit(1.0)]


def _num(x: float) -> str:
    """A double as an exact SQL literal."""
    v = float(x)
    if not np.isfinite(v):
        raise ValueError("weights must be finite")
    return f"({v!r}D)"


def _z_columns(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """``z0 .. z{d}`` (features as doubles, then the constant 1) and ``y``.

    The wide aggregates below are written as SQL expression strings: one call
    per expression instead of one per operator keeps planning cheap when a pass
    has about a hundred sums.
    """
    cols = [f"CAST(`{c}` AS DOUBLE) AS z{i}" for i, c in enumerate(features)]
    cols.append(f"1.0D AS z{len(features)}")
    cols.append(f"CAST(`{label}` AS DOUBLE) AS y")
    return df.selectExpr(*cols)


def _margin_sql(theta: np.ndarray) -> str:
    return " + ".join(f"z{i} * {_num(t)}" for i, t in enumerate(theta))


def moments(df: DataFrame, features: list[str], label: str) -> Moments:
    """One aggregate: all entries of mean(z z') (upper triangle), mean(z y) and mean(y^2)."""
    k = len(features) + 1
    exprs = ["count(1) AS n"]
    for i in range(k):
        for j in range(i, k):
            exprs.append(f"sum(z{i} * z{j}) AS zz_{i}_{j}")
        exprs.append(f"sum(z{i} * y) AS zy_{i}")
    exprs.append("sum(y * y) AS yy")
    row = _z_columns(df, features, label).selectExpr(*exprs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no training rows")
    zz = np.zeros((k, k))
    zy = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            zz[i, j] = zz[j, i] = row[f"zz_{i}_{j}"] / n
        zy[i] = row[f"zy_{i}"] / n
    out = Moments(n=n, zz=zz, zy=zy, yy=row["yy"] / n)
    if not (np.all(np.isfinite(zz)) and np.all(np.isfinite(zy)) and np.isfinite(out.yy)):
        raise ValueError("training data has non-finite values")
    return out


def weights_table(spark, features: list[str], theta: np.ndarray, value: str = "weight") -> DataFrame:
    """``(term, <value>)``: one row per feature and one for the intercept."""
    terms = list(features) + [INTERCEPT]
    rows = [(t, float(v)) for t, v in zip(terms, theta)]
    return spark.createDataFrame(rows, f"term string, {value} double")


# ------------------------------------------------------------------ least squares


def linear_step_bound(m: Moments) -> tuple[float, float]:
    """(lambda_max of G, largest stable step 2 / lambda_max)."""
    lam = float(np.linalg.eigvalsh(m.zz)[-1])
    return lam, (2.0 / lam if lam > 0 else float("inf"))


def check_linear_step(m: Moments, step: float) -> None:
    lam, max_step = linear_step_bound(m)
    if not step < max_step:
        raise ValueError(
            f"gradient step {step} is too large to converge: the largest eigenvalue of "
            f"mean(z z') is {lam:.6g}, so the step must be below {max_step:.6g}"
        )


def linear_descent(m: Moments, steps: int, step: float, start: np.ndarray | None = None) -> np.ndarray:
    """theta after ``steps`` exact gradient steps from ``start`` (default zero)."""
    k = m.zz.shape[0]
    theta0 = np.zeros(k) if start is None else np.asarray(start, dtype=np.float64)
    affine = np.zeros((k + 1, k + 1))
    affine[:k, :k] = np.eye(k) - step * m.zz
    affine[:k, k] = step * m.zy
    affine[k, k] = 1.0
    power = np.linalg.matrix_power(affine, int(steps))
    theta = power[:k, :k] @ theta0 + power[:k, k]
    if not np.all(np.isfinite(theta)):
        raise ValueError("the linear fit became non-finite")
    return theta


def least_squares(m: Moments) -> np.ndarray:
    """The unique minimiser of mean((z.theta - y)^2); fails when it is not unique."""
    scale = np.sqrt(np.diag(m.zz))
    if np.any(scale == 0):
        raise ValueError("a feature is identically zero: the least-squares minimiser is not unique")
    g = m.zz / np.outer(scale, scale)
    eig = np.linalg.eigvalsh(g)
    if eig[0] <= eig[-1] * 1e-12:
        raise ValueError("features are linearly dependent: the least-squares minimiser is not unique")
    theta = np.linalg.solve(g, m.zy / scale) / scale
    return theta


def centred_moments(train: DataFrame, test: DataFrame, features: list[str], label: str) -> tuple[Moments, Moments | None]:
    """Moments of training and test rows, all columns less their training means.

    A fit with an intercept is not changed by this, and large offsets of a column no longer
    hide how it varies. The second is None without test rows.
    """
    columns = [*features, label]
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    if means[label] is None:
        raise ValueError("no training rows")
    less_means = lambda df: df.select(*[(F.col(c).cast("double") - F.lit(means[c])).alias(c) for c in columns])
    return moments(less_means(train), features, label), None if test.isEmpty() else moments(less_means(test), features, label)


def without(m: Moments, place: int) -> Moments:
    """The moments of all features but one."""
    kept = np.delete(np.arange(len(m.zy)), place)
    return Moments(n=m.n, zz=m.zz[np.ix_(kept, kept)], zy=m.zy[kept], yy=m.yy)


def fits_to_others(df: DataFrame, columns: list[str]) -> tuple[dict[str, float], dict[int, np.ndarray]]:
    """Means of the columns, and for each column's place its least-squares weights on all others.

    Weights apply to the other columns less their means, and the last one is the intercept. A
    place is left out where the fit is not unique.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    if None in means.values():
        return means, {}
    m = moments(df.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in columns]), columns, columns[0])
    fits = {}
    for place in range(len(columns)):
        of_others = without(Moments(n=m.n, zz=m.zz, zy=m.zz[:, place], yy=m.zz[place, place]), place)
        try:
            fits[place] = least_squares(of_others)
        except ValueError:
            continue
    return means, fits


def mse_of(m: Moments, theta: np.ndarray) -> float:
    """Mean squared error of weights on the rows that the moments describe."""
    return max(0.0, float(m.yy - 2 * theta @ m.zy + theta @ m.zz @ theta))


def linear_residual(features: list[str], label: str, theta: np.ndarray) -> Column:
    z = _z(features)
    pred = sum((zi * F.lit(float(t)) for zi, t in zip(z, theta)), F.lit(0.0))
    return pred - F.col(label).cast("double")


def linear_prediction(features: list[str], theta: np.ndarray) -> Column:
    z = _z(features)
    return sum((zi * F.lit(float(t)) for zi, t in zip(z, theta)), F.lit(0.0))


def linear_gradient(df: DataFrame, features: list[str], label: str, theta: np.ndarray) -> np.ndarray:
    """(mean(r x_j) for each feature, mean(r)) at theta, in one aggregate."""
    k = len(features) + 1
    base = _z_columns(df, features, label).selectExpr("*", f"{_margin_sql(theta)} - y AS r")
    row = base.selectExpr(*[f"avg(r * z{i}) AS g{i}" for i in range(k)]).first()
    return np.array([row[f"g{i}"] if row[f"g{i}"] is not None else float("nan") for i in range(k)])


def mse_at(df: DataFrame, features: list[str], label: str, thetas: list[np.ndarray]) -> list[float]:
    """Training mean squared error at several weight vectors, in one aggregate."""
    base = _z_columns(df, features, label)
    row = base.selectExpr(
        *[f"avg(pow({_margin_sql(th)} - y, 2)) AS m{i}" for i, th in enumerate(thetas)]
    ).first()
    return [row[f"m{i}"] for i in range(len(thetas))]


# ------------------------------------------------------------------ logistic


def logistic_margin(features: list[str], theta: np.ndarray) -> Column:
    return linear_prediction(features, theta)


def logistic_probability(features: list[str], theta: np.ndarray) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logistic_margin(features, theta)))


def logistic_gradient(df: DataFrame, features: list[str], label: str, theta: np.ndarray) -> np.ndarray:
    k = len(features) + 1
    base = _z_columns(df, features, label).selectExpr(
        "*", f"1.0D / (1.0D + exp(-({_margin_sql(theta)}))) - y AS r"
    )
    row = base.selectExpr(*[f"avg(r * z{i}) AS g{i}" for i in range(k)]).first()
    return np.array([row[f"g{i}"] if row[f"g{i}"] is not None else float("nan") for i in range(k)])


def logistic_loss_at(df: DataFrame, features: list[str], label: str, thetas: list[np.ndarray]) -> list[float]:
    """Mean log-loss at several weight vectors, in one aggregate."""
    base = _z_columns(df, features, label)
    exprs = []
    for i, th in enumerate(thetas):
        s = f"({_margin_sql(th)})"
        exprs.append(f"avg(log1p(exp(-abs({s}))) + greatest({s}, 0.0D) - y * {s}) AS l{i}")
    row = base.selectExpr(*exprs).first()
    return [row[f"l{i}"] for i in range(len(thetas))]


def _logistic_pass(df: DataFrame, features: list[str], label: str, theta: np.ndarray):
    """Mean log-loss, gradient and Hessian at theta from one aggregate."""
    k = len(features) + 1
    with_margin = _z_columns(df, features, label).selectExpr("*", f"{_margin_sql(theta)} AS s")
    # log(1 + exp(-|s|)) + max(s, 0) - y s  is the log-loss written without overflow.
    base = with_margin.selectExpr(
        "*",
        "log1p(exp(-abs(s))) + greatest(s, 0.0D) - y * s AS loss",
        "1.0D / (1.0D + exp(-s)) AS h",
    ).selectExpr("*", "h - y AS r", "h * (1.0D - h) AS w")
    exprs = ["count(1) AS n", "sum(loss) AS loss"]
    for i in range(k):
        exprs.append(f"sum(r * z{i}) AS g{i}")
        for j in range(i, k):
            exprs.append(f"sum(w * z{i} * z{j}) AS h{i}_{j}")
    row = base.selectExpr(*exprs).first()
    n = row["n"]
    if not n:
        raise ValueError("no training rows")
    grad = np.array([row[f"g{i}"] for i in range(k)]) / n
    hess = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            hess[i, j] = hess[j, i] = row[f"h{i}_{j}"] / n
    return row["loss"] / n, grad, hess


def _direction_margins(df: DataFrame, features: list[str], label: str, direction: np.ndarray) -> tuple[float, float]:
    """Least and greatest change, over all rows, of how far a row lies on the side of its class."""
    towards_class = f"(2.0D * y - 1.0D) * ({_margin_sql(direction)})"
    row = _z_columns(df, features, label).selectExpr(f"min({towards_class}) AS least", f"max({towards_class}) AS most").first()
    return row["least"], row["most"]


def logistic_optimum(
    df: DataFrame,
    features: list[str],
    label: str,
    tolerance: float = 1e-9,
    max_iterations: int = 100,
) -> np.ndarray:
    """Unregularised logistic weights at the minimum of the mean log-loss (damped Newton).

    Each iteration is one aggregate. There is no finite minimum if some direction moves no row
    away from its class and some rows towards it, whether or not the classes touch: then the
    loss falls for ever along it. Newton steps settle on such a direction and keep their length,
    so once the gradient is small, the last step is tried on every row. A direction that
    separates the classes fails the fit. Otherwise the fit ends when steps hardly move any row.
    Both tests depend on the rows' margins only, so the units of the features do not matter.
    """
    theta = np.zeros(len(features) + 1)
    loss, grad, hess = _logistic_pass(df, features, label, theta)
    for _ in range(max_iterations):
        if not (np.all(np.isfinite(grad)) and np.all(np.isfinite(hess))):
            raise ValueError("the logistic fit became non-finite")
        scale = np.sqrt(np.maximum(np.diag(hess), 0.0))
        scale[scale == 0] = 1.0
        direction = np.linalg.lstsq(hess / np.outer(scale, scale), grad / scale, rcond=1e-15)[0] / scale
        if np.max(np.abs(grad / scale)) <= 1e-3 or np.max(np.abs(grad)) <= tolerance:
            least, most = _direction_margins(df, features, label, -direction)
            if most >= SEPARATING_STEP and least >= -TOUCHING * most:
                raise ValueError("the classes are separable: the log-loss has no finite minimum")
            if max(most, -least) < SEPARATING_STEP and np.max(np.abs(grad)) <= tolerance:
                return theta
        t = 1.0
        while True:
            candidate = theta - t * direction
            c_loss, c_grad, c_hess = _logistic_pass(df, features, label, candidate)
            if np.isfinite(c_loss) and c_loss <= loss - 1e-4 * t * float(grad @ direction):
                break
            if np.isfinite(c_loss) and np.max(np.abs(c_grad / scale)) < np.max(np.abs(grad / scale)):
                break
            t /= 2.0
            if t < 1e-10:
                if np.max(np.abs(grad)) <= 1e-6:
                    return theta
                raise ValueError("the logistic fit stopped making progress before converging")
        theta, loss, grad, hess = candidate, c_loss, c_grad, c_hess
    raise ValueError("the logistic fit did not converge")
