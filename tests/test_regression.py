import numpy as np
import pytest

from kestrel.operators import regression as rg
from kestrel.operators import trajectory
from kestrel.operators.trajectory import logistic_descent


@pytest.fixture(scope="module")
def line(spark):
    return spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")


def test_linear_gradient_and_steps(spark, line):
    g = rg.linear_gradient(line, ["x"], "y", np.zeros(2))
    assert g == pytest.approx([-34 / 3, -5])
    m = rg.moments(line, ["x"], "y")
    one = rg.linear_descent(m, 1, 0.1)
    assert one == pytest.approx([17 / 15, 1 / 2])
    assert rg.least_squares(m) == pytest.approx([2.0, 1.0])
    assert rg.linear_descent(m, 200_000, 0.05) == pytest.approx([2.0, 1.0])


def test_linear_power_equals_repeated_steps(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + 0.3 + rng.normal(size=60) * 0.1
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], "a double, b double, c double, y double")
    m = rg.moments(df, ["a", "b", "c"], "y")
    theta = np.zeros(4)
    z = np.hstack([x, np.ones((60, 1))])
    for _ in range(3000):
        r = z @ theta - y
        theta = theta - 0.01 * (r @ z) / 60
    assert rg.linear_descent(m, 3000, 0.01) == pytest.approx(theta, rel=1e-10, abs=1e-12)


def test_unstable_step_is_rejected(spark, line):
    m = rg.moments(line, ["x"], "y")
    lam, max_step = rg.linear_step_bound(m)
    with pytest.raises(ValueError, match="too large"):
        rg.check_linear_step(m, max_step * 1.01)
    rg.check_linear_step(m, max_step * 0.99)


def test_dependent_features_fail(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 7.5)], "a double, b double, y double")
    with pytest.raises(ValueError, match="not unique"):
        rg.least_squares(rg.moments(df, ["a", "b"], "y"))


def test_logistic_gradient(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "x double, y double")
    assert rg.logistic_gradient(df, ["x"], "y", np.zeros(2)) == pytest.approx([-1 / 2, -1 / 4])


def _logistic_data(spark, n=300, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2)) * [1.0, 3.0]
    p = 1 / (1 + np.exp(-(x @ [1.5, -0.4] + 0.2)))
    y = (rng.random(n) < p).astype(float)
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
    return x, y, spark.createDataFrame(rows, "a double, b double, y double")


def test_trajectory_descent_equals_step_loop(spark):
    x, y, df = _logistic_data(spark)
    z = np.hstack([x, np.ones((len(y), 1))])
    theta = np.zeros(3)
    for _ in range(7000):
        h = 1 / (1 + np.exp(-(z @ theta)))
        theta = theta - 0.05 * ((h - y) @ z) / len(y)
    got = logistic_descent(df, ["a", "b"], "y", 7000, 0.05, window=500, anchor_every=25)
    assert got == pytest.approx(theta, rel=1e-10, abs=1e-12)


def test_descent_evaluates_few_of_its_gradients(spark, monkeypatch):
    x, y, df = _logistic_data(spark)
    evaluated, evaluate = [], trajectory._Evaluator.__call__

    def counting(self, points, anchors):
        evaluated.append(len(points))
        return evaluate(self, points, anchors)

    monkeypatch.setattr(trajectory._Evaluator, "__call__", counting)
    z = np.hstack([x, np.ones((len(y), 1))])
    theta = np.zeros(3)
    for _ in range(20_000):
        theta = theta - 0.01 * ((1 / (1 + np.exp(-(z @ theta))) - y) @ z) / len(y)
    assert logistic_descent(df, ["a", "b"], "y", 20_000, 0.01) == pytest.approx(theta, rel=1e-10, abs=1e-12)
    assert sum(evaluated) < 2_000


def test_descent_whose_steps_jump_about_equals_step_loop(spark):
    x, y, df = _logistic_data(spark)
    z = np.hstack([x, np.ones((len(y), 1))])
    theta = np.zeros(3)
    for _ in range(300):
        theta = theta - 1.2 * ((1 / (1 + np.exp(-(z @ theta))) - y) @ z) / len(y)
    assert logistic_descent(df, ["a", "b"], "y", 300, 1.2, window=100) == pytest.approx(theta, rel=1e-9)


def test_logistic_optimum_zero_gradient(spark):
    _, _, df = _logistic_data(spark)
    theta = rg.logistic_optimum(df, ["a", "b"], "y")
    assert np.max(np.abs(rg.logistic_gradient(df, ["a", "b"], "y", theta))) < 1e-6


def test_separable_classes_fail(spark):
    df = spark.createDataFrame([(float(v), float(v > 0)) for v in range(-5, 6) if v != 0], "x double, y double")
    with pytest.raises(ValueError, match="separable"):
        rg.logistic_optimum(df, ["x"], "y")
