"""Logistic fits where the classes can be separated, touch, or overlap."""

import numpy as np
import pytest

from kestrel.operators.regression import logistic_gradient, logistic_optimum

FEATURES = ["a", "b"]


def fit(spark, rows):
    df = spark.createDataFrame([tuple(map(float, r)) for r in rows], "a double, b double, y double").coalesce(1)
    theta = logistic_optimum(df, FEATURES, "y")
    assert np.abs(logistic_gradient(df, FEATURES, "y", theta)).max() <= 1e-6
    return theta


def overlapping(seed, unit=1.0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(80, 2))
    return [(a * unit, b, a + b + rng.normal() > 0.3) for a, b in x]


SEPARABLE = {
    "apart": [(a, b, a > 0) for a in (-3, -2, 1, 2) for b in (0, 1, 5)],
    "touching in a point": [(a, 0.5 * a * a, a > 0) for a in (-2, -1, 1, 2, 3)] + [(0, 0, 0), (0, 0, 1)],
    "touching along the border": [(a, b, a > 0) for a in (-2, -1, 1, 2) for b in (0, 1, 2)] + [(0, b, b % 2) for b in (0, 1, 2, 3, 4, 5)],
    "one class": [(1, 2, 1), (2, 1, 1), (0, 5, 1)],
}


@pytest.mark.parametrize("name", SEPARABLE)
@pytest.mark.parametrize("unit", [1.0, 1e-9])
def test_no_finite_minimum(spark, name, unit):
    with pytest.raises(ValueError, match="separable"):
        fit(spark, [(a * unit, b, y) for a, b, y in SEPARABLE[name]])


def test_units_do_not_matter(spark):
    plain, tiny, huge = (fit(spark, overlapping(3, unit)) for unit in (1.0, 1e-10, 1e7))
    assert tiny * [1e-10, 1, 1] == pytest.approx(plain, rel=1e-5)
    assert huge * [1e7, 1, 1] == pytest.approx(plain, rel=1e-5)


def test_a_single_row_on_the_wrong_side_gives_a_minimum(spark):
    rows = [(a, b, a > 0) for a in (-3, -2, 1, 2) for b in (0, 1, 5)] + [(1.5, 1, 0), (-2.5, 1, 1)]
    theta = fit(spark, rows)
    assert np.abs(theta).max() < 100
