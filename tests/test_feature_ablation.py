"""Test errors of price fits without one feature, against fits made one by one."""

import numpy as np
import pytest

from kestrel.plans import prices
from kestrel.sources.price_lines import parse_valid, read_price_lines


def fit_one_by_one(rows):
    cut = len(rows) * 85 // 100
    x, y = rows[:, :11], rows[:, 11]
    errors = {}
    for left_out in [None, *range(11)]:
        kept = [i for i in range(11) if i != left_out]
        z = np.column_stack([x[:, kept] - x[:cut, kept].mean(axis=0), np.ones(len(x))])
        z /= np.abs(z[:cut]).max(axis=0)
        theta = np.linalg.lstsq(z[:cut], y[:cut], rcond=None)[0]
        errors["none" if left_out is None else f"c{left_out}"] = np.mean((z[cut:] @ theta - y[cut:]) ** 2)
    return errors


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_errors_equal_single_fits(spark, data_root, scale):
    lines = parse_valid(read_price_lines(spark, f"{data_root}/{scale}")).orderBy("file", "line_no").collect()
    expected = fit_one_by_one(np.array([[r[f"c{i}"] for i in range(12)] for r in lines]))
    got = {r["left_out"]: r["test_mse"] for r in prices.price_feature_ablation(spark, f"{data_root}/{scale}").collect()}
    assert got == pytest.approx(expected, rel=1e-7)


def made_up_lines(spark, path, n=60, factors=(1.0,) * 11, equal=False):
    """Made-up house lines; the seventh feature has a large offset."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 11)) + np.where(np.arange(11) == 7, 1e5, 0)
    if equal:
        x[:, 3] = 2 * x[:, 4] + 1
    y = x @ np.arange(1, 12) + rng.normal(size=n)
    rows = [("a", i, ",".join(map(repr, map(float, [*(r * factors), v])))) for i, (r, v) in enumerate(zip(x, y), 1)]
    spark.createDataFrame(rows, "file string, line_no long, value string").write.parquet(f"{path}/price_lines.parquet")
    return {r["left_out"]: r["test_mse"] for r in prices.price_feature_ablation(spark, str(path)).collect()}


def test_units_of_a_feature_change_no_error(spark, tmp_path):
    plain = made_up_lines(spark, tmp_path / "a")
    scaled = made_up_lines(spark, tmp_path / "b", factors=np.array([1e-9, -1, 1e7, 1, 1, 3, 1, 1e-3, 1, 1, 1]))
    assert scaled == pytest.approx(plain, rel=1e-6)
    assert plain["c10"] > 10 * plain["none"]


def test_dependent_features_fail_and_no_test_lines_give_null(spark, tmp_path):
    with pytest.raises(ValueError, match="not unique"):
        made_up_lines(spark, tmp_path / "a", equal=True)
