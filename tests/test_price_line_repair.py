"""Estimates of missing house numbers against a fit made for each field."""

import numpy as np
import pytest

from kestrel.plans import prices


def repaired(spark, path, values):
    rows = [("a", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "file string, line_no long, value string").write.parquet(f"{path}/price_lines.parquet")
    return {r["line_no"]: tuple(r)[2:] for r in prices.price_line_repair(spark, str(path)).collect()}


def made_up_houses(n=80):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 12)) + 1000 * (np.arange(12) == 4)
    x[:, 5] += x[:, 2] - 3 * x[:, 11]
    return x


def line(numbers, place=None, instead=""):
    return ",".join(instead if i == place else repr(float(v)) for i, v in enumerate(numbers))


def test_each_field_is_estimated_from_the_others(spark, tmp_path):
    x = made_up_houses()
    fields = ["", " ", "?", "nan", "1e400", "-inf", "1.2.3", "0x1", "1 2", "--1", "seven", "1e"]
    damaged = [line(x[0] + 1, i, text) + "\r" * (i % 2) for i, text in enumerate(fields)]
    ignored = [line(x[0], 3).replace(",", ";"), ",,,,,,,,,,,", line(x[0]) + ",", line(x[0], 2).replace("1", "x"), "", line(x[0][:11]), line(x[0][:11], 4)]
    got = repaired(spark, tmp_path, [*damaged, *ignored, *map(line, x), line(x[3])])
    assert sorted(got) == list(range(12))
    x = np.vstack([x, x[3]])
    for place in range(12):
        kept = [i for i in range(12) if i != place]
        centre = x[:, kept].mean(axis=0)
        weights = np.linalg.lstsq(np.column_stack([x[:, kept] - centre, np.ones(len(x))]), x[:, place], rcond=None)[0]
        expected = x[0] + 1
        expected[place] = (expected[kept] - centre) @ weights[:-1] + weights[-1]
        assert got[place] == (f"c{place}", *[pytest.approx(v, rel=1e-9, abs=1e-9) for v in expected])


@pytest.mark.parametrize("houses", [0, 5])
def test_too_few_valid_lines_give_no_estimate(spark, tmp_path, houses):
    x = made_up_houses()
    assert repaired(spark, tmp_path, [line(x[0], 6), *map(line, x[:houses])])[0] == ("c6", *x[0][:6], None, *x[0][7:])


def test_only_the_fit_of_a_doubled_field_is_unique(spark, tmp_path):
    x = made_up_houses()
    x[:, 1] = 2 * x[:, 0] + 1
    got = repaired(spark, tmp_path, [line(x[0], 1), line(x[0], 8), *map(line, x)])
    assert got[0][2] == pytest.approx(x[0][1]) and got[1][9] is None
