import pytest

from kestrel.operators.metrics import confusion_counts, mean_squared_error, with_rates


def _scored(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "actual long, prediction long")


def test_rates(spark):
    r = with_rates(confusion_counts(_scored(spark, 3, 1, 2, 4), "actual", "prediction")).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 1, 2, 4)
    assert r["accuracy"] == pytest.approx(7 / 10)
    assert r["recall"] == pytest.approx(3 / 5)
    assert r["precision"] == pytest.approx(3 / 4)
    assert r["f1"] == pytest.approx(2 / 3)


def test_undefined_rates_are_null(spark):
    r = with_rates(confusion_counts(_scored(spark, 0, 0, 3, 1), "actual", "prediction")).first()
    assert r["accuracy"] == pytest.approx(1 / 4)
    assert r["recall"] == 0
    assert r["precision"] is None and r["f1"] is None


def test_mse(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 5.0), (6.0, 7.0)], "prediction double, actual double")
    r = mean_squared_error(df).first()
    assert r["n_test"] == 3 and r["mse"] == pytest.approx(1.0)
    empty = mean_squared_error(df.where("false")).first()
    assert empty["n_test"] == 0 and empty["mse"] is None
