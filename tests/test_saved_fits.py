from kestrel.plans.prices import LOGISTIC_FEATURES, LOGISTIC_LABEL, fit_logistic, logistic_store

SCHEMA = ", ".join(f"{c} double" for c in [*LOGISTIC_FEATURES, LOGISTIC_LABEL])


def _lines(spark, values):
    """Made-up training lines that differ in their first feature only."""
    rest = [0.0] * (len(LOGISTIC_FEATURES) - 1)
    return spark.createDataFrame([(x, *rest, y) for x, y in values], SCHEMA)


def test_fit_resumes_under_another_partitioning(spark):
    values = [(0.1 * i, float(i % 3 == 0)) for i in range(40)]
    fit_logistic(spark, _lines(spark, values), steps=50)
    moved = _lines(spark, values[::-1]).repartition(7)
    assert logistic_store(spark, moved, "logistic-0.001").latest(100)[0] == 50


def test_rows_with_equal_moments_have_their_own_fits(spark):
    # Both have the same count, sum and sum of squares in each class.
    one = _lines(spark, [(0.0, 0.0), (3.0, 0.0), (3.0, 0.0), (1.0, 1.0)])
    two = _lines(spark, [(1.0, 0.0), (1.0, 0.0), (4.0, 0.0), (1.0, 1.0)])
    assert logistic_store(spark, one, "fit").path != logistic_store(spark, two, "fit").path
    assert logistic_store(spark, one, "fit").path != logistic_store(spark, one.union(one), "fit").path
