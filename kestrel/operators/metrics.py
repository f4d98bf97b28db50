"""Evaluation of predictions: squared error and binary confusion metrics.

All counts come from one aggregate over the scored rows, so accuracy, recall,
precision and F1 share a single scan. Ratios with a zero denominator are null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.ratios import safe_ratio


def mean_squared_error(scored: DataFrame, prediction: str = "prediction", actual: str = "actual") -> DataFrame:
    """One row ``(n_test, mse)``; mse is null when there are no rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.pow(F.col(prediction) - F.col(actual), 2)).alias("mse"),
    )


def confusion_counts(scored: DataFrame, actual: str, prediction: str, positive=1, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(*by, n, tp, fp, fn, tn)``, one row for each group; any actual value other than ``positive`` is negative."""
    pos_a = F.coalesce(F.col(actual) == F.lit(positive), F.lit(False))
    pos_p = F.coalesce(F.col(prediction) == F.lit(positive), F.lit(False))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos_a & pos_p).alias("tp"),
        F.count_if(~pos_a & pos_p).alias("fp"),
        F.count_if(pos_a & ~pos_p).alias("fn"),
        F.count_if(~pos_a & ~pos_p).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, recall, precision and F1 to a confusion-count row."""
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("accuracy", safe_ratio(F.col("tp") + F.col("tn"), F.col("n")))
        .withColumn("recall", r)
        .withColumn("precision", p)
        .withColumn(
            "f1",
            F.when(
                F.col("precision").isNotNull() & F.col("recall").isNotNull(),
                safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            ),
        )
    )
