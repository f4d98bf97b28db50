"""House-price jobs over the ``price_lines`` table.

Valid lines (see :mod:`kestrel.sources.price_lines`) are ordered by
``(file, line_no)``; the first floor(n * p / 100) train and the rest test, with
p = 85 for the price (linear) fit and p = 75 for the fireplace (logistic) fit.

* Linear: features c0..c10, label c11 (price).
* Logistic: features c0..c9 and c11, label c10 (fireplace, 0/1).

Labels are chosen by position, never by value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import regression as rg
from kestrel.operators import sketches
from kestrel.operators.iterates import IterateStore, rows_key
from kestrel.operators.metrics import confusion_counts, mean_squared_error, with_rates
from kestrel.operators.ordering import key_at_most, rank_by_keys
from kestrel.operators.trajectory import logistic_descent
from kestrel.session import scratch_path, spread
from kestrel.sources.price_lines import (
    FIELD_COLUMNS,
    REASONS,
    classify_lines,
    parse_damaged,
    parse_valid,
    quarantine,
    read_price_lines,
)

KEYS = ["file", "line_no"]
LINEAR_FEATURES = [f"c{i}" for i in range(11)]
LINEAR_LABEL = "c11"
LOGISTIC_FEATURES = [f"c{i}" for i in range(10)] + ["c11"]
LOGISTIC_LABEL = "c10"
LINEAR_PERCENT = 85
LOGISTIC_PERCENT = 75
STEP = 0.001
LINEAR_STEPS = 1_000_000
LOGISTIC_STEPS = 100_000
TRACE_EVERY = 100_000
LOGISTIC_MARK_EVERY = 10_000
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


@dataclass
class Split:
    train: DataFrame
    test: DataFrame


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_valid(read_price_lines(spark, tables_dir))


def split_valid(valid: DataFrame, percent: int) -> Split:
    """Ordered train/test split of the valid lines; only the cutoff key is collected."""
    ranked = rank_by_keys(valid.select(*KEYS), KEYS)
    cond = key_at_most(tuple(KEYS), ranked.cutoffs([percent])[percent])
    return Split(train=valid.where(cond), test=valid.where(~cond))


def _split(spark: SparkSession, tables_dir: str, percent: int) -> Split:
    return split_valid(valid_lines(spark, tables_dir), percent)


# ---------------------------------------------------------------- ingestion


def price_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_price_lines(spark, tables_dir).agg(F.count(F.lit(1)).alias("line_count"))


def price_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = classify_lines(read_price_lines(spark, tables_dir))
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS],
    )


def price_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(read_price_lines(spark, tables_dir))


def price_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_lines(spark, tables_dir)


def price_split_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_lines(spark, tables_dir)
    ranked = rank_by_keys(valid.select(*KEYS), KEYS)
    n85, n75 = ranked.cutoff_size(LINEAR_PERCENT), ranked.cutoff_size(LOGISTIC_PERCENT)
    return ranked.positions.select(
        *KEYS,
        "position",
        (F.col("position") <= F.lit(n85)).alias("train_85"),
        (F.col("position") <= F.lit(n75)).alias("train_75"),
    )


def price_features_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_lines(spark, tables_dir)
    return valid.select(*KEYS, F.array(*LINEAR_FEATURES).alias("features"), F.col(LINEAR_LABEL).alias("label"))


def price_features_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_lines(spark, tables_dir)
    return valid.select(
        *KEYS, F.array(*LOGISTIC_FEATURES).alias("features"), F.col(LOGISTIC_LABEL).alias("label")
    )


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = valid_lines(spark, tables_dir).select(F.col("c11").alias("price"))
    return sketches.quantiles(prices, "price", QUANTILES)


# ---------------------------------------------------------------- linear price fit


def _linear_moments(spark: SparkSession, tables_dir: str):
    split = _split(spark, tables_dir, LINEAR_PERCENT)
    return split, rg.moments(split.train, LINEAR_FEATURES, LINEAR_LABEL)


def fit_linear(spark: SparkSession, m: rg.Moments, steps: int = LINEAR_STEPS, step: float = STEP) -> np.ndarray:
    """Weights after ``steps`` descent steps, resuming from the furthest saved iterate.

    Once the moments are known each further step costs a few floating-point
    operations, so the iterate is saved when the fit reaches ``steps``.
    """
    rg.check_linear_step(m, step)
    store = IterateStore(spark, f"linear-{m.fingerprint()}-{step!r}")
    saved = store.latest(steps)
    done, theta = saved if saved is not None else (0, np.zeros(m.zz.shape[0]))
    if done < steps:
        theta = rg.linear_descent(m, steps - done, step, theta)
        store.save(steps, theta)
    return theta


def linear_gradient(spark: SparkSession, tables_dir: str, weights: list[float] | None = None, intercept: float = 0.0) -> DataFrame:
    split = _split(spark, tables_dir, LINEAR_PERCENT)
    theta = np.array(list(weights or [0.0] * len(LINEAR_FEATURES)) + [intercept], dtype=np.float64)
    grad = rg.linear_gradient(split.train, LINEAR_FEATURES, LINEAR_LABEL, theta)
    return rg.weights_table(spark, LINEAR_FEATURES, grad, value="gradient")


def linear_step_stability(spark: SparkSession, tables_dir: str, step: float = STEP) -> DataFrame:
    _, m = _linear_moments(spark, tables_dir)
    lam, max_step = rg.linear_step_bound(m)
    return spark.createDataFrame(
        [(lam, max_step, bool(step < max_step))], "lambda_max double, max_step double, stable boolean"
    )


def linear_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, m = _linear_moments(spark, tables_dir)
    return rg.weights_table(spark, LINEAR_FEATURES, fit_linear(spark, m))


def linear_price_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, m = _linear_moments(spark, tables_dir)
    return rg.weights_table(spark, LINEAR_FEATURES, rg.least_squares(m))


def _linear_test_predictions(split: Split, theta: np.ndarray) -> DataFrame:
    return split.test.select(
        *KEYS,
        rg.linear_prediction(LINEAR_FEATURES, theta).alias("prediction"),
        F.col(LINEAR_LABEL).alias("actual"),
    )


def linear_test_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, m = _linear_moments(spark, tables_dir)
    return mean_squared_error(_linear_test_predictions(split, fit_linear(spark, m)))


def linear_fit_loss_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, m = _linear_moments(spark, tables_dir)
    rg.check_linear_step(m, STEP)
    marks = list(range(0, LINEAR_STEPS + 1, TRACE_EVERY))
    thetas = [rg.linear_descent(m, s, STEP) for s in marks]
    mses = rg.mse_at(split.train, LINEAR_FEATURES, LINEAR_LABEL, thetas)
    return spark.createDataFrame(list(zip(marks, mses)), "step bigint, train_mse double")


def linear_price_fit_evaluate(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Quarantine invalid lines, fit a million steps, store the test MSE, return test predictions."""
    out = report_path or scratch_path(spark, "linear_price_fit")
    quarantine(read_price_lines(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    split, m = _linear_moments(spark, tables_dir)
    theta = fit_linear(spark, m)
    predictions = _linear_test_predictions(split, theta)
    predictions.write.parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    mean_squared_error(stored).write.parquet(f"{out}/mse")
    rg.weights_table(spark, LINEAR_FEATURES, theta).write.parquet(f"{out}/model")
    return stored


def price_regressor_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact least squares on the first 85% of valid lines, applied to the rest."""
    split, m = _linear_moments(spark, tables_dir)
    return _linear_test_predictions(split, rg.least_squares(m)).select(*KEYS, "prediction")


def price_feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the exact price fit with all features, and without each in turn.

    All twelve fits and errors follow from the moments of the training and the test lines.
    """
    split = _split(spark, tables_dir, LINEAR_PERCENT)
    train, test = rg.centred_moments(split.train, split.test, LINEAR_FEATURES, LINEAR_LABEL)
    fits = {"none": (train, test)} | {name: (rg.without(train, i), test and rg.without(test, i)) for i, name in enumerate(LINEAR_FEATURES)}
    weights = {name: rg.least_squares(fitted) for name, (fitted, _) in fits.items()}
    rows = [(name, rg.mse_of(judged, weights[name]) if judged else None) for name, (_, judged) in fits.items()]
    return spark.createDataFrame(rows, "left_out string, test_mse double")


def price_line_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with one unreadable number, which is estimated from the other eleven.

    The least-squares fits of each field to all others follow from one table of moments over the
    valid lines. An estimate is null where its fit is not unique.
    """
    lines = read_price_lines(spark, tables_dir)
    means, fits = rg.fits_to_others(parse_valid(lines), FIELD_COLUMNS)
    estimate = F.lit(None).cast("double")
    for place, weights in fits.items():
        others = [(c, w) for c, w in zip((c for i, c in enumerate(FIELD_COLUMNS) if i != place), weights)]
        value = sum(((F.col(c) - F.lit(means[c])) * F.lit(float(w)) for c, w in others), F.lit(means[FIELD_COLUMNS[place]] + float(weights[-1])))
        estimate = F.when(F.col("missing") == place, value).otherwise(estimate)
    damaged = parse_damaged(lines).withColumn("estimate", estimate)
    return damaged.select(*KEYS, F.concat(F.lit("c"), "missing").alias("missing"), *[F.coalesce(c, F.when(F.col("missing") == i, F.col("estimate"))).alias(c) for i, c in enumerate(FIELD_COLUMNS)])


# ---------------------------------------------------------------- logistic fireplace fit


def logistic_store(spark: SparkSession, train: DataFrame, fit: str) -> IterateStore:
    """Saved iterates of one kind of fit over exactly these training rows."""
    return IterateStore(spark, f"{fit}-{rows_key(train, [*LOGISTIC_FEATURES, LOGISTIC_LABEL])}")


def fit_logistic(
    spark: SparkSession, train: DataFrame, steps: int = LOGISTIC_STEPS, step: float = STEP, store: IterateStore | None = None
) -> np.ndarray:
    """Weights after ``steps`` exact logistic descent steps, resumable through the iterate store."""
    store = store or logistic_store(spark, train, f"logistic-{step!r}")
    marks = list(range(0, steps + 1, LOGISTIC_MARK_EVERY))
    return logistic_descent(train, LOGISTIC_FEATURES, LOGISTIC_LABEL, steps, step, store=store, marks=marks)


def logistic_fit_loss_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean log-loss of the 100,000-step logistic fit every 10,000 steps.

    The fit saves its iterate at each of those marks, so the
    trace reads exact iterates; the losses at all marks come from one aggregate.
    """
    split = _stored_split(spark, tables_dir, LOGISTIC_PERCENT)
    store = logistic_store(spark, split.train, f"logistic-{STEP!r}")
    fit_logistic(spark, split.train, store=store)
    marks = list(range(0, LOGISTIC_STEPS + 1, LOGISTIC_MARK_EVERY))
    at_marks = {0: np.zeros(len(LOGISTIC_FEATURES) + 1)}
    for mark in marks[1:]:
        saved = store.latest(mark)
        if saved is not None and saved[0] == mark:
            at_marks[mark] = saved[1]
    if len(at_marks) < len(marks):
        # Iterates saved by a run with other marks: redo the descent once.
        logistic_descent(
            split.train, LOGISTIC_FEATURES, LOGISTIC_LABEL, LOGISTIC_STEPS, STEP,
            marks=marks, at_marks=at_marks,
        )
    losses = rg.logistic_loss_at(split.train, LOGISTIC_FEATURES, LOGISTIC_LABEL, [at_marks[m] for m in marks])
    return spark.createDataFrame(list(zip(marks, losses)), "step bigint, train_log_loss double")


def logistic_gradient(spark: SparkSession, tables_dir: str, weights: list[float] | None = None, intercept: float = 0.0) -> DataFrame:
    split = _split(spark, tables_dir, LOGISTIC_PERCENT)
    theta = np.array(list(weights or [0.0] * len(LOGISTIC_FEATURES)) + [intercept], dtype=np.float64)
    grad = rg.logistic_gradient(split.train, LOGISTIC_FEATURES, LOGISTIC_LABEL, theta)
    return rg.weights_table(spark, LOGISTIC_FEATURES, grad, value="gradient")


def _stored_split(spark: SparkSession, tables_dir: str, percent: int) -> Split:
    """As :func:`_split`, over a stored copy of the valid lines, so that the raw text is parsed once."""
    path = scratch_path(spark, "valid_lines")
    spread(read_price_lines(spark, tables_dir)).transform(parse_valid).write.parquet(path)
    return split_valid(spark.read.parquet(path), percent)


def _logistic_model(spark: SparkSession, tables_dir: str):
    split = _stored_split(spark, tables_dir, LOGISTIC_PERCENT)
    return split, fit_logistic(spark, split.train)


def logistic_fireplace_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, theta = _logistic_model(spark, tables_dir)
    return rg.weights_table(spark, LOGISTIC_FEATURES, theta)


def _logistic_test_predictions(split: Split, theta: np.ndarray) -> DataFrame:
    p = rg.logistic_probability(LOGISTIC_FEATURES, theta)
    return split.test.select(
        *KEYS,
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.col(LOGISTIC_LABEL).alias("actual"),
    )


def logistic_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, theta = _logistic_model(spark, tables_dir)
    counts = confusion_counts(_logistic_test_predictions(split, theta), "actual", "prediction", positive=1.0)
    return counts.select("tp", "fp", "fn", "tn")


def logistic_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, theta = _logistic_model(spark, tables_dir)
    counts = confusion_counts(_logistic_test_predictions(split, theta), "actual", "prediction", positive=1.0)
    return with_rates(counts).select("accuracy", "recall", "precision", "f1")


def fit_logistic_optimum(spark: SparkSession, train: DataFrame) -> np.ndarray:
    """Log-loss minimiser, stored under a key of the training rows and reused."""
    store = logistic_store(spark, train, "logistic-optimum")
    saved = store.latest(0)
    if saved is not None:
        return saved[1]
    cached = train.select(*LOGISTIC_FEATURES, LOGISTIC_LABEL).persist()
    try:
        theta = rg.logistic_optimum(cached, LOGISTIC_FEATURES, LOGISTIC_LABEL)
    finally:
        cached.unpersist()
    store.save(0, theta)
    return theta


def logistic_fireplace_optimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split(spark, tables_dir, LOGISTIC_PERCENT)
    return rg.weights_table(spark, LOGISTIC_FEATURES, fit_logistic_optimum(spark, split.train))


def logistic_fireplace_fit_evaluate(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Quarantine invalid lines, fit 100,000 steps, store four metrics, return test predictions."""
    out = report_path or scratch_path(spark, "logistic_fireplace_fit")
    quarantine(read_price_lines(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    split, theta = _logistic_model(spark, tables_dir)
    _logistic_test_predictions(split, theta).write.parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    counts = confusion_counts(stored, "actual", "prediction", positive=1.0)
    with_rates(counts).write.parquet(f"{out}/metrics")
    rg.weights_table(spark, LOGISTIC_FEATURES, theta).write.parquet(f"{out}/model")
    return stored


def fireplace_classifier_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression at its log-loss minimum, trained on the first 75% of valid lines."""
    split = _split(spark, tables_dir, LOGISTIC_PERCENT)
    theta = fit_logistic_optimum(spark, split.train)
    return _logistic_test_predictions(split, theta).select(*KEYS, "prediction")
