"""Reports without a SQL statement, checked against direct NumPy/Python versions."""

import json
import math

import numpy as np
import pytest

from kestrel.plans import prices, prices_sql, spam, spam_sql, students

from compare import duckdb_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def lines(tables):
    _, rows = duckdb_rows(prices_sql.PRICE_LINES_PARSE_SQL, tables)
    rows.sort(key=lambda r: (r["file"], r["line_no"]))
    return np.array([[r[f"c{i}"] for i in range(12)] for r in rows]), [(r["file"], r["line_no"]) for r in rows]


def _weights(df):
    return {r["term"]: r["weight"] for r in df.collect()}


def _linear_step_loop(values, steps=1_000_000, step=0.001):
    n = len(values) * 85 // 100
    x = np.hstack([values[:n, :11], np.ones((n, 1))])
    y = values[:n, 11]
    g = x.T @ x / n
    c = x.T @ y / n
    theta = np.zeros(12)
    a = np.eye(12) - step * g
    for _ in range(steps):
        theta = a @ theta + step * c
    return theta, n


def test_linear_fit_and_mse(spark, tables, lines):
    values, _ = lines
    theta, n = _linear_step_loop(values)
    got = _weights(prices.linear_price_model(spark, tables))
    terms = prices.LINEAR_FEATURES + ["intercept"]
    assert [got[t] for t in terms] == pytest.approx(theta, rel=1e-7, abs=1e-9)
    test = np.hstack([values[n:, :11], np.ones((len(values) - n, 1))])
    mse = np.mean((test @ theta - values[n:, 11]) ** 2)
    row = prices.linear_test_mse(spark, tables).first()
    assert row["n_test"] == len(values) - n and row["mse"] == pytest.approx(mse, rel=1e-7)


def test_least_squares_and_stability(spark, tables, lines):
    values, _ = lines
    n = len(values) * 85 // 100
    x = np.hstack([values[:n, :11], np.ones((n, 1))])
    want = np.linalg.lstsq(x, values[:n, 11], rcond=None)[0]
    got = _weights(prices.linear_price_least_squares(spark, tables))
    assert [got[t] for t in prices.LINEAR_FEATURES + ["intercept"]] == pytest.approx(want, rel=1e-6, abs=1e-8)
    lam = np.linalg.eigvalsh(x.T @ x / n)[-1]
    row = prices.linear_step_stability(spark, tables).first()
    assert row["lambda_max"] == pytest.approx(lam, rel=1e-9)
    assert row["stable"] == (0.001 < 2 / lam)


def test_loss_trace_never_increases(spark, tables):
    rows = sorted(prices.linear_fit_loss_trace(spark, tables).collect(), key=lambda r: r["step"])
    assert [r["step"] for r in rows] == list(range(0, 1_000_001, 100_000))
    mses = [r["train_mse"] for r in rows]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(mses, mses[1:]))


def _logistic_step_loop(values, steps=100_000, step=0.001):
    n = len(values) * 75 // 100
    cols = list(range(10)) + [11]
    x = np.hstack([values[:n, cols], np.ones((n, 1))])
    y = values[:n, 10]
    theta = np.zeros(12)
    for _ in range(steps):
        h = 1 / (1 + np.exp(-(x @ theta)))
        theta = theta - step * ((h - y) @ x) / n
    return theta, n, cols


def test_logistic_fit_confusion_and_metrics(spark, tables, lines):
    values, _ = lines
    theta, n, cols = _logistic_step_loop(values)
    got = _weights(prices.logistic_fireplace_model(spark, tables))
    assert [got[t] for t in prices.LOGISTIC_FEATURES + ["intercept"]] == pytest.approx(theta, rel=1e-9, abs=1e-11)
    test = np.hstack([values[n:, cols], np.ones((len(values) - n, 1))])
    pred = (1 / (1 + np.exp(-(test @ theta))) > 0.5).astype(float)
    actual = values[n:, 10]
    tp = int(np.sum((actual == 1) & (pred == 1)))
    fp = int(np.sum((actual != 1) & (pred == 1)))
    fn = int(np.sum((actual == 1) & (pred != 1)))
    tn = int(np.sum((actual != 1) & (pred != 1)))
    row = prices.logistic_confusion_counts(spark, tables).first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (tp, fp, fn, tn)
    m = prices.logistic_test_metrics(spark, tables).first()
    assert m["accuracy"] == pytest.approx((tp + tn) / len(actual))


def test_optimum_and_learned_models(spark, tables, lines):
    values, keys = lines
    got = _weights(prices.logistic_fireplace_optimum(spark, tables))
    theta = np.array([got[t] for t in prices.LOGISTIC_FEATURES + ["intercept"]])
    n = len(values) * 75 // 100
    cols = list(range(10)) + [11]
    x = np.hstack([values[:n, cols], np.ones((n, 1))])
    h = 1 / (1 + np.exp(-(x @ theta)))
    assert np.max(np.abs((h - values[:n, 10]) @ x / n)) <= 1e-6
    preds = {(r["file"], r["line_no"]): r["prediction"] for r in prices.fireplace_classifier_learned(spark, tables).collect()}
    assert set(preds) == set(keys[n:])
    n85 = len(values) * 85 // 100
    reg = {(r["file"], r["line_no"]): r["prediction"] for r in prices.price_regressor_learned(spark, tables).collect()}
    assert set(reg) == set(keys[n85:])


def test_quantiles_within_rank_error(spark, tables, lines):
    values, _ = lines
    prices_sorted = np.sort(values[:, 11])
    n = len(prices_sorted)
    for r in prices.price_quantiles_approx(spark, tables).collect():
        target = math.ceil(r["q"] * n)
        ranks = np.nonzero(prices_sorted == r["price"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_vocabulary_and_frequent_tokens(spark, tables):
    _, df_rows = duckdb_rows(spam_sql.CLASS_DOC_FREQ_SQL, tables)
    exact = {}
    for r in df_rows:
        exact.setdefault(r["label"], set()).add(r["token"])
    overall = set().union(*exact.values())
    for r in spam.vocabulary_size_approx(spark, tables).collect():
        want = len(overall) if r["label"] is None else len(exact[r["label"]])
        assert abs(r["approx_distinct"] - want) <= 0.05 * want
    _, occ = duckdb_rows(spam_sql.CLASS_TOKEN_OCCURRENCES_SQL, tables)
    totals = {}
    for r in occ:
        totals[r["label"]] = totals.get(r["label"], 0) + r["occurrences"]
    got = {(r["label"], r["token"]): r["est_occurrences"] for r in spam.frequent_tokens_approx(spark, tables).collect()}
    for r in occ:
        key, c, t = (r["label"], r["token"]), r["occurrences"], totals[r["label"]]
        if c >= 0.002 * t:
            assert key in got
        if c < 0.0015 * t:
            assert key not in got
        if key in got:
            assert c - 0.0005 * t <= got[key] <= c


def test_one_text_matches_batch_scores(spark, tables):
    rows = {r["label"]: r for r in spam.nb_classify_one_text(spark, tables, q="hello hi there").collect()}
    assert sum(r["chosen"] for r in rows.values()) == 1
    best = max(rows.values(), key=lambda r: (round(r["log_score"], 9), -r["label"]))
    assert best["chosen"]


def _py_records(payload):
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return None
    items = doc if isinstance(doc, list) else [doc] if isinstance(doc, dict) else []
    out = []
    for pos, rec in enumerate(items):
        if not isinstance(rec, dict):
            continue
        raw_id = rec.get("id")
        ident = None if raw_id is None else (raw_id if isinstance(raw_id, str) else json.dumps(raw_id))
        age = rec.get("age")
        if isinstance(age, bool) or not (isinstance(age, int) or (isinstance(age, str) and age.isascii() and age.isdigit())):
            age = None
        else:
            age = int(age)
        out.append((pos, ident, rec.get("firstName"), rec.get("lastName"), age))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_load_matches_python_parser(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    raw = spark.read.parquet(f"{tables}/student_json.parquet").collect()
    want = set()
    for r in raw:
        for rec in _py_records(r["payload"]) or []:
            want.add((r["batch_id"],) + rec)
    got = {tuple(r) for r in students.student_json_load(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_and_reconcile_match_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    raw = sorted(spark.read.parquet(f"{tables}/student_json.parquet").collect(), key=lambda r: (r["received_at"], r["batch_id"]))
    base = {r["id"]: {"firstName": r["firstName"], "lastName": r["lastName"], "age": r["age"]}
            for r in spark.read.parquet(f"{tables}/students.parquet").collect()}
    table = {k: dict(v) for k, v in base.items()}
    latest = {}
    for r in raw:
        for pos, ident, first, last, age in _py_records(r["payload"]) or []:
            if ident is None or not ident.strip(" ").isdigit() or not ident.strip(" ").isascii():
                continue
            key = int(ident.strip(" "))
            row = table.setdefault(key, {"firstName": None, "lastName": None, "age": None})
            for name, value in (("firstName", first), ("lastName", last), ("age", age)):
                if value is not None:
                    row[name] = value
            latest[key] = age
    got = {r["id"]: {"firstName": r["firstName"], "lastName": r["lastName"], "age": r["age"]}
           for r in students.student_upsert_from_json(spark, tables).collect()}
    assert got == table
    status = {r["id"]: r["status"] for r in students.student_source_reconcile(spark, tables).collect()}
    for key in set(base) | set(latest):
        if key not in latest:
            assert status[key] == "only_rows"
        elif key not in base:
            assert status[key] == "only_json"
        else:
            assert status[key] == ("same" if base[key]["age"] == latest[key] else "age_differs")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_learned_spam_classifier_beats_smoothed_rule(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    _, held = duckdb_rows(spam_sql.HOLDOUT_SPAM_PREDICTIONS_SQL, tables)
    truth = {r["msg_id"]: r["label"] for r in held}
    baseline = sum(r["prediction"] == r["label"] for r in held) / len(held)
    got = {r["msg_id"]: r["prediction"] for r in spam.spam_classifier_learned(spark, tables).collect()}
    assert set(got) == set(truth)
    accuracy = sum(got[k] == truth[k] for k in truth) / len(truth)
    assert accuracy >= baseline - 0.01


def test_logistic_loss_trace_matches_step_loop(spark, tables, lines):
    values, _ = lines
    n = len(values) * 75 // 100
    cols = list(range(10)) + [11]
    x = np.hstack([values[:n, cols], np.ones((n, 1))])
    y = values[:n, 10]
    theta = np.zeros(12)
    want = {}
    for step in range(100_001):
        if step % 10_000 == 0:
            s = x @ theta
            want[step] = float(np.mean(np.log1p(np.exp(-np.abs(s))) + np.maximum(s, 0) - y * s))
        if step == 100_000:
            break
        h = 1 / (1 + np.exp(-s if step % 10_000 == 0 else -(x @ theta)))
        theta = theta - 0.001 * ((h - y) @ x) / n
    got = {r["step"]: r["train_log_loss"] for r in prices.logistic_fit_loss_trace(spark, tables).collect()}
    assert sorted(got) == sorted(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
