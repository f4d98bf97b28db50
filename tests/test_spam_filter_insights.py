"""Reasons, doubtful labels, smoothing strengths and sender histories against plain Python versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from kestrel.operators import sender_history, smoothing_search
from kestrel.plans import spam

MESSAGES = "msg_id long, sender string, sent_at timestamp_ntz, loaded_at timestamp_ntz, text string, label long"


def made_up_messages(seed, n=200, labels=(0, 0, 1, 2, None)):
    """Made-up messages of few words, with copies, null texts, senders, times and labels."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.choice(labels)
        words = [rng.choice("abcdefgh"[(label or 0) : (label or 0) + 5]) for _ in range(rng.randrange(7))]
        time = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(60))
        sender = rng.choice(["hot@a.example", "hot@a.example", "x@y@B.Example", "nobody", None])
        rows.append((i * 3, sender, None if i % 11 == 0 else time(), time(), None if i % 13 == 0 else " ".join(words), label))
    return rows + rows[:20]


def labelled(rows):
    return list({r[0]: r for r in rows if r[5] is not None}.values())


def scores(rows, text, classes=None, a=1.0):
    """Log score of each class for a text, by a model of these rows."""
    sizes, df = Counter(r[5] for r in rows), Counter((r[5], w) for r in rows for w in set((r[4] or "").split()))
    classes = classes or sorted(sizes)
    prior = lambda k: math.log((sizes[k] + a) / (len(rows) + len(classes) * a))
    return {k: prior(k) + sum(math.log((df[k, w] + a) / (sizes[k] + 2 * a)) for w in (text or "").split()) for k in classes}


def best(by_class):
    return min(by_class, key=lambda k: (-round(by_class[k], 9), k))


def store(spark, path, rows, name="messages"):
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{path}/{name}.parquet")


@pytest.mark.parametrize("labels", [(0, 0, 1, 2, None), (1, 2), (0,), (None,)])
def test_doubtful_labels_equal_models_trained_without_the_message(spark, tmp_path, labels):
    rows = made_up_messages(1, 120, labels)
    store(spark, tmp_path, rows)
    known, expected = labelled(rows), {}
    for row in known:
        of = scores([r for r in known if r is not row], row[4], sorted({r[5] for r in known}))
        margin = round(of[best(of)] - of[row[5]], 9)
        if margin > 0:
            expected[row[0]] = (row[5], best(of), pytest.approx(margin, abs=2e-9))
    got = {r["msg_id"]: tuple(r)[1:] for r in spam.message_label_review(spark, str(tmp_path)).collect()}
    assert got == expected
    assert bool(got) == (len(set(labels) - {None}) > 1)


@pytest.mark.parametrize("ids, share", [("many folds", 0), ("many folds", 0.4), ("many folds", 2), ("one fold", 0.4)])
def test_strengths_equal_five_separate_models(spark, tmp_path, monkeypatch, ids, share):
    monkeypatch.setattr(smoothing_search, "COMMON_SHARE", share)
    rows = made_up_messages(2)
    rows = [(r[0] if ids == "many folds" else r[0] * 5, *r[1:]) for r in rows]
    store(spark, tmp_path, rows)
    known, percents = labelled(rows), (1, 100, 700)
    right, n = Counter(), 0
    for row in known:
        others = [r for r in known if r[0] % 5 != row[0] % 5]
        n += bool(others)
        right.update(p for p in percents if others and best(scores(others, row[4], a=p / 100)) == row[5])
    top = max(percents, key=lambda p: (right[p], -p))
    expected = {p: (n, right[p], pytest.approx(right[p] / n) if n else None, n > 0 and p == top) for p in percents}
    assert {r["strength_percent"]: tuple(r)[1:] for r in spam.nb_smoothing_search(spark, str(tmp_path), percents).collect()} == expected


@pytest.mark.parametrize("labels", [(0, 1, 2, None), (1, 2), (0, 2), (None,)])
def test_reasons_equal_a_ranking_of_each_message(spark, tmp_path, labels):
    rows, inbox = made_up_messages(3, labels=labels), made_up_messages(4)
    store(spark, tmp_path, rows)
    spark.createDataFrame([(r[0], r[1], r[3], r[4]) for r in inbox], "msg_id long, sender string, received_at timestamp_ntz, text string").write.parquet(f"{tmp_path}/inbox.parquet")
    known, expected = labelled(rows), {}
    sizes, df = Counter(r[5] for r in known), Counter((r[5], w) for r in known for w in set((r[4] or "").split()))
    evidence = lambda k, w: math.log((df[k, w] + 1) / (sizes[k] + 2))
    for msg_id, text in {(r[0], r[4]) for r in inbox}:
        if known and best(scores(known, text)) == 1:
            weights = {w: round(n * (evidence(1, w) - evidence(0, w)), 9) for w, n in Counter((text or "").split()).items()}
            ranked = sorted((-v, w) for w, v in weights.items() if v > 0)[:2]
            expected |= {(msg_id, i): (w, pytest.approx(-v, abs=2e-9)) for i, (v, w) in enumerate(ranked, 1)}
    assert {(r["msg_id"], r["rank"]): (r["token"], r["weight"]) for r in spam.inbox_spam_reasons(spark, str(tmp_path), 2).collect()} == expected
    assert bool(expected) == (1 in labels)


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_histories_equal_a_search_for_each_message(spark, partitions):
    known = labelled(made_up_messages(5, 260))
    expected = {}
    for row in known:
        past = [r for r in known if r is not row and row[2] and row[1] and r[1] == row[1] and r[3] < row[2]]
        times = max((r[3] for r in past), default=None)
        expected[row[0]] = (len(past), sum(r[5] == 1 for r in past), times) if row[1] and row[2] else (None, None, None)
    got = sender_history.sender_history(spark.createDataFrame(known, MESSAGES), partitions).collect()
    assert {r["msg_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(known)


def test_domains_share_the_held_out_messages(spark, tmp_path):
    rows = made_up_messages(6, 400)
    store(spark, tmp_path, rows)
    known = sorted(labelled(rows), key=lambda r: r[0])
    cut = len(known) * 75 // 100
    right = defaultdict(list)
    for row in known[cut:]:
        domain = row[1].rsplit("@", 1)[1].lower() if row[1] and "@" in row[1] else None
        right[domain].append(best(scores(known[:cut], row[4])) == row[5])
    got = {r["domain"]: r for r in spam.spam_classifier_comparison(spark, str(tmp_path)).collect()}
    assert set(got) == {"a.example", "b.example", None}
    for domain, hits in right.items():
        row = got[domain]
        assert (row["n_heldout"], row["smoothed_accuracy"]) == (len(hits), pytest.approx(sum(hits) / len(hits)))
        assert row["plain_accuracy"] == row["token_prior_accuracy"] and 0 <= row["multinomial_accuracy"] <= 1
