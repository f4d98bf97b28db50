"""Weekly retraining and filter thresholds against plain Python versions."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from kestrel.operators import backtest, thresholds
from kestrel.plans import spam

MESSAGES = "msg_id long, sender string, sent_at timestamp, loaded_at timestamp, text string, label long"


def made_up_messages(seed, n=300, labels=(0, 0, 1, 2, None)):
    """Made-up messages of few words over seven weeks, with copies, null texts and null labels."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 2, 25, 13)
    rows = []
    for i in range(n):
        label = rng.choice(labels)
        words = [rng.choice("abcdefgh"[(label or 0) : (label or 0) + 5]) for _ in range(rng.randrange(7))]
        time = start + dt.timedelta(hours=rng.randrange(24 * 45))
        rows.append((i, None, None, time, rng.choice([" ".join(words), None]) if i % 9 == 0 else " ".join(words), label))
    return rows + rows[:20]


class PlainModel:
    def __init__(self, rows, labels=()):
        self.sizes = Counter(r[5] for r in rows)
        self.sizes.update(dict.fromkeys(labels, 0))
        self.df = Counter((r[5], w) for r in rows for w in set((r[4] or "").split()))

    def score(self, label, text):
        n = self.sizes[label]
        prior = math.log((n + 1) / (sum(self.sizes.values()) + len(self.sizes)))
        return prior + sum(math.log((self.df[label, w] + 1) / (n + 2)) for w in (text or "").split())

    def predict(self, text):
        return min(self.sizes, key=lambda k: (-round(self.score(k, text), 9), k))


def same(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, abs=1e-9))


@pytest.mark.parametrize("share", [0, 0.06, 2])
def test_weeks_equal_a_model_trained_anew_each_week(spark, tmp_path, monkeypatch, share):
    monkeypatch.setattr(backtest, "COMMON_SHARE", share)
    rows = made_up_messages(1)
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{tmp_path}/messages.parquet")
    got = {r["week"]: tuple(r)[1:] for r in spam.spam_weekly_backtest(spark, str(tmp_path)).collect()}

    labelled = list({r[0]: r for r in rows if r[5] is not None}.values())
    monday = lambda r: r[3].date() - dt.timedelta(days=r[3].weekday())
    ratio = lambda a, b: a / b if b else None
    weeks = sorted(set(map(monday, labelled)))
    assert set(got) == set(weeks[1:]) and len(weeks) == 7
    for week in weeks[1:]:
        earlier, now = [r for r in labelled if monday(r) < week], [r for r in labelled if monday(r) == week]
        model = PlainModel(earlier)
        pairs = [(r[5], model.predict(r[4])) for r in now]
        tp = sum(a == p == 1 for a, p in pairs)
        recall, precision = ratio(tp, sum(a == 1 for a, _ in pairs)), ratio(tp, sum(p == 1 for _, p in pairs))
        f1 = None if recall is None or precision is None else ratio(2 * recall * precision, recall + precision)
        expected = (len(earlier), len(now), sum(a == p for a, p in pairs) / len(now), recall, precision, f1)
        assert all(map(same, got[week], expected)), (week, got[week], expected)


@pytest.mark.parametrize("labels", [(0, 0, 1, None), (0, 2), (1,)])
def test_thresholds_equal_a_full_sort(spark, tmp_path, labels):
    rows = made_up_messages(2, labels=labels)
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{tmp_path}/messages.parquet")
    shares = (0, 1, 50, 200, 500, 1000)
    got = [tuple(r) for r in spam.spam_filter_thresholds(spark, str(tmp_path), shares).collect()]

    labelled = sorted({r[0]: r for r in rows if r[5] is not None}.values())
    cut = len(labelled) * 75 // 100
    model = PlainModel(labelled[:cut], (0, 1))
    scores = [(round(model.score(1, r[4]) - model.score(0, r[4]), 9), r[5] == 1) for r in labelled[cut:]]
    n_ham, n_spam = sum(not s for _, s in scores), sum(s for _, s in scores)
    flagged = lambda t, kind: sum(m >= t and s == kind for m, s in scores)
    for share, row in zip(shares, got):
        fits = [m for m, _ in scores if flagged(m, False) * 1000 <= share * n_ham]
        t = min(fits, default=None)
        ham, caught = (0, 0) if t is None else (flagged(t, False), flagged(t, True))
        assert all(map(same, row, (share, t, ham, caught, caught / n_spam if n_spam else None))), (share, row)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_cuts_at_partition_edges(spark, partitions):
    rows = [(float(s), w) for s in range(30) for w in (True, False, s % 3 == 0)] + [(None, True)]
    budgets = [0, 1, 2, 5, 7, 49, 50, 1000]
    cuts = thresholds.lowest_scores(spark.createDataFrame(rows, "score double, wanted boolean"), budgets, partitions)
    for budget, cut in zip(budgets, cuts):
        wrong = lambda t: sum(s is not None and s >= t and not w for s, w in rows)
        fits = [t for t in range(30) if wrong(t) <= budget]
        assert (cut.threshold, cut.wrong) == ((min(fits), wrong(min(fits))) if fits else (None, 0))
