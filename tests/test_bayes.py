import math

import pytest

from kestrel.operators import bayes
from kestrel.operators.text_counts import with_tokens
from kestrel.sources.messages import distinct_inbox, labelled_messages

# Made-up training rows: a repeated word, a copy of one message, an
# unlabelled message and a null text.
TRAIN = [
    (1, "red red fox", 0),
    (2, "red hen", 0),
    (3, "blue hen", 1),
    (3, "blue hen", 1),
    (4, "anything", None),
]
QUERIES = {
    10: "red",
    11: "hen",
    12: "hen hen",
    13: "Red",
    14: "owl owl",
    15: "",
}
# (plain, token_prior, smoothed) scores per class, and the expected winners.
EXPECTED = {
    10: ((2 / 3, 0), (2 / 7, 0), (9 / 20, 2 / 15), (0, 0, 0)),
    11: ((1 / 3, 1 / 3), (1 / 7, 1 / 7), (3 / 10, 4 / 15), (0, 0, 0)),
    12: ((1 / 6, 1 / 3), (1 / 14, 1 / 7), (3 / 20, 8 / 45), (1, 1, 1)),
    13: ((0, 0), (0, 0), (3 / 20, 2 / 15), (0, 0, 0)),
    14: ((0, 0), (0, 0), (3 / 80, 2 / 45), (0, 0, 1)),
    15: ((2 / 3, 1 / 3), (2 / 7, 1 / 7), (3 / 5, 2 / 5), (0, 0, 0)),
}


@pytest.fixture(scope="module")
def model_and_scores(spark):
    msgs = spark.createDataFrame(TRAIN, "msg_id long, text string, label long")
    model = bayes.train(with_tokens(labelled_messages(msgs)))
    inbox = spark.createDataFrame(list(QUERIES.items()), "msg_id long, text string")
    wide = bayes.score_wide(with_tokens(distinct_inbox(inbox)), model)
    return model, wide


def test_model_counts(model_and_scores):
    model, _ = model_and_scores
    assert [(s.label, s.n_docs, s.n_tokens) for s in model.stats] == [(0, 2, 5), (1, 1, 2)]
    assert model.n_messages == 3 and model.n_tokens == 7
    df = {(r["label"], r["token"]): r["doc_freq"] for r in model.words.collect()}
    assert df[(0, "red")] == 2 and df[(1, "hen")] == 1 and (1, "red") not in df


@pytest.mark.parametrize("v, variant", list(enumerate(["plain", "token_prior", "smoothed"])))
def test_scores_and_winners(model_and_scores, v, variant):
    model, wide = model_and_scores
    scores = {(r["msg_id"], r["label"]): r["log_score"] for r in bayes.scores_long(wide, model, variant).collect()}
    winners = {r["msg_id"]: r["prediction"] for r in bayes.predict(wide, model, variant).collect()}
    for msg_id, expected in EXPECTED.items():
        for label in (0, 1):
            want = expected[v][label]
            got = scores[(msg_id, label)]
            if want == 0:
                assert got is None, (msg_id, label, got)
            else:
                assert math.isclose(math.exp(got), want, rel_tol=1e-12), (msg_id, label)
        assert winners[msg_id] == expected[3][v], (variant, msg_id)


def test_single_text_matches_batch(model_and_scores):
    model, _ = model_and_scores
    for variant in bayes.VARIANTS:
        got = dict(bayes.single_text_scores(["hen", "hen"], model, variant))
        want = EXPECTED[12][bayes.VARIANTS.index(variant)]
        for label in (0, 1):
            assert math.isclose(math.exp(got[label]), want[label], rel_tol=1e-12)


def test_smoothed_params(model_and_scores):
    model, _ = model_and_scores
    rows = {(r["label"], r["token"]): (r["prior"], r["likelihood"]) for r in model.smoothed_params().collect()}
    assert len(rows) == 2 * 4
    assert rows[(1, "red")] == pytest.approx((2 / 5, 1 / 3))
    assert rows[(0, "red")] == pytest.approx((3 / 5, 3 / 4))


def test_long_text_stays_finite(spark, model_and_scores):
    model, _ = model_and_scores
    inbox = spark.createDataFrame([(1, " ".join(["owl"] * 5000 + ["hen"] * 3000))], "msg_id long, text string")
    wide = bayes.score_wide(with_tokens(inbox), model, variants=("smoothed",))
    row = bayes.predict(wide, model, "smoothed").first()
    assert math.isfinite(row["log_score"]) and row["log_score"] < -1000
