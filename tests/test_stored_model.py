"""The stored inbox model: the same predictions, without a shuffle of its words."""

import random

from kestrel.operators import bayes
from kestrel.operators.text_counts import with_tokens
from kestrel.sources.messages import labelled_messages
from kestrel.streaming import inbox


def test_stored_model_predicts_the_same_and_stays_in_place(spark, tmp_path):
    # Made-up messages: one word stands in all of them, most stand in few.
    rng = random.Random(2)
    text = lambda: " ".join(["the", *(f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.randrange(12)))])
    rows = [(i, text(), i % 2) for i in range(400)]
    trained = bayes.train(with_tokens(labelled_messages(spark.createDataFrame(rows, "msg_id long, text string, label long"))))
    stored = inbox.store_model(trained, str(tmp_path / "model"), buckets=4)
    assert 0 < stored.common.count() < 300
    batch = spark.createDataFrame([(1000 + i, text()) for i in range(200)] + [(2000, None), (2001, "new words only")], "msg_id long, text string")
    batch = batch.selectExpr("msg_id", "timestamp'2026-03-01' AS received_at", "text")
    predictions = lambda model: sorted((r["msg_id"], r["prediction"], round(r["log_score"], 9)) for r in inbox.classify_batch(batch, model).collect())
    expected = predictions(trained)
    assert len(expected) == 202
    assert predictions(stored) == expected

    spark.sql(f"DROP TABLE {inbox._table_name(str(tmp_path / 'model'))}")  # as in a new session
    again = inbox.read_model(spark, str(tmp_path / "model"))
    assert predictions(again) == expected
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = inbox.classify_batch(batch, again)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    # one shuffle of the batch's words by key, one of the sums by message
    assert plan.count("Exchange hashpartitioning") == 2
