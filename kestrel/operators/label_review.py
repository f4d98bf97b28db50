"""Labels that all other messages speak against.

Every message is judged by a model that was trained without it. No such model is trained: a
message adds 1 to its own class and to the counts of its own words there, so these are taken
off again while it is scored against the model of all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import bayes


def doubtful_labels(messages: DataFrame) -> DataFrame:
    """``(msg_id, label, suggested, margin)`` for messages that score higher in another class.

    ``messages`` has one row per ``msg_id`` with ``label`` and ``tokens``. ``margin`` is the
    smoothed log score of the suggested class less that of the label, rounded to 9 decimals.
    """
    model = bayes.train(messages)
    if not model.stats:
        return messages.select("msg_id", "label", F.col("label").alias("suggested"), F.lit(0.0).alias("margin"))
    own = [(F.col("label") == s.label).cast("int") for s in model.stats]
    n_docs = [F.lit(s.n_docs) - mine for s, mine in zip(model.stats, own)]
    seen = [F.coalesce(F.col(f"df_{i}"), F.lit(0)) - mine for i, mine in enumerate(own)]
    words = bayes.with_word_counts(messages.select("msg_id", "label", F.explode_outer("tokens").alias("token")), model)
    sums = words.groupBy("msg_id", "label").agg(*[
        F.coalesce(F.sum(F.when(F.col("token").isNotNull(), F.log((df + 1) / (n + 2)))), F.lit(0.0)).alias(f"words_{i}")
        for i, (df, n) in enumerate(zip(seen, n_docs))
    ])
    others = float(model.n_messages - 1 + model.n_classes)
    scores = [F.log((n + 1) / F.lit(others)) + F.col(f"words_{i}") for i, n in enumerate(n_docs)]
    scored = sums.select("msg_id", "label", *[score.alias(f"score_{i}") for i, score in enumerate(scores)])
    scores = [F.col(f"score_{i}") for i in range(model.n_classes)]
    of_label = F.coalesce(*[F.when(mine == 1, score) for mine, score in zip(own, scores)])
    best = bayes.best_choice(scores, model.labels)
    return scored.select(
        "msg_id", "label", best["label"].alias("suggested"), F.round(best["score"] - of_label, bayes.TIE_DECIMALS).alias("margin")
    ).where("margin > 0")
