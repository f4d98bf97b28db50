"""The words that made a classifier choose a class.

Each distinct word of a message is looked up once in the model. The sums that decide the class
and the ranking of the words follow from the same rows, so no text is read a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators import bayes
from kestrel.operators.text_counts import message_token_occurrences


def strongest_words(messages: DataFrame, model: bayes.NaiveBayesModel, chosen: int, other: int, n: int = 5) -> DataFrame:
    """``(msg_id, rank, token, weight)``: up to ``n`` words for each message predicted as ``chosen``.

    A word's weight is its share of the smoothed log score of ``chosen`` less that of ``other``.
    Only weights above 0 count, and equal ones are ordered by word. A class that the model has
    never seen is never predicted.
    """
    if chosen not in model.labels:
        return messages.sparkSession.createDataFrame([], "msg_id long, rank int, token string, weight double")
    sizes = {s.label: (f"df_{i}", s.n_docs) for i, s in enumerate(model.stats)}

    def evidence(label: int) -> Column:
        count, n_docs = sizes.get(label, (None, 0))
        seen = F.coalesce(F.col(count), F.lit(0)) if count else F.lit(0)
        return F.log((seen + 1) / F.lit(float(n_docs + 2)))

    message, strongest_first = Window.partitionBy("msg_id"), Window.partitionBy("msg_id").orderBy(F.desc("weight"), "token")
    prior = lambda n_docs: F.log(F.lit((n_docs + 1) / (model.n_messages + model.n_classes)))
    words = bayes.with_word_counts(message_token_occurrences(messages), model)
    scores = [prior(s.n_docs) + F.sum(F.col("occurrences") * evidence(s.label)).over(message) for s in model.stats]
    weight = F.round(F.col("occurrences") * (evidence(chosen) - evidence(other)), bayes.TIE_DECIMALS)
    return (
        words.select("msg_id", "token", weight.alias("weight"), *[score.alias(f"score_{i}") for i, score in enumerate(scores)])
        .where(bayes.best_label([F.col(f"score_{i}") for i in range(model.n_classes)], model.labels) == chosen).where("weight > 0")
        .withColumn("rank", F.row_number().over(strongest_first)).where(F.col("rank") <= n)
        .select("msg_id", "rank", "token", "weight")
    )
