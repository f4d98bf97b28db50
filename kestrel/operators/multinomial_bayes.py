"""Multinomial Naive Bayes over token occurrences, with add-one smoothing.

A class's words are modelled by their share of the class's token occurrences:
``score(k) = ln(n_k / N) + sum over the message's tokens of
ln((c(k, w) + 1) / (T_k + V))``, where ``c(k, w)`` counts occurrences of ``w``
in class ``k``, ``T_k`` all occurrences in the class and ``V`` the vocabulary
size. Words never seen in training carry no evidence for any class and are
skipped, so a message full of new words is decided by the words it shares
with the training data.

Like the word-presence model, training reads the texts once and scoring is
one join of token occurrences against the per-word counts (one row per word),
summed per message.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.bayes import ClassStat
from kestrel.operators.text_counts import store_word_counts


@dataclass
class MultinomialModel:
    per_word: DataFrame  # token, c_0 .. c_{K-1}
    stats: list[ClassStat]
    vocabulary: int


def train(train_messages: DataFrame) -> MultinomialModel:
    """Fit from ``(msg_id, label, tokens)`` with one row per message."""
    return from_counts(store_word_counts(train_messages, repeats=True))


def from_counts(counts: DataFrame) -> MultinomialModel:
    """Model from stored word counts with repeats, see :func:`kestrel.operators.text_counts.word_counts`."""
    stats = sorted(
        (ClassStat(int(r["label"]), int(r["n"]), int(r["n_tokens"])) for r in counts.where("token IS NULL").collect()),
        key=lambda s: s.label,
    )
    per_word = counts.where("token IS NOT NULL").groupBy("token").agg(
        *[F.sum(F.when(F.col("label") == F.lit(s.label), F.col("n")).otherwise(0)).alias(f"c_{i}") for i, s in enumerate(stats)]
    )
    vocabulary = per_word.count()
    return MultinomialModel(per_word=per_word, stats=stats, vocabulary=vocabulary)


def predict(messages: DataFrame, model: MultinomialModel, keep: list[str] | None = None) -> DataFrame:
    """``(msg_id, *keep, prediction)``; ties go to the lowest label."""
    n = float(sum(s.n_docs for s in model.stats))
    v = float(model.vocabulary)
    words = messages.select("msg_id", *(keep or []), F.explode_outer("tokens").alias("token"))
    # Words without counts add null, which a sum skips.
    scored = words.join(model.per_word, "token", "left").groupBy("msg_id", *(keep or [])).agg(
        *[
            F.sum(F.log((F.col(f"c_{i}") + 1) / F.lit(s.n_tokens + v))).alias(f"s_{i}")
            for i, s in enumerate(model.stats)
        ]
    )
    keys = [
        F.struct(
            (-(F.lit(math.log(s.n_docs / n)) + F.coalesce(F.col(f"s_{i}"), F.lit(0.0)))).alias("key"),
            F.lit(s.label).cast("long").alias("label"),
        )
        for i, s in enumerate(model.stats)
    ]
    best = keys[0] if len(keys) == 1 else F.least(*keys)
    return scored.select("msg_id", *(keep or []), best.getField("label").alias("prediction"))
