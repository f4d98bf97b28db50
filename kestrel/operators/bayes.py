"""Naive Bayes over word presence, in three variants.

The model is counts only: per class ``n_k`` (training messages), ``n_tokens``
(token occurrences) and per (class, word) ``doc_freq`` (messages containing the
word). With ``N`` = all messages, ``K`` = classes present and ``T`` = all token
occurrences, a message with tokens ``t1..tm`` (repeats counted) scores

* ``plain``        (n_k / N) * prod df(k, ti) / n_k
* ``token_prior``  (n_k / T) * prod df(k, ti) / n_k
* ``smoothed``     (n_k + 1) / (N + K) * prod (df(k, ti) + 1) / (n_k + 2)

Scores are kept as natural logs so long messages never underflow. A plain or
token-prior score is zero (log null) as soon as one word was never seen in the
class; it must never be rewarded, so the log is nulled rather than summed.

Scoring at scale: each message becomes one row per word occurrence, with the few
columns that are kept, and is joined on ``token`` with the model pivoted to one row
per word (``df_0 .. df_{K-1}``). Sums per message follow as a partial aggregate, so
the text is read and split once. Words the model has never seen find no row and are
accounted for in closed form from the message's token count. The model side grows
with the vocabulary, so no broadcast is forced: adaptive execution broadcasts it when
its measured size is small and otherwise runs a sort-merge join whose skewed (very
common) words it splits. A stored model has its common words apart, see
:func:`with_word_counts`. The class statistics (K rows) are the only values collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.text_counts import store_word_counts

VARIANTS = ("plain", "token_prior", "smoothed")
TIE_DECIMALS = 9


@dataclass(frozen=True)
class ClassStat:
    label: int
    n_docs: int
    n_tokens: int


@dataclass
class NaiveBayesModel:
    """Count tables plus the collected per-class statistics (one entry per class)."""

    classes: DataFrame  # label, n_docs, n_tokens
    words: DataFrame  # label, token, doc_freq
    stats: list[ClassStat]
    pivot: DataFrame | None = None  # stored (token, df_0 .. df_{K-1}), when available
    common: DataFrame | None = None  # the words of the pivot that very many messages hold, when stored apart

    @property
    def labels(self) -> list[int]:
        return [s.label for s in self.stats]

    @property
    def n_messages(self) -> int:
        return sum(s.n_docs for s in self.stats)

    @property
    def n_classes(self) -> int:
        return len(self.stats)

    @property
    def n_tokens(self) -> int:
        return sum(s.n_tokens for s in self.stats)

    def priors(self) -> DataFrame:
        """``(label, prior)`` with prior = n_k / N."""
        return self.classes.select(
            "label", (F.col("n_docs") / F.lit(float(self.n_messages))).alias("prior")
        )

    def likelihoods(self) -> DataFrame:
        """``(label, token, likelihood)`` with likelihood = df / n_k for words seen in the class."""
        return self.words.join(F.broadcast(self.classes.select("label", "n_docs")), "label").select(
            "label", "token", (F.col("doc_freq") / F.col("n_docs")).alias("likelihood")
        )

    def smoothed_params(self) -> DataFrame:
        """``(label, token, prior, likelihood)`` for every class and vocabulary word.

        prior = (n_k + 1) / (N + K); likelihood = (df + 1) / (n_k + 2), so a word
        absent from the class gets 1 / (n_k + 2). Each vocabulary row of the
        per-word pivot is expanded into its K class rows in place (the class
        counts are collected literals), so no join is needed.
        """
        n, k = float(self.n_messages), float(self.n_classes)
        per_class = F.array(
            *[
                F.struct(
                    F.lit(s.label).cast("long").alias("label"),
                    F.lit((s.n_docs + 1) / (n + k)).alias("prior"),
                    ((F.coalesce(F.col(f"df_{i}"), F.lit(0)) + 1) / F.lit(float(s.n_docs + 2))).alias("likelihood"),
                )
                for i, s in enumerate(self.stats)
            ]
        )
        return self.pivot_by_token().select("token", F.inline(per_class)).select(
            "label", "token", "prior", "likelihood"
        )

    def pivot_by_token(self) -> DataFrame:
        """``(token, df_0, .., df_{K-1})``: one row per vocabulary word, nulls for misses."""
        if self.pivot is not None:
            return self.pivot
        return self.words.groupBy("token").agg(
            *[
                F.sum(F.when(F.col("label") == F.lit(s.label), F.col("doc_freq"))).alias(f"df_{i}")
                for i, s in enumerate(self.stats)
            ]
        )


def train(train_messages: DataFrame, labels: tuple[int, ...] = ()) -> NaiveBayesModel:
    """Count model from ``(msg_id, label, tokens)`` with one row per message.

    Classes named in ``labels`` are part of the model even if no message has them.

    The texts are read once: all tables of the model derive from stored counts per class and word.
    """
    return from_counts(store_word_counts(train_messages, repeats=False), labels)


def from_counts(counts: DataFrame, labels: tuple[int, ...] = ()) -> NaiveBayesModel:
    """Model from stored word counts without repeats, see :func:`kestrel.operators.text_counts.word_counts`."""
    classes = counts.where("token IS NULL").select("label", F.col("n").alias("n_docs"), "n_tokens")
    words = counts.where("token IS NOT NULL").select("label", "token", F.col("n").alias("doc_freq"))
    found = {int(r["label"]): ClassStat(int(r["label"]), int(r["n_docs"]), int(r["n_tokens"])) for r in classes.collect()}
    stats = [found.get(label, ClassStat(label, 0, 0)) for label in sorted({*found, *labels})]
    return NaiveBayesModel(classes=classes, words=words, stats=stats, pivot=None if stats else words.select("token"))


def from_tables(classes: DataFrame, words: DataFrame) -> NaiveBayesModel:
    """Model from stored class ``(label, n_docs, n_tokens)`` and word ``(label, token, doc_freq)`` tables."""
    stats = sorted(
        (ClassStat(int(r["label"]), int(r["n_docs"]), int(r["n_tokens"])) for r in classes.collect()),
        key=lambda s: s.label,
    )
    return NaiveBayesModel(classes=classes, words=words, stats=stats)


def _ln(x: float) -> float:
    return math.log(x) if x > 0 else float("nan")


def with_word_counts(words: DataFrame, model: NaiveBayesModel, msg_id: str = "msg_id") -> DataFrame:
    """Add the model's ``df_0 .. df_{K-1}`` to rows with a ``token``; nulls for unknown words.

    A stored model's table lies in buckets by word, so that only the rows of ``words`` are
    shuffled. Common words would pile up in their buckets. They are looked up in a small
    broadcast table first, and then go to the bucket of a text that is no word.
    """
    if model.common is None:
        return words.join(model.pivot_by_token(), "token", "left")
    counts = [f"df_{i}" for i in range(model.n_classes)]
    common = model.common.select("token", F.lit(True).alias("_common"), *[F.col(c).alias(f"_{c}") for c in counts])
    known = words.join(F.broadcast(common), "token", "left")
    # A word holds no space, so a key that begins with one matches nothing.
    key = F.when(F.col("_common"), F.concat(F.lit(" "), F.col(msg_id).cast("string"))).otherwise(F.col("token"))
    looked_up = known.withColumn("_key", key).join(model.pivot_by_token().withColumnRenamed("token", "_key"), "_key", "left")
    return looked_up.select(*words.columns, *[F.coalesce(f"_{c}", c).alias(c) for c in counts])


def score_wide(messages: DataFrame, model: NaiveBayesModel, variants=VARIANTS) -> DataFrame:
    """Per message, one log-score column per variant and class: ``{variant}_{i}``.

    ``messages`` has one row per ``msg_id`` and a ``tokens`` column; every other
    column except ``text`` is carried through unchanged.
    """
    if not model.stats:
        raise ValueError("the model has no classes: no labelled training messages")
    keep = [c for c in messages.columns if c not in ("tokens", "text")]
    # Sizes are taken before words become rows, or each row would hold the whole array.
    sized = messages.select(*keep, F.size("tokens").alias("_m"), "tokens")
    words = sized.select(*keep, "_m", F.explode_outer("tokens").alias("token"))
    scored = with_word_counts(words, model).groupBy(*keep, "_m").agg(
        *[
            agg
            for i, s in enumerate(model.stats)
            for agg in (
                F.count_if(F.col(f"df_{i}") > 0).alias(f"hit_occ_{i}"),
                F.sum(F.log(F.col(f"df_{i}") / F.lit(float(max(s.n_docs, 1))))).alias(f"plain_sum_{i}"),
                F.sum(F.log((F.col(f"df_{i}") + 1) / F.lit(float(s.n_docs + 2)))).alias(f"smooth_sum_{i}"),
            )
        ]
    )

    n, k, t = float(model.n_messages), float(model.n_classes), float(model.n_tokens)
    out = []
    for i, s in enumerate(model.stats):
        hit_occ = F.coalesce(F.col(f"hit_occ_{i}"), F.lit(0))
        plain_sum = F.coalesce(F.col(f"plain_sum_{i}"), F.lit(0.0))
        smooth_sum = F.coalesce(F.col(f"smooth_sum_{i}"), F.lit(0.0))
        # Every occurrence was seen in the class exactly when every distinct word was.
        all_seen = hit_occ == F.col("_m")
        plain = F.when(all_seen, F.lit(_ln(s.n_docs / n)) + plain_sum)
        if "plain" in variants:
            out.append(plain.alias(f"plain_{i}"))
        if "token_prior" in variants:
            tp = F.lit(None).cast("double") if t == 0 else F.when(all_seen, F.lit(_ln(s.n_docs / t)) + plain_sum)
            out.append(tp.alias(f"token_prior_{i}"))
        if "smoothed" in variants:
            misses = (F.col("_m") - hit_occ).cast("double")
            smoothed = F.lit(_ln((s.n_docs + 1) / (n + k))) + smooth_sum - misses * F.lit(_ln(s.n_docs + 2.0))
            out.append(smoothed.alias(f"smoothed_{i}"))
    return scored.select(*keep, *out)


def _choice_key(score: Column, label: int) -> Column:
    # Smallest key wins: highest score rounded to 9 decimals, then lowest label;
    # a zero score (null log) ranks below every finite score.
    rounded = F.coalesce(-F.round(score, TIE_DECIMALS), F.lit(float("inf")))
    return F.struct(rounded.alias("key"), F.lit(label).cast("long").alias("label"), score.alias("score"))


def best_choice(scores: list[Column], labels: list[int]) -> Column:
    """Struct of the winning class's ``label`` and ``score``, ties to the lowest label."""
    keys = [_choice_key(score, label) for score, label in zip(scores, labels)]
    return keys[0] if len(keys) == 1 else F.least(*keys)


def best_label(scores: list[Column], labels: list[int]) -> Column:
    """The class with the highest score, ties to the lowest label; a null score is the lowest."""
    return best_choice(scores, labels).getField("label")


def _best(model: NaiveBayesModel, variant: str) -> Column:
    return best_choice([F.col(f"{variant}_{i}") for i in range(model.n_classes)], model.labels)


def predicted_label(model: NaiveBayesModel, variant: str) -> Column:
    """The winning class of a :func:`score_wide` row, ties to the lowest label."""
    return _best(model, variant).getField("label")


def predict(wide: DataFrame, model: NaiveBayesModel, variant: str, keep: list[str] | None = None) -> DataFrame:
    """``(msg_id, *keep, prediction, log_score)`` from :func:`score_wide` output."""
    best = _best(model, variant)
    return wide.select(
        "msg_id",
        *(keep or []),
        best.getField("label").alias("prediction"),
        best.getField("score").alias("log_score"),
    )


def scores_long(wide: DataFrame, model: NaiveBayesModel, variant: str) -> DataFrame:
    """``(msg_id, label, log_score)``: one row per message and class."""
    pairs = F.array(
        *[
            F.struct(F.lit(s.label).cast("long").alias("label"), F.col(f"{variant}_{i}").alias("log_score"))
            for i, s in enumerate(model.stats)
        ]
    )
    return wide.select("msg_id", F.inline(pairs))


def single_text_scores(query_tokens: list[str], model: NaiveBayesModel, variant: str) -> list[tuple[int, float | None]]:
    """Log score per class for one caller-given text (tokens already split).

    Only the model rows of the text's own words are fetched from the cluster.
    """
    from collections import Counter

    counts = Counter(query_tokens)
    rows = []
    if counts:
        rows = (
            model.words.where(F.col("token").isin(list(counts)))
            .select("label", "token", "doc_freq")
            .collect()
        )
    df = {(int(r["label"]), r["token"]): int(r["doc_freq"]) for r in rows}
    n, k, t = model.n_messages, model.n_classes, model.n_tokens
    out = []
    for s in model.stats:
        if variant == "smoothed":
            total = math.log((s.n_docs + 1) / (n + k))
            for w, c in counts.items():
                total += c * math.log((df.get((s.label, w), 0) + 1) / (s.n_docs + 2))
            out.append((s.label, total))
            continue
        denominator = n if variant == "plain" else t
        if denominator == 0 or any(df.get((s.label, w), 0) == 0 for w in counts):
            out.append((s.label, None))
            continue
        total = math.log(s.n_docs / denominator)
        for w, c in counts.items():
            total += c * math.log(df[(s.label, w)] / s.n_docs)
        out.append((s.label, total))
    return out
