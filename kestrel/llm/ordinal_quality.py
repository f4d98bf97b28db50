"""Quality classifier: ordinal regression on graded ratings.

Grades have an order but no distances. A cumulative-link model gives every text one score, a
weighted sum over hashed words, and places ordered thresholds on it: the chance of a grade
above k is the logistic function of the score minus the k-th threshold. All grades share the
weights, so few ratings go a long way. Expected grade and tail probability select texts.

The model is fitted on a bounded sample of the rated documents and applied to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.words import hashes_of, words_of

#: Buckets of hashed words.
BUCKETS = 1 << 16
#: Most rated documents that a fit uses, the ones whose ids hash lowest.
MOST_RATED = 10_000


@dataclass(frozen=True)
class OrdinalModel:
    """Weight of each bucket, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def features(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words and their values, which have length 1 together."""
    buckets, counts = np.unique(np.asarray(hashes, dtype=np.int64) & (BUCKETS - 1), return_counts=True)
    values = 1 + np.log(counts)
    return buckets.astype(np.int32), (values / max(1e-12, np.sqrt(values @ values))).astype(np.float32)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rounds: int = 300, rate: float = 0.1, decay: float = 1e-5, n_grades: int = 2) -> OrdinalModel:
    """Maximum-likelihood fit by gradient steps (Adam) over all texts.

    ``grades`` are 0, 1, ...; there are at least ``n_grades`` of them, even if no text has the
    highest ones. Without texts, every threshold is even.
    """
    top = int(grades.max(initial=n_grades - 1))
    shares = np.array([np.clip((grades > k).mean() if len(grades) else 0.5, 0.01, 0.99) for k in range(top)])
    levels = -np.log(shares / (1 - shares))
    if not len(grades):
        return OrdinalModel(np.zeros(BUCKETS), levels)
    sizes = np.array([len(b) for b, _ in texts])
    buckets, values = np.concatenate([b for b, _ in texts]), np.concatenate([v for _, v in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    # thresholds are the first one and the logarithms of the steps up from it
    params = np.concatenate([np.zeros(BUCKETS), levels[:1], np.log(np.maximum(np.diff(levels), 0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    unpack = lambda p: p[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(p[BUCKETS + 1 :]))])
    for step in range(1, rounds + 1):
        model = OrdinalModel(params[:BUCKETS], unpack(params))
        above = model.tails(np.bincount(row, values * params[buckets], len(texts)))
        edges = np.hstack([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))])
        slopes = edges * (1 - edges)
        at = np.arange(len(texts))
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        of_score = -(slopes[at, grades] - slopes[at, grades + 1]) / chance / len(texts)
        of_level = np.zeros(top + 2)
        np.add.at(of_level, grades, slopes[at, grades] / chance / len(texts))
        np.add.at(of_level, grades + 1, -slopes[at, grades + 1] / chance / len(texts))
        of_level = of_level[1:-1]
        of_steps = np.cumsum(of_level[::-1])[::-1][1:] * np.exp(params[BUCKETS + 1 :])
        gradient = np.concatenate([np.bincount(buckets, values * of_score[row], BUCKETS) + decay * params[:BUCKETS], [of_level.sum()], of_steps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(params[:BUCKETS], unpack(params))


def train(docs: DataFrame, ratings: DataFrame, most_rated: int = MOST_RATED, n_grades: int = 2) -> OrdinalModel:
    """Fit on documents with a grade.

    ``docs`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and ``grade``; ratings
    with a null are left out. At most ``most_rated`` of them are used. The scale has
    ``n_grades`` grades or more.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    sample = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most_rated))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                buckets, values = zip(*map(features, part["hashes"]))
                yield pd.DataFrame({"grade": part["grade"].array, "buckets": buckets, "values": values})

    words = hashes_of(words_of(F.col("text"))).alias("hashes")
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("grade", words).mapInPandas(reduce, "grade int, buckets array<int>, values array<float>").collect()
    texts = [(np.array(r["buckets"], dtype=np.int32), np.array(r["values"], dtype=np.float32)) for r in rows]
    return fit(texts, np.array([r["grade"] for r in rows], dtype=np.int64), n_grades=n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """Expected grade of every document, and whether it is selected.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows stay.
    Returns ``doc_id, expected_grade, tail_probability`` (of ``least_grade`` or more) and
    ``kept``. Null and empty texts have no words and get the grade of an average text.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.array([values @ model.weights[buckets] for buckets, values in map(features, batch)], dtype=float)
            tails = model.tails(sums)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, least_grade - 1]})

    graded = F.pandas_udf(score, "expected_grade double, tail_probability double")(hashes_of(words_of(F.col("text"))))
    return docs.select("doc_id", graded.alias("graded")).select("doc_id", "graded.*").withColumn("kept", F.col("tail_probability") >= least_chance)
