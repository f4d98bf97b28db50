"""Hard negatives: vectors of another label that score close to an anchor's own positives.

Components are scaled to integers, so scores are exact and ties are real ties. Anchors and
candidates are dealt to a grid of cells of bounded size. A cell multiplies its two matrices
by Strassen's recursion, which needs seven products of halves where eight are usual. Integer
additions are exact, modulo 2^64 even in between, so the result is that of a plain product.

Each cell keeps a bounded heap per anchor, and heaps of all cells merge to one. The first pass
finds the positives. They define windows of allowed scores, which the second pass fills.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from kestrel.llm.vectors import is_finite, matrix_of, one_row_per_id
from kestrel.session import checkpoint_dir

#: Vectors along either side of a cell, anchors multiplied at once, and the side at which recursion stops.
CELL, ROWS, LEAF = 8192, 256, 32
LOWEST = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (top, bottom), (upper, lower) = np.split(a, 2), np.split(b, 2)
    (a11, a12), (a21, a22) = np.split(top, 2, axis=1), np.split(bottom, 2, axis=1)
    (b11, b12), (b21, b22) = np.split(upper, 2, axis=1), np.split(lower, 2, axis=1)
    both, left, right = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    down, wide = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    out = np.empty((a.shape[0], b.shape[1]), np.int64)
    half, middle = len(a11), b11.shape[1]
    out[:half, :middle] = both + down - wide + multiply(a12 - a22, b21 + b22)
    out[:half, middle:] = right + wide
    out[half:, :middle] = left + down
    out[half:, middle:] = both - left + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``n`` highest allowed scores of each row, or of all if fewer; the first of equal ones."""
    if scores.shape[1] > n:
        held = np.where(allowed, scores, LOWEST)
        least = np.partition(held, -n, axis=1)[:, -n, None]
        above, level = held > least, allowed & (held == least)
        allowed = above | (level & (level.cumsum(axis=1) <= n - above.sum(axis=1, keepdims=True)))
    return np.nonzero(allowed)


def _integers(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    return np.floor(scale * matrix_of(vectors.combine_chunks())).astype(np.int64)


def _scores(anchors: pa.Table, candidates: pa.Table, scale: float) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Scores of some anchors at a time with all candidates of the cell."""
    ours, theirs = _integers(anchors["embedding"], scale), _integers(candidates["embedding"], scale)
    width = max(ours.shape[1], theirs.shape[1])
    ours, theirs = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (ours, theirs))
    for at in range(0, len(ours), ROWS):
        yield anchors.slice(at, ROWS), multiply(ours[at : at + ROWS], theirs.T)


def _positives(n: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def positives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
        found = [np.zeros((3, 0), np.int64)]
        for some, scores in _scores(anchors, candidates, scale):
            anchor, label = (some[c].to_numpy()[:, None] for c in ("vec_id", "label"))
            i, j = _best(scores, (label == labels) & (anchor != ids), n)
            found.append(np.stack([anchor[i, 0], ids[j], scores[i, j]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1))))

    return positives


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``scores * percent / 100`` rounded down, without overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _negatives(n: int, window: tuple[int, int], scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def negatives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
        found = [np.zeros((5, 0), np.int64)]
        for some, scores in _scores(anchors, candidates, scale):
            anchor, label = (some[c].to_numpy() for c in ("vec_id", "label"))
            positives = some["positives"].combine_chunks()
            count, first = positives.value_lengths().to_numpy(), np.cumsum(np.r_[0, positives.value_lengths().to_numpy()])
            positive, score = (positives.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
            other = label[:, None] != labels
            for place in range(count.max(initial=0)):
                rows = np.flatnonzero(count > place)
                at = first[rows] + place
                low, high = -_share(-score[at], window[0])[:, None], _share(score[at], window[1])[:, None]
                i, j = _best(scores[rows], other[rows] & (scores[rows] >= low) & (scores[rows] <= high), n)
                found.append(np.stack([anchor[rows[i]], positive[at[i]], score[at[i]], ids[j], scores[rows[i], j]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), np.concatenate(found, axis=1))))

    return negatives


def _dealt(rows: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
    """Give each row its place along one side of the grid, and a copy for each place along the other."""
    copies = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
    return rows.select(*(F.col(c).alias(c) for c in rows.columns), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own), copies)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0, cell: int = CELL,
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``embedding``, an array of numbers;
    other columns are ignored. Each component becomes ``floor(scale * x)``, and a score is the
    inner product of two such vectors. Higher scores come first, then smaller ids.

    An anchor's positives are the first ``n_positives`` other vectors of its label. Negatives of
    an anchor and a positive are the first ``n_negatives`` vectors of other labels that score
    between the percentages ``window`` of the positive's score. Where there are fewer, all are
    taken. Columns: ``anchor_id, positive_id, rank`` (from 1)``, negative_id, positive_score,
    negative_score``.

    Rows without id or label take no part, nor do those with a null or non-finite component or
    one too large for an integer of 62 bits. Of rows that share an id the greatest counts. The
    shorter of two vectors counts as ending in zeros. Scores wrap around beyond 63 bits.
    """
    checkpoint_dir(vectors.sparkSession)
    embedding = F.col("embedding")
    fits = is_finite(embedding) & F.forall(embedding, lambda x: F.abs(x.cast("double") * scale) < 2.0**62)
    rows = one_row_per_id(vectors.select("vec_id", F.col("label").cast("long"), "embedding").where(F.col("label").isNotNull() & fits), "label").checkpoint()
    anchors = rows.where(is_anchor)
    down, across = (max(1, -(-table.count() // cell)) for table in (anchors, rows))
    sides = ("down", "across")
    candidates = _dealt(rows, "across", across, "down", down).groupBy(*sides)

    found = _dealt(anchors, "down", down, "across", across).groupBy(*sides).cogroup(candidates).applyInArrow(
        _positives(n_positives, scale), "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n_positives)
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).checkpoint()

    found = _dealt(anchors.join(listed, "vec_id"), "down", down, "across", across).groupBy(*sides).cogroup(candidates).applyInArrow(
        _negatives(n_negatives, window, scale), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
