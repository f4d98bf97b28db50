"""Hard negatives against plain loops over all pairs, and the recursive product."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm.hard_negatives import mine_hard_negatives, multiply

VECTORS = "vec_id long, embedding array<double>, label int, note string"


def plain_negatives(rows):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = set()
    for a, (ours, label) in whole.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(ours, theirs)), i) for i, (theirs, _) in whole.items())
        for score, p in [(s, i) for s, i in ranked if i != a and whole[i][1] == label][:5]:
            allowed = [(s, i) for s, i in ranked if whole[i][1] != label and -30 * score <= -100 * s <= -90 * score]
            found |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(allowed[:10], 1)}
    return found


@pytest.mark.parametrize("cell", [8192, 40])
def test_equals_plain_loops(spark, cell):
    rng = np.random.default_rng(1)
    # Few different components make many ties.
    rows = [(i, [float(x) / 4 for x in rng.integers(-2, 4, 40)], int(rng.integers(0, 4)), "x") for i in range(200)]
    rows += [(200, None, 1, None), (201, [1.0] * 40, None, None), (202, [None] * 40, 1, None), (203, [float("nan")] * 40, 1, None), (210, [0.5] * 40, 9, None), (None, [1.0] * 40, 1, None)]
    got = mine_hard_negatives(spark.createDataFrame([*rows, rows[0], rows[10]], VECTORS), F.col("vec_id") % 10 == 0, cell=cell).collect()
    expected = plain_negatives(rows)
    assert len(got) == len(expected) > 0
    assert set(map(tuple, got)) == expected


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (64, 128, 33), (200, 99, 101)])
def test_recursive_product_is_exact(shape):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(2**28), 2**28, shape[:2]), rng.integers(-(2**28), 2**28, shape[1:])
    assert (multiply(a, b) == a @ b).all()


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0
