"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from kestrel.llm.near_vectors import learn_codes, link_vectors, unit

VECTORS = "vec_id long, embedding array<double>, label string"


def all_pairs(rows, least=0.95):
    """Links and smallest reachable id of ``{vec_id: vector}`` by brute force."""
    ids = sorted(rows)
    usable = {i for i in ids if rows[i] is not None and None not in rows[i] and np.isfinite(rows[i]).all() and np.any(rows[i])}
    links = {i: [j for j in usable - {i} if i in usable and len(rows[i]) == len(rows[j]) and np.dot(*unit(np.array([rows[i], rows[j]]))) >= least] for i in ids}
    component = {}
    for i in ids:
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in component:
                component[at] = i
                todo += links[at]
    return {i: (len(links[i]), component[i], component[i] == i) for i in ids}


@pytest.fixture(scope="module")
def made_up():
    """Single vectors, close groups, a chain, copies, and rows without a direction."""
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(150, 24))
    close = [plain[k] + 0.06 * rng.normal(size=24) for k in range(5) for _ in range(3 + 12 * (k == 0))]
    step = [plain[9] * np.cos(a) + plain[10] * np.sin(a) for a in np.arange(1, 9) * 0.2]
    odd = [None, [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [1.0] * 23 + [float("inf")], [1.0], [2.0], []]
    vectors = [*map(list, [*plain, *close, *step, *[plain[20]] * 30, 3 * plain[20]]), *odd]
    return {int(i) * 3: None if v is None else [None if x is None else float(x) for x in v] for i, v in zip(rng.permutation(len(vectors)), vectors)}


@pytest.mark.parametrize("block", [4096, 5])
def test_links_equal_all_pairs(spark, made_up, block):
    rows = [(i, v, "x") for i, v in made_up.items()]
    rows += [rows[0], (None, [1.0] * 24, None)]
    got = link_vectors(spark.createDataFrame(rows, VECTORS), block=block).collect()
    assert len(got) == len(made_up)
    assert {r[0]: tuple(r[1:]) for r in got} == all_pairs(made_up)


def test_links_at_the_limit_are_met():
    rng = np.random.default_rng(4)
    ours, noise = unit(rng.normal(size=(4000, 32))), rng.normal(size=(4000, 32))
    theirs = 0.95 * ours + np.sqrt(1 - 0.95**2) * unit(noise - (noise * ours).sum(axis=1, keepdims=True) * ours)
    codes = learn_codes(ours[:1000], 100_000, 0.95)
    ours, theirs = codes.keys(ours), codes.keys(theirs)
    met = np.logical_or.reduce([ours[:, a] == theirs[:, b] for a in range(ours.shape[1]) for b in (a, a ^ 1)])
    assert met.mean() >= 0.94


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], VECTORS)).count() == 0
