"""The index of benchmark fingerprints: what it finds, and what it leaves out."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontamination as dc


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def test_items_match_a_search_of_all_windows(spark):
    """Made-up texts: changed items, items that repeat a phrase, two items alike, and odd ids."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [[word() for _ in range(rng.choice((30, 31, 60, 90)))] for _ in range(40)]
    items += [items[0][:10] * 4, items[1], [word() for _ in range(5)]]
    docs = []
    for i in range(240):
        item = list(items[i % len(items)])
        for _ in range(i // 60):
            place = rng.randrange(len(item))
            item[place : place + rng.randrange(2)] = [word()]
        docs.append([word() for _ in range(rng.randrange(40))] + item + [word() for _ in range(rng.randrange(40))])
    item_rows = [(None if i == 3 else i, " ".join(w), "x") for i, w in enumerate(items)]
    expected = {}
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            of_item = shingles(item)
            if shingles(text).keys() & of_item.keys():
                best = max(similarity(shingles(text[s : s + len(item)]), of_item) for s in range(max(1, len(text) - len(item) + 1)))
                if best >= 0.8:
                    expected[d, None if i == 3 else i] = best
    found = dc.find_items(
        spark.createDataFrame([(d, " ".join(w), 0) for d, w in enumerate(docs)], "doc_id long, text string, n int"),
        spark.createDataFrame(item_rows + item_rows[:5], "item_id long, text string, doc_id string"),
    ).collect()
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found}
    assert len(found) == len(got) and got.keys() <= expected.keys()
    assert len(got) >= 0.98 * len(expected) > 100
    assert all(got[pair] == pytest.approx(expected[pair]) for pair in got)


def test_few_unrelated_prints_share_a_block_and_no_near_one_is_missed(spark):
    rng = random.Random(6)
    draw = lambda: [rng.getrandbits(dc.WIDTH) for _ in range(dc.BLOCKS)]
    rows = []
    for _ in range(300):
        a, b, near = draw(), draw(), None
        near = list(a)
        for bit in rng.sample(range(dc.BLOCKS * dc.WIDTH), dc.RADIUS):
            near[bit // dc.WIDTH] ^= 1 << bit % dc.WIDTH
        rows.append((7, a, b, near))
    own = lambda c: F.transform(c, lambda value, block: dc._lookup_key(F.col("n"), block, value))
    looked_up = dc.near_blocks(F.col("n"), F.col("a"))
    got = spark.createDataFrame(rows, "n int, a array<int>, b array<int>, near array<int>").select(
        F.arrays_overlap(looked_up, own("b")).alias("unrelated"), F.arrays_overlap(looked_up, own("near")).alias("near"), dc.distance(F.col("a"), F.col("near")).alias("bits")
    ).collect()
    assert all(r["near"] and r["bits"] == dc.RADIUS for r in got)
    assert sum(r["unrelated"] for r in got) < 0.15 * len(got)
