"""The trie of conversations against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm.prefix_trie import build_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Node rows of ``{conv_id: [(role, text), ..]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, ids in members.items():
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        leaves = sum(not children[n] for n in below(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, digest))
    return rows


@pytest.mark.parametrize("most_counters", [2**26, 8])
def test_equals_plain_trie(spark, most_counters):
    # Made-up turns from few words, so that many conversations begin alike. A sketch of eight
    # counters takes every prefix for shared.
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "a b", "", "c  d e"])) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for c in range(-5, 120)}
    conversations |= {200 + c: [("user", "same")] * 4 for c in range(60)} | {300: [("user", f"t {i}") for i in range(50)]}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = build_trie(spark.createDataFrame(rows, TURNS), ids, most_counters).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_trie(conversations)


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], TURNS)).count() == 0
