import random

from kestrel.functions.text import tokens

# Every character Python's str.split() treats as white space, a zero-width
# space (not white space) and ordinary text; strings are made up for the test.
POOL = ["a", "B", "é", "é", "!", "...", "​", " ", "\t", "\n", "\x0b", "\x0c", "\r",
        "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", " ", " ", " ", " ",
        " ", " ", " ", " ", "　"]


def _split_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return {r["i"]: r["tok"] for r in df.select("i", tokens("t").alias("tok")).collect()}


def test_edge_cases(spark):
    got = _split_all(spark, ["", "  ", " A  a\n! ", None, "x​y"])
    assert got == {0: [], 1: [], 2: ["A", "a", "!"], 3: [], 4: ["x​y"]}


def test_matches_python_split(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(POOL) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    got = _split_all(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == t.split(), repr(t)
