"""Personal data in texts with very many of them, against a plain Python version."""

import random
import re
import time

from kestrel.llm import personal_data

IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")


def plain_spans(text):
    found = [(m.start(), m.end(), m.group()) for m in IP.finditer(text)]
    return [(a, b) for a, b, v in found if all(int(p) <= 255 for p in v.split("."))]


def test_spans_and_masks_of_a_hundred_thousand_addresses(spark):
    rng = random.Random(3)
    # Made-up log lines with a character outside the basic plane, and some numbers that are no address.
    address = lambda: ".".join(str(rng.randrange(280 if rng.random() < 0.05 else 256)) for _ in range(4))
    texts = {n: "".join(f"{address()}{rng.choice([' é ', ' 😀x ', chr(10)])}" for _ in range(n)) for n in (0, 1, 255, 256, 257, 1000, 100_000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    begin = time.monotonic()
    rows = personal_data.find_identifiers(docs).selectExpr("doc_id", "transform(identifiers, s -> struct(s.start, s.end)) AS spans").collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows} == {n: plain_spans(t) for n, t in texts.items()}
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert time.monotonic() - begin < 120
    for n, text in texts.items():
        pieces, at = [], 0
        for a, b in plain_spans(text):
            pieces += [text[at:a], "[IP]"]
            at = b
        assert masked[n] == "".join(pieces) + text[at:]
