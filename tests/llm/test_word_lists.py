"""Texts that use the common words of their language too rarely."""

import random

from kestrel.llm import quality_rules


def sentence_words(seed, n, common=0.4):
    """Made-up English: common words, the first ones more often, among rare ones."""
    rng = random.Random(seed)
    known = quality_rules.COMMON_WORDS["en"]
    rare = lambda: "".join(rng.choices("abcdefghij", k=6))
    return " ".join(rng.choices(known, weights=[1 / (i + 1) for i in range(len(known))])[0] if rng.random() < common else rare() for _ in range(n))


def test_short_word_lists_are_rejected(spark):
    rows = [(i, sentence_words(i, 50 + i % 100), "en") for i in range(200)]
    rows += [(1000 + i, sentence_words(1000 + i, 55 + i, common=0), "en") for i in range(20)]
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not {i for i in kept if i >= 1000}
    assert len(kept) >= 196


def test_one_source_of_junk_does_not_set_the_reference(spark):
    rows = [(i, sentence_words(i, 150), "en", f"site{i % 9}") for i in range(180)]
    rows += [(1000 + i, sentence_words(1000 + i % 60, 150, common=0), "en", "junk") for i in range(240)]
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(180))
