"""Words that give an entity away, on made-up texts and addresses."""

import random

from kestrel.llm import personal_data


def masked_words(spark, texts):
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {s["value"] for r in found.collect() for s in r["terms"]}


def words(seed, n, most=400):
    """Made-up words, the first ones far more common than the last."""
    rng = random.Random(seed)
    return " ".join(f"w{int(most ** rng.random())}" for _ in range(n))


def test_an_address_in_a_third_of_the_texts_discloses_no_ordinary_word(spark):
    texts = [f"{words(i, 40)} {'write to desk@example.org' if i % 3 == 0 else 'write to us'} {words(-i - 1, 40)}" for i in range(600)]
    texts += [f"{words(1000 + i, 9)} zyxo has zyx@example.org" for i in range(8)] + [texts[0]] * 300
    assert masked_words(spark, texts) == {"zyxo", "has"}


def test_a_greeting_far_from_the_address_discloses_it(spark):
    texts = [f"Dear Zyxopolous, {words(i, 60)} <zyx@example.org>, {words(-i - 1, 3)}" for i in range(8)]
    texts += [f"Dear reader, {words(100 + i, 60)}" for i in range(60)]
    assert masked_words(spark, texts) == {"Zyxopolous,"}
