"""Jobs on inputs that leave little to learn from, or little to merge."""

import random

import sentencepiece

from kestrel.llm import ordinal_quality, piece_bpe, quality_rules, repeated_passages


def test_single_words_are_encoded_like_the_library():
    path = piece_bpe.default_model_path()
    model = piece_bpe.PieceModel(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for word in ("the", "ok", "a", "hello world", " ", "", "é", "the the", "###", "中"):
        for first in ([], ["the"]):
            encoder = piece_bpe.PieceEncoder(model)
            encoder.encode(first)
            assert encoder.encode([word])[0].tolist() == library.encode(word, add_bos=True, add_eos=True), word


def test_grades_without_a_good_label(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (3, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, 1), (2, 0)]):
        model = ordinal_quality.train(docs, spark.createDataFrame(labels, "doc_id long, grade int"), n_grades=3)
        assert len(model.thresholds) == 2
        assert ordinal_quality.grade_documents(docs, model, least_grade=2).count() == 3


def letters(seed, alphabet, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_languages_are_held_against_themselves(spark):
    # Made-up words: many texts in a script without capitals, few in one with capitals, and a rare language.
    rows = [(i, letters(i, "ابتثجحخد"), "ar") for i in range(150)] + [(200 + i, letters(i, "абвгдежз"), "ru") for i in range(60)]
    rows += [(300 + i, letters(i, "αβγδεζηθ"), "el") for i in range(3)] + [(400, letters(1, "abcdefg"), None)]
    junk = [(500 + i, " ".join(f"{i}{k}*+~" for k in range(80)), "ru") for i in range(5)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, _ in rows}


def test_scattered_pieces_are_no_passage(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    pieces = [prose(70) for _ in range(12)]
    whole = prose(400)
    rows = [(0, "".join(pieces))] + [(i + 1, prose(150) + piece + prose(150)) for i, piece in enumerate(pieces)]
    rows += [(20, prose(90) + whole + prose(31)), (21, prose(7) + whole), (22, prose(120)), (23, None)] + [(30, pieces[0] + pieces[1]), (31, pieces[0] + pieces[1])]
    found = {r["doc_id"]: r for r in repeated_passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {20, 21, 30, 31} - {0} <= set(found) <= {0, 20, 21, 30, 31}
    for row in found.values():
        text = dict(rows)[row["doc_id"]]
        for span in row["passages"]:
            assert any(text[span["start"] : span["end"]] in other for i, other in rows if other and i != row["doc_id"])
    assert found[20]["removed_chars"] == 0 and found[21]["removed_chars"] > 250
