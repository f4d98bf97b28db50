"""Corpus jobs on small made-up rows: odd values, brute-force results and round trips."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from kestrel.llm import chat_windows, decontamination, main_text, ngram_join, ordinal_quality, personal_data, piece_bpe, quality_rules, repeated_passages

DOCS = "doc_id long, text string, lang string, words string"


def prose(seed, n):
    """Made-up words that share no run of five with another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, texts and languages, empty and blank texts, repeated rows, a clashing column name."""
    long = prose(1, 30_000)
    rows = [(None, "a b", None, "x"), (1, None, "en", None), (2, "", "en", "x"), (3, " \n\t", "xx", "x"), (4, "word", "en", "x"), (4, "word", "en", "x"), (5, long, "de", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_odd_documents_keep_their_rows(odd_docs):
    jobs = {
        "links": ngram_join.link_documents(odd_docs),
        "grades": ordinal_quality.grade_documents(odd_docs, ordinal_quality.fit([], np.zeros(0, dtype=np.int64))),
        "spans": personal_data.find_personal_data(odd_docs),
        "profiles": quality_rules.profile_documents(odd_docs),
        "masked": personal_data.mask_personal_data(odd_docs),
    }
    assert {name: job.count() for name, job in jobs.items()} == dict.fromkeys(jobs, odd_docs.count())
    assert jobs["masked"].columns == odd_docs.columns


def test_empty_tables(spark, odd_docs):
    none = odd_docs.where("false")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    for job in (
        ngram_join.link_documents(none), personal_data.mask_personal_data(none), quality_rules.keep_good_documents(none),
        repeated_passages.find_repeated_passages(none), decontamination.find_items(none, items), decontamination.find_items(odd_docs, items.where("false")),
    ):
        assert job.count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = prose(7, 120).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:60] + ["new"] + base[61:]), " ".join(base[:70]), prose(8, 120), prose(9, 3), prose(9, 3)]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    links = [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    rows = ngram_join.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in rows} == dict(enumerate(links))
    assert {r["doc_id"]: r["class_id"] for r in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5}


def test_benchmark_items_are_found_inside_documents(spark):
    item = prose(11, 40)
    changed = item.split()
    changed[20] = "other"
    docs = spark.createDataFrame([(1, f"{prose(12, 90)} {item} {prose(13, 90)}"), (2, prose(14, 200)), (3, " ".join(changed[:21] + changed[21:])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_items(docs, items).collect()}
    assert found.pop((1, 5)) == 1.0
    assert set(found) <= {(3, 5)}


def test_personal_data_is_masked(spark):
    # made up: no such person, card or address
    text = "mail jo@example.org or +49 (30) 1234-5678, card 4111 1111 1111 1111, host 10.0.0.7 and 999.1.1.1 é"
    (row,) = personal_data.mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row["text"] == "mail [EMAIL] or [PHONE], card [CARD], host [IP] and 999.1.1.1 é"


def test_words_that_give_an_entity_away(spark):
    # made up: one address that always stands beside the same rare name
    rows = [(i, f"{prose(i, 4)} zyxo wrote to zyx@example.org {prose(i + 50, 4)}") for i in range(8)]
    rows += [(100 + i, f"{prose(i + 200, 5)} wrote to u{i}@example.org") for i in range(30)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    words = {s["value"] for r in found.collect() for s in r["terms"]}
    assert "zyxo" in words and "wrote" not in words


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = piece_bpe.default_model_path()
    model = SentencePieceProcessor(model_file=path)
    texts = ["", "  two  spaces ", "naïve ▁ 漢字 🙂\n\ttab", "a" * 3000, prose(3, 400)]
    rows = piece_bpe.round_trip_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for row in rows:
        ids = model.encode(texts[row["doc_id"]], add_bos=True, add_eos=True)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(model.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("window,history", [(1, 0), (12, 5), (30, 10), (10_000, 100)])
def test_chat_windows_lose_and_repeat_nothing(window, history):
    rng = random.Random(window)
    # made-up turns, some with control strings
    bits = ["### ", "</turn>\n", "\\", ":", "#", "ok ", "### user: ", "\n"]
    turns = [{"role": "system", "text": "be kind", "n_tokens": 2}]
    turns += [{"role": ("user", "assistant")[i % 2], "text": "".join(rng.choices(bits, k=rng.randint(0, 6))), "n_tokens": rng.randint(0, 9)} for i in range(60)]
    windows = list(chat_windows.windows_of(turns, chat_windows.Budget(window, history)))
    read = [t for w in windows for t in chat_windows.read_turns(w["text"], w["n_repeated"])]
    assert read == [(t["role"], t["text"]) for t in turns]
    learned = "".join(chat_windows.unescape(w["text"][s["start"] : s["end"]]) for w in windows for s in w["loss"])
    assert learned == "".join(t["text"] for t in turns if t["role"] == "assistant")
    assert all(chat_windows.read_turns(w["text"])[0] == ("system", "be kind") for w in windows)
    if window > 11:
        assert max(w["n_tokens"] for w in windows) <= window


def test_chat_rows_with_nulls(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "x"), (1, 1, "assistant", "x"), (None, None, None, None)]
    found = chat_windows.conversation_digests(chat_windows.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in found.collect()} == {1: (3, 2), None: (1, 0)}


def test_shared_passages_are_found_despite_shifts(spark):
    passage = prose(21, 60)
    rows = [(1, f"{prose(22, 80)} {passage} {prose(23, 80)}"), (2, f"x{prose(24, 33)} {passage}"), (3, prose(25, 300)), (4, None), (5, "é")]
    found = {r["doc_id"]: r for r in repeated_passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 2}
    assert found[1]["removed_chars"] == 0 < found[2]["removed_chars"]
    for row in found.values():
        for span in row["passages"]:
            assert rows[row["doc_id"] - 1][1][span["start"] : span["end"]] in passage


def test_cut_places_follow_the_rolling_hash():
    text = np.frombuffer(prose(5, 200).encode("utf-32-le"), dtype=np.uint32)
    tail = set((len(text) - repeated_passages.cuts(text)).tolist())
    shifted = set((len(text) + 3 - repeated_passages.cuts(np.concatenate([[65, 66, 67], text]).astype(np.uint32))).tolist())
    assert {t for t in tail if t < len(text) - 60} == {t for t in shifted if t < len(text) - 60}


def test_minimum_cut_equals_trying_all_labels():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(i, i + 1, rng.uniform(0, 2)) for i in range(n - 1)] + [(0, n - 1, 0.7)] * (n > 2)
        cost = lambda kept: sum(abs(s) for s, k in zip(scores, kept) if k != (s > 0)) + sum(c for a, b, c in ties if kept[a] != kept[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(scores, ties)) == pytest.approx(best)


def test_article_is_told_from_the_rest(spark):
    html = (
        "<html><body><div class='cookie-notice'>We use cookies</div><header>Site</header><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>First  <b>bold</b>\nline<p>x<script>var p='</p>'</script></article><section id=comments><p>" + "Nice article! " * 30 + "</p></section><footer>&copy; me</footer>"
    )
    rows = main_text.extract_main_text(spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")).collect()
    assert [r["text"] for r in rows] == ["A & B\nFirst bold line\nx", "", ""]


def test_grades_of_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    graded = labels.selectExpr("doc_id", "CASE WHEN toxic = 1 THEN 0 ELSE 1 + quality END AS grade", "pmod(xxhash64(doc_id), 4) = 0 AS held_out")
    model = ordinal_quality.train(docs, graded.where("NOT held_out"))
    assert (np.diff(model.thresholds) > 0).all()
    rows = ordinal_quality.grade_documents(docs, model, least_grade=2).join(graded.where("held_out"), "doc_id").collect()
    assert np.mean([r["kept"] == (r["grade"] == 2) for r in rows]) > 0.85
