"""Personal data: patterns find direct identifiers, co-occurrence finds what gives them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and
check rules. Words can disclose such an entity even after it is masked. For each entity the
texts that mention it and have a word are held against all texts with the word; each different
text counts once, so copies of one text prove nothing. A word whose presence removes most of
the uncertainty about the entity is masked as well, in texts that mention the entity.

Everything is DataFrame expressions; shuffles carry entities, words and counts, not texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.words import words_of
from kestrel.session import checkpoint_dir

#: Identifier patterns. Possessive repeats and the looks behind only spare long texts from repeated scans.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Stands for a mention while the words beside it are counted: a code point that no text may use.
MENTION = "\ufdd0"
#: Elements of a part of a long array.
PART = 256
#: Most rows about single texts that are sent to every executor.
MOST_BROADCAST = 100_000


def _is_card(value: Column) -> Column:
    """16 to 19 digits that pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))
    each = F.transform(F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)), lambda c, i: doubled(c.cast("int"), i))
    return F.length(digits).between(16, 19) & (F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0)


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"),
    "card": _is_card,
    "phone": lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15),
}


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """0, then what each value makes of the result before it; for short arrays of integers."""
    last = lambda results: F.coalesce(F.element_at(results, -1), F.lit(0))
    return F.aggregate(values, F.array(F.lit(0)), lambda results, value: F.concat(results, F.array(merge(last(results), F.coalesce(value, F.lit(0))))))


def _with_running(df: DataFrame, values: str, name: str, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Add what ``merge`` makes of all earlier ``values``, for each of them.

    An array cannot grow by one element without being copied. So it is built in short parts,
    and then the parts' own results are carried over, which takes little more than one step for
    each value, however long the array is.
    """
    part = lambda i: F.slice(values, i * PART + 1, F.lit(PART))
    return (
        df.withColumn("parts", F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / PART).cast("int")), lambda i: _running(part(i), merge)))
        .withColumn("carried", _running(F.transform("parts", lambda p: F.element_at(p, -1)), merge))
        .withColumn("both", F.arrays_zip("parts", F.slice("carried", F.lit(1), F.size("parts")).alias("before")))
        .withColumn(name, F.flatten(F.transform("both", lambda b: F.transform(F.slice(b["parts"], F.lit(1), F.size(b["parts"]) - 1), lambda v: merge(v, b["before"])))))
        .drop("parts", "carried", "both")
    )


def _with_spans(df: DataFrame, pattern: str, kind: str, name: str) -> DataFrame:
    """Add the spans of a pattern's matches in ``text``: their places follow from the texts between them."""
    pairs = F.zip_with(F.split("text", pattern, -1), "values", lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    widths = F.transform("pairs", lambda pair: pair["gap"] + F.length(pair["value"]))
    begin = lambda pair: pair["before"] + pair["pairs"]["gap"]
    span = lambda pair: F.struct(F.lit(kind).alias("kind"), begin(pair).alias("start"), (begin(pair) + F.length(pair["pairs"]["value"])).alias("end"), pair["pairs"]["value"].alias("value"))
    found = df.withColumn("values", F.coalesce(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.array().cast("array<string>")))
    found = found.withColumn("pairs", F.when(F.size("values") > 0, F.filter(pairs, lambda pair: pair["value"].isNotNull())).otherwise(F.array().cast("array<struct<gap:int,value:string>>")))
    placed = _with_running(found.withColumn("widths", widths), "widths", "before", lambda a, b: a + b)
    return placed.withColumn(name, F.transform(F.arrays_zip("pairs", "before"), span)).drop("values", "pairs", "widths", "before")


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Add ``identifiers`` to rows with a ``text``: checked spans by kind, then place.

    Places count code points; the end is exclusive. Null texts have no span.
    """
    for kind, pattern in PATTERNS.items():
        texts = _with_spans(texts, pattern, kind, f"found_{kind}")
    checked = lambda kind: F.filter(f"found_{kind}", lambda s: CHECKS[kind](s["value"]))
    return texts.withColumn("identifiers", F.concat(*map(checked, PATTERNS))).drop(*(f"found_{k}" for k in PATTERNS))


def _for_broadcast(small: DataFrame) -> DataFrame:
    """A checkpointed table, sent to every executor when it has few rows."""
    return F.broadcast(small) if small.count() <= MOST_BROADCAST else small


def _texts_with(rows: DataFrame, *columns: str) -> DataFrame:
    """``n`` of different texts for each group; the ``share`` of a text's copies sums to 1."""
    return rows.groupBy(*columns).agg(F.round(F.sum("share")).alias("n"))


def disclosing_words(pairs: DataFrame, of_value: DataFrame, of_word: DataFrame, n_texts: int, disclosure: float = 0.8) -> DataFrame:
    """Words that give an entity away: ``value, word``.

    All counts are of different texts: ``pairs`` has ``value`` (the entity), ``word`` and their
    common ``n``, ``of_value`` and ``of_word`` have the ``n`` of each alone, ``n_texts`` is the
    number of all. A word discloses an entity when the mutual information of the two is at
    least ``disclosure`` of the entity's own information, and when chance would not bring any
    of the pairs together as often in 99 of 100 corpora. The second matters for entities in
    a large part of the texts, where a few rare words meet them each time by luck.
    """
    pairs = pairs.checkpoint()
    total = F.greatest(F.lit(float(n_texts)), F.col("with_value") + 1.0)
    both, expected = F.col("n") / F.col("with_word"), F.col("with_value") / total
    apart = F.when(both < 1, (F.col("with_word") - F.col("n")) * F.log2((1 - both) / (1 - expected))).otherwise(0.0)
    evidence = F.col("n") * F.log2(both / expected) + apart
    return (
        pairs.join(of_value.withColumnRenamed("n", "with_value"), "value").join(of_word.withColumnRenamed("n", "with_word"), "word")
        .where((F.log2(both / expected) >= -disclosure * F.log2(expected)) & (evidence >= math.log2(100 * max(1, pairs.count()))))
        .select("value", "word")
    )


def find_personal_data(docs: DataFrame, min_texts: int = 5) -> DataFrame:
    """Spans to mask in every document, beside the whole input row.

    ``docs`` has ``text``. Returns the input row as the struct ``row``, ``identifiers`` (spans
    found by pattern) and ``terms`` (spans of disclosing words, kind ``term``). A word must
    stand with an entity in ``min_texts`` different texts to be judged. Repeated rows stay
    repeated; null and empty texts have no spans.
    """
    checkpoint_dir(docs.sparkSession)
    key = F.xxhash64("text").alias("key")
    text = F.col("text")
    # For an inner explode Spark would build each array a second time, in a filter for empty ones.
    mentions = (
        find_identifiers(docs.select("text")).select(key, F.explode_outer(F.array_distinct(F.col("identifiers.value"))).alias("value"))
        .where("value is not null").distinct().checkpoint()
    )
    copies = docs.where("text is not null").groupBy(key).agg(F.count("*").alias("copies")).checkpoint()
    repeated = _for_broadcast(copies.where("copies > 1"))
    texts = docs.where("text is not null").select("text", key).join(repeated, "key", "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1)))
    often = F.col("n") >= min_texts
    of_word = _texts_with(texts.select("share", F.explode_outer(F.array_distinct(words_of(text))).alias("word")).where("word is not null"), "word").where(often)
    of_value = mentions.groupBy("value").agg(F.count("*").alias("n")).where(often)
    entities = _for_broadcast(mentions.join(of_value, "value").groupBy("key").agg(F.collect_set("value").alias("values")).checkpoint())
    others = F.aggregate("values", text, lambda rest, value: F.replace(rest, value, F.lit(MENTION)))
    beside = F.filter(F.array_distinct(words_of(others)), lambda word: ~F.contains(word, F.lit(MENTION)))
    met = texts.join(entities, "key").select("share", "values", F.explode_outer(beside).alias("word")).where("word is not null").select("share", "word", F.explode("values").alias("value"))
    pairs = _texts_with(met, "value", "word").where(often)
    disclosing = disclosing_words(pairs, of_value, of_word, copies.count())
    wanted = _for_broadcast(mentions.join(disclosing, "value").groupBy("key").agg(F.collect_set("word").alias("wanted")).checkpoint())
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text", key)
    joined = find_identifiers(rows).join(wanted, "key", "left").withColumn("text", F.when(F.col("wanted").isNotNull(), text))
    terms = F.filter("every", lambda s: F.array_contains("wanted", s["value"]))
    return _with_spans(joined, r"[^\x20\x09-\x0D]+", "term", "every").select("row", "identifiers", F.coalesce(terms, F.array().cast(f"array<{SPAN}>")).alias("terms"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    All columns stay. Of spans that overlap, the first gives the mark and all are removed.
    """
    spans = F.sort_array(F.transform(F.concat("identifiers", "terms"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    found = find_personal_data(docs).select("row", spans.alias("spans")).withColumn("ends", F.col("spans.end"))
    # Where the text was last covered before each span; a span that begins earlier leaves no mark.
    covered = _with_running(found, "ends", "covered", lambda a, b: F.greatest(a, b)).withColumn("marks", F.filter(F.arrays_zip("spans", "covered"), lambda m: m["spans"]["start"] >= m["covered"]))
    # A place in a text is found by counting from its start. So the text is first cut into stretches of many marks.
    text = F.col("row.text")
    stretch = lambda i: F.slice("marks", i * PART + 1, F.lit(PART))
    cut = lambda marks: F.struct(marks.alias("marks"), F.get(marks, F.lit(0))["covered"].alias("from"), F.element_at(marks, -1)["spans"]["start"].alias("to"))
    stretches = F.transform(F.transform(F.sequence(F.lit(0), F.floor((F.size("marks") - 1) / PART).cast("int")), stretch), cut)
    with_text = F.transform("stretches", lambda s: F.struct(s["marks"].alias("marks"), s["from"].alias("from"), F.substring(text, s["from"] + 1, s["to"] - s["from"]).alias("text")))
    piece = lambda m, s: F.concat(F.substring(s["text"], m["covered"] - s["from"] + 1, m["spans"]["start"] - m["covered"]), F.lit("["), F.upper(m["spans"]["kind"]), F.lit("]"))
    joined = F.array_join(F.transform("stretches", lambda s: F.array_join(F.transform(s["marks"], lambda m: piece(m, s)), "")), "")
    rest = F.substring(text, F.array_max("ends") + 1, F.length(text))
    masked = covered.withColumn("stretches", F.when(F.size("marks") > 0, stretches)).withColumn("stretches", with_text)
    masked = masked.select("row", F.when(F.size("spans") > 0, F.concat(joined, rest)).otherwise(text).alias("masked"))
    return masked.select(*(F.col("masked").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
