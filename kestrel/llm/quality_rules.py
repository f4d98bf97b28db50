"""Quality rules: counts that reject broken texts, then divergence from the language.

A text that passes the base rules is compared with its language: which kinds of characters
it uses, and how often it uses the most common words. Both histograms are held against those
of the language in a middling source of the corpus by Jensen-Shannon distance. Tables, shouting and
symbol noise use other characters; word lists and generated filler use the common words
too rarely or too often. The fewer words a text has, the further its histogram strays by
chance, so short texts may lie further from their language.

Everything is DataFrame expressions within a row. Shuffles carry histograms, not texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.words import BLANK, hashes_of, words_of
from kestrel.session import checkpoint_dir

#: The most common words by language, most common first.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
#: Kinds of characters that are counted; all others (mostly symbols) form one more kind.
CHARACTER_KINDS = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"\s", r"""[.,;:'"()?-]""")
#: Stands for texts without a language, which are not compared.
NO_LANGUAGE = ""
#: Different texts that a language needs, so that its texts can be held against it.
LEAST_TEXTS = 50
#: Most groups of sources among which the middling one is looked for.
SOURCE_GROUPS = 100


@dataclass(frozen=True)
class DivergenceLimits:
    """Largest distances that a kept text may have, and the words needed to judge them.

    ``common_words`` holds from ``full_words_common`` words on and widens below.
    """

    characters: float = 0.28
    common_words: float = 0.25
    min_words_characters: int = 50
    min_words_common: int = 50
    full_words_common: int = 100

    def common_words_at(self, n_words: Column) -> Column:
        """Limit for a text of so many words.

        Sampling adds about (bins - 1) / (8 n ln 2) to the square of the distance between n
        words and their language; what a shorter text has more of this is allowed for.
        """
        sampling = max(map(len, COMMON_WORDS.values())) / (8 * math.log(2))
        more = F.greatest(F.lit(0.0), 1 / n_words - 1 / self.full_words_common)
        return F.sqrt(self.common_words**2 + sampling * more)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows that occur twice or more in the text.

    Each window becomes one integer, its hash above and its position below. Sorting these
    brings equal windows together in n log n steps, also in very long texts.
    """
    hashes, ordered, at, bits = F.col("hashes"), F.col("ordered"), F.col("at"), F.col("bits")
    shift = lambda how, value: F.call_function(f"shift{how}", value, bits)
    whole = lambda value: F.coalesce(value, F.lit(0).cast("long"))
    packed = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: whole(shift("left", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))).bitwiseOR(i.cast("long"))),
    )
    same = lambda k, i: F.coalesce(shift("right", k) == shift("right", F.get(ordered, i)), F.lit(False))
    again = F.filter(ordered, lambda k, i: same(k, i - 1) | same(k, i + 1))
    places = F.transform(again, lambda k: whole(k.bitwiseAND(shift("left", F.lit(1).cast("long")) - 1)))
    steps = F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), p - F.coalesce(F.get(at, i - 1), F.lit(-3).cast("long"))))
    return (
        df.withColumn("bits", F.length(F.bin(F.size(hashes).cast("long"))))
        .withColumn("ordered", F.sort_array(packed))
        .withColumn("at", F.sort_array(places))
        .withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step))
        .drop("bits", "ordered", "at")
    )


def _histograms(docs: DataFrame) -> DataFrame:
    """Character and common-word shares of each text, beside the whole input row.

    Returns ``row`` (the input row as a struct), ``language``, ``text``, ``words``, ``kinds``
    and ``common``; shares of an empty text are null. In a language without a word list no
    word is common.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    options = F.coalesce(*(F.when(F.col("language") == k, F.array(*map(F.lit, v))) for k, v in COMMON_WORDS.items()), F.array().cast("array<string>"))
    kind_columns = [f"kind_{i}" for i in range(len(CHARACTER_KINDS))]
    of_kind = [F.length("text") - F.length(F.regexp_replace("text", f"{kind}+", "")) for kind in CHARACTER_KINDS]
    others = F.col("n_chars") - reduce(Column.__add__, map(F.col, kind_columns))
    places = F.col("places")  # of each word in the list of common words; 0 for other words
    of_word = [F.size(places) - F.size(F.array_remove(places, k)) for k in range(max(map(len, COMMON_WORDS.values())) + 1)]
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"), language.alias("language"))
        .withColumn("words", words_of(F.col("text")))
        .withColumn("options", options)
        .withColumns({"places": F.transform("words", lambda w: F.coalesce(F.array_position(F.col("options"), w).cast("int"), F.lit(0))), "n_chars": F.length("text")})
        .withColumns(dict(zip(kind_columns, of_kind)))
        .select(
            "row", "language", "text", "words",
            F.when(F.col("n_chars") > 0, F.array(*(c / F.col("n_chars") for c in (*map(F.col, kind_columns), others)))).alias("kinds"),
            F.when(F.size("words") > 0, F.array(*(c / F.size("words") for c in of_word))).alias("common"),
        )
    )


def profile_documents(docs: DataFrame) -> DataFrame:
    """All that the rules need to know of each document, without its text.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and, if known, ``source``; repeated rows stay
    repeated. Returns the input row as the struct ``row``, its ``language``, hashes of its
    text and source (``text_key, source_key``), the histograms ``kinds`` and ``common``, and ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.
    """
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        _with_repeated_words(_histograms(docs).withColumn("hashes", hashes_of(words)))
        .withColumn("lines", lines)
        .select(
            "row", "language", "kinds", "common", F.xxhash64(text).alias("text_key"),
            F.xxhash64(F.col("row.source") if "source" in docs.columns else F.lit("")).alias("source_key"),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, f"{BLANK}+", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
        )
    )


def language_references(profiles: DataFrame, limits: DivergenceLimits = DivergenceLimits()) -> DataFrame:
    """Typical histograms of each language, from its texts long enough to judge.

    Each different text counts once, in one of its sources. Histograms are averaged within
    each source, then over groups of sources, as a source may have few texts. The median
    over the groups, scaled to a sum of 1, keeps any single source from setting the reference.

    Returns ``language, kinds_reference, common_reference``, a small table that is built once.
    Languages of fewer than :data:`LEAST_TEXTS` different texts are not in it.
    """
    bins = {"kinds": (len(CHARACTER_KINDS) + 1, limits.min_words_characters), "common": (max(map(len, COMMON_WORDS.values())) + 1, limits.min_words_common)}
    names = {name: [f"{name}_{i}" for i in range(size)] for name, (size, _) in bins.items()}
    every = [column for columns in names.values() for column in columns]
    shares = [F.avg(F.when(F.col("n_words") >= bins[name][1], F.get(name, F.lit(i)))).alias(column) for name, columns in names.items() for i, column in enumerate(columns)]
    rows = (
        profiles.where(F.col("language") != NO_LANGUAGE).groupBy("language", "text_key", "n_words", "kinds", "common").agg(F.min("source_key").alias("source_key"))
        .groupBy("language", "source_key").agg(*shares, F.count("*").alias("n"))
        .groupBy("language", F.pmod("source_key", F.lit(SOURCE_GROUPS)).alias("group")).agg(*(F.avg(c).alias(c) for c in every), F.sum("n").alias("n"))
        .groupBy("language").agg(*(F.coalesce(F.percentile(c, F.lit(0.5)), F.lit(0.0)).alias(c) for c in every), F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_TEXTS).collect()
    )
    scaled = lambda values: [v / (sum(values) or 1.0) for v in values]
    numbers = lambda values, name: F.array(*map(F.lit, scaled(values))).alias(f"{name}_reference")
    references = [F.struct(F.lit(r["language"]).alias("language"), *(numbers([r[c] for c in columns], name) for name, columns in names.items())) for r in rows]
    table = F.array(*references).cast("array<struct<language:string,kinds_reference:array<double>,common_reference:array<double>>>")
    return profiles.sparkSession.range(1).select(F.inline(table))


def _distance(name: str) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) between a text and its language; null without one."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(F.col(name), F.col(f"{name}_reference"), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def judge_profiles(profiles: DataFrame, references: DataFrame, limits: DivergenceLimits = DivergenceLimits()) -> DataFrame:
    """Apply the quality rules to profiled documents.

    Adds ``character_distance, word_distance, base_failed, kept`` and drops the histograms.
    Null and empty texts have no words and fail the base rules. Only the base rules apply to
    languages without a reference; their distances are null.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    strange = lambda name, limit, least: F.coalesce((F.col(name) > limit) & (F.col("n_words") >= least), F.lit(False))
    far = strange("character_distance", limits.characters, limits.min_words_characters) | strange("word_distance", limits.common_words_at(F.greatest("n_words", F.lit(1))), limits.min_words_common)
    return (
        profiles.join(references, "language", "left")
        .withColumn("character_distance", _distance("kinds"))
        .withColumn("word_distance", _distance("common"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~far)
        .drop("language", "kinds", "common", "kinds_reference", "common_reference", "text_key", "source_key")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns, judged by their own languages.

    The profiles are checkpointed with their rows, as the languages' references and the verdicts
    both need them.
    """
    checkpoint_dir(docs.sparkSession)
    profiles = profile_documents(docs).checkpoint()
    return judge_profiles(profiles, language_references(profiles)).where("kept").select("row.*")
