"""Words and word shingles of texts as array columns, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]"
#: Matches texts that have a word.
A_WORD = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """Array of the words of a text in order; empty for null, empty and blank texts."""
    return F.coalesce(F.array_remove(F.split(text, f"{BLANK}+"), ""), F.array().cast("array<string>"))


def hashes_of(words: Column) -> Column:
    """64-bit hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def with_shingles(df: DataFrame, size: int, name: str = "shingles") -> DataFrame:
    """Replace ``text`` by the 64-bit hashes of its runs of ``size`` words, as an array column.

    A text with fewer words has no shingle. The word hashes are a column of their own on the
    way, as an expression used within a lambda would be evaluated anew for each element.
    """
    hashes = F.col("word_hashes")
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
    return (
        df.withColumn("word_hashes", hashes_of(words_of(F.col("text"))))
        .withColumn(name, F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, size)))))
        .drop("text", "word_hashes")
    )
