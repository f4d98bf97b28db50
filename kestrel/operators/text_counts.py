"""Token-level counts over labelled messages.

Every function takes one row per message with columns ``msg_id`` (unique),
``label`` and ``tokens`` (see :func:`kestrel.functions.text.tokens`). Counts are
grouped aggregates: Spark adds a partial aggregate before each shuffle, so a
word that appears in a third of all messages is summed map-side first and the
shuffle carries one partial count per word per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.session import scratch_path


def with_tokens(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``tokens`` array (null text gives an empty array)."""
    return messages.withColumn("tokens", tokens(text_col))


def class_doc_counts(train: DataFrame) -> DataFrame:
    """``(label, n_docs)``: messages per class, empty texts included."""
    return train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))


def class_token_totals(train: DataFrame) -> DataFrame:
    """``(label, n_tokens)``: token occurrences per class, repeats included."""
    return train.groupBy("label").agg(
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("n_tokens")
    )


def class_stats(train: DataFrame) -> DataFrame:
    """``(label, n_docs, n_tokens)`` in one aggregate."""
    return train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("n_tokens"),
    )


def corpus_token_total(train: DataFrame) -> DataFrame:
    """One row ``(total_tokens)``: all token occurrences."""
    return train.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("total_tokens"))


def class_doc_freq(train: DataFrame) -> DataFrame:
    """``(label, token, doc_freq)``: class messages containing the token at least once."""
    return (
        train.select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def class_token_occurrences(train: DataFrame) -> DataFrame:
    """``(label, token, occurrences)``: token occurrences per class, repeats included."""
    return (
        train.select("label", F.explode("tokens").alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def word_counts(train: DataFrame, repeats: bool) -> DataFrame:
    """``(label, token, n, n_tokens)``, counted in one pass over the texts.

    ``n`` counts the class's messages with the token, or its occurrences if ``repeats``. One row
    per class has no token: there ``n`` counts all its messages and ``n_tokens`` all their tokens.
    """
    words = F.col("tokens") if repeats else F.array_distinct("tokens")
    entries = F.concat(F.array(F.lit(None).cast("string")), words)
    # Sizes are taken before words become rows, or each row would hold the whole array.
    sized = train.select("label", F.size("tokens").alias("size"), entries.alias("entries"))
    # Entries are never empty. A plain explode would ask for that, and split each text once more.
    rows = sized.select("label", "size", F.explode_outer("entries").alias("token"))
    return rows.groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("token").isNull(), F.col("size"))).alias("n_tokens")
    )


def store_word_counts(train: DataFrame, repeats: bool) -> DataFrame:
    """The table of :func:`word_counts`, stored, so that what derives from it does not count again."""
    path = scratch_path(train.sparkSession, "word_counts")
    word_counts(train, repeats).write.parquet(path)
    return train.sparkSession.read.parquet(path)


def store_both_word_counts(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables of :func:`word_counts` without and with repeats, stored by one pass over the texts."""
    split = train.select("label", "tokens", F.array_distinct("tokens").alias("words"))
    entries = F.concat(F.array(F.lit(None).cast("string")), "words", "tokens")
    sized = split.select("label", F.size("tokens").alias("size"), F.size("words").alias("n_words"), entries.alias("entries"))
    # The first entry stands for the message, the next ``n_words`` for its different words.
    rows = sized.select("label", "size", "n_words", F.posexplode_outer("entries").alias("pos", "token"))
    path = scratch_path(train.sparkSession, "word_counts")
    rows.groupBy("label", "token").agg(
        F.count_if(F.col("pos") <= F.col("n_words")).alias("n_messages"),
        F.count_if((F.col("pos") > F.col("n_words")) | (F.col("pos") == 0)).alias("n_occurrences"),
        F.sum(F.when(F.col("token").isNull(), F.col("size"))).alias("n_tokens"),
    ).write.parquet(path)
    stored = train.sparkSession.read.parquet(path)
    presence, occurrences = (stored.select("label", "token", F.col(n).alias("n"), "n_tokens") for n in ("n_messages", "n_occurrences"))
    return presence, occurrences


def class_top_tokens(doc_freq: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tokens with the highest doc_freq per label, ties by token.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before the
    shuffle, so each task sends at most ``n`` rows per label.
    """
    w = Window.partitionBy("label").orderBy(F.col("doc_freq").desc(), F.col("token").asc())
    return (
        doc_freq.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("label", "rank", "token", "doc_freq")
    )


def message_token_occurrences(messages: DataFrame) -> DataFrame:
    """``(msg_id, token, occurrences)``: each distinct token of a message and its count.

    The input is already partitioned by ``msg_id`` after de-duplication, so this
    aggregate needs no shuffle of its own.
    """
    return (
        messages.select("msg_id", F.explode("tokens").alias("token"))
        .groupBy("msg_id", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def message_token_stats(messages: DataFrame) -> DataFrame:
    """``(msg_id, n_tokens, n_distinct, n_chars)``; null text gives zeros."""
    return messages.select(
        "msg_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).cast("long").alias("n_distinct"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
    )
