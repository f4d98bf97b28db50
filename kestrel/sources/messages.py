"""Labelled training messages and incoming inbox messages.

Both tables may hold exact re-deliveries: rows that share a ``msg_id`` are
identical copies, so every job keeps one row per ``msg_id`` by taking the
distinct rows of the columns it needs. ``distinct`` is a hash aggregate keyed by
those columns with a partial aggregate before the shuffle, so a message
delivered many times is collapsed map-side and never piles up in one task, and
no sort of the text is needed (keeping "the first" text per id would force a
sort-based aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import table_path


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "messages"))


def read_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "inbox"))


def read_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "classes"))


def labelled_messages(messages: DataFrame, *extra: str) -> DataFrame:
    """One row per labelled msg_id: ``(msg_id, label, text, *extra)``; null text is kept as null."""
    return (
        messages.select("msg_id", "label", "text", *extra)
        .where(F.col("label").isNotNull())
        .distinct()
    )


def distinct_inbox(inbox: DataFrame, *extra: str) -> DataFrame:
    """One row per inbox msg_id with its text and any extra columns asked for."""
    return inbox.select("msg_id", "text", *extra).distinct()
