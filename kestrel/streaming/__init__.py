"""Structured Streaming versions of the ingestion and scoring jobs.

Every job reads a folder of Parquet files as a stream, processes what is
there with ``trigger(availableNow=True)`` (or any trigger the caller sets up
with the same functions) and keeps its progress in a checkpoint folder, so a
stopped job restarts where it stopped without losing or repeating input.
"""
