"""Continuous ingestion of house-price lines into a parsed table and a quarantine.

Validation is stateless, so each output is a plain streaming projection written
by Spark's file sink, whose commit log gives exactly-once files across
restarts. The two outputs are two queries over the same source, each with its
own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.price_lines import parse_valid, quarantine
from kestrel.streaming.sources import PRICE_LINES_SCHEMA, read_stream, run_available


def validate_stream(
    spark: SparkSession,
    source: str,
    parsed_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Append valid lines to ``parsed_path`` and invalid ones to ``quarantine_path``."""
    lines = read_stream(spark, source, PRICE_LINES_SCHEMA, max_files_per_trigger)
    run_available(
        spark,
        parse_valid(lines).writeStream.format("parquet").option("path", parsed_path),
        f"{checkpoint}/parsed",
    )
    run_available(
        spark,
        quarantine(lines).writeStream.format("parquet").option("path", quarantine_path),
        f"{checkpoint}/quarantine",
    )
    return spark.read.parquet(parsed_path)
