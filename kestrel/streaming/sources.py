"""Streaming readers and the schemas of the streamed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARTITIONS_CONF = "spark.sql.shuffle.partitions"

INBOX_SCHEMA = "msg_id bigint, sender string, received_at timestamp, text string"
MESSAGES_SCHEMA = (
    "msg_id bigint, sender string, sent_at timestamp, loaded_at timestamp, text string, label bigint"
)
PRICE_LINES_SCHEMA = "file string, line_no bigint, value string"


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files arriving under ``source`` (a folder or glob), oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def stream_partitions(spark: SparkSession) -> int:
    """Shuffle partitions of a stream: one for each core.

    Every micro-batch runs a task for each of them, however few rows it has, and each task
    stores its part of the state. The session's own number suits whole tables.
    """
    return spark.sparkContext.defaultParallelism


def run_available(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    A checkpoint keeps the number of partitions that it began with.
    """
    partitions = spark.conf.get(PARTITIONS_CONF)
    # A query copies the session's settings when it starts.
    spark.conf.set(PARTITIONS_CONF, stream_partitions(spark))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(PARTITIONS_CONF, partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
