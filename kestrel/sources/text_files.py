"""Raw text files as ``(file, line_no, value)`` rows.

``spark.read.text`` gives one row per line but no line number, and cuts large files into
splits that are read in parallel. The lines are written once as a table, each with its split
and its place in it, as splits can differ from one reading to the next. A line's number is
then its place in its split plus the lines of earlier splits of its file. Only these counts
are grouped and joined, so the text itself is never shuffled.

A line ends at a line feed, a carriage return, or both. A break at the end of a file starts no
further line. No file is read by a single task, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path

# A split's count takes about 100 bytes. With more splits than this, they are joined, not broadcast.
MOST_BROADCAST_SPLITS = 1_000_000


def read_lines(spark: SparkSession, path: str, table_path: str | None = None) -> DataFrame:
    """One row per line of the text files under ``path``: ``(file, line_no, value)``.

    ``file`` is the file's address as Spark gives it. ``table_path`` is where the lines are
    stored, by default a new folder under the checkpoint folder.
    """
    stored = table_path or scratch_path(spark, "text_lines")
    spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset")
    )
    if splits.count() <= MOST_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, ["file", "split"]).select("file", (F.col("place") + F.col("offset")).alias("line_no"), "value")
