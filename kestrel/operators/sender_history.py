"""What was known of a sender at the moment a message was sent.

Each message is two events of its sender: it was sent, and it became known when it was loaded.
Running counts over the events in order of time answer every message at once. Events are dealt
to partitions by ranges of sender and time, so a sender with very many messages is spread over
several. What such a sender had before a partition is added from one summary row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

ORDER = ["time", "loaded", "msg_id"]


def _carried(counted: DataFrame) -> DataFrame:
    """For each partition that begins within a sender's events, the totals of those before it.

    Only the last row of each partition counts, so this has two rows per partition at most.
    """
    last = F.max_by(F.struct("sender", "n", "n_spam", "latest"), F.struct("sender", *ORDER)).alias("last")
    edges = counted.groupBy("part").agg(F.min("sender").alias("first"), last).select(
        "part", "last.n", "last.n_spam", "last.latest",
        F.inline(F.array(F.struct(F.col("first").alias("sender"), F.lit(False).alias("ends")), F.struct(F.col("last.sender").alias("sender"), F.lit(True).alias("ends")))),
    )
    before = Window.partitionBy("sender").orderBy("part", "ends").rowsBetween(Window.unboundedPreceding, -1)
    at_end = lambda c: F.when(F.col("ends"), F.col(c))
    earlier = F.coalesce("latest.earlier", F.last(at_end("latest.time"), ignorenulls=True).over(before)).alias("earlier")
    filled = edges.withColumn("latest", F.when(F.col("latest").isNotNull(), F.struct("latest.msg_id", "latest.time", earlier)))
    return filled.select(
        "part", "sender", "ends", F.sum(at_end("n")).over(before).alias("n0"), F.sum(at_end("n_spam")).over(before).alias("spam0"),
        F.last(at_end("latest"), ignorenulls=True).over(before).alias("latest0"),
    ).where("NOT ends AND n0 IS NOT NULL").drop("ends")


def sender_history(messages: DataFrame, partitions: int | None = None, spam: int = 1) -> DataFrame:
    """``(msg_id, n_known, n_spam, last_known)``: other messages of the sender, known before this one was sent.

    ``messages`` has one row per ``msg_id`` with ``label, sender, sent_at, loaded_at``. A message
    is known after its ``loaded_at``; ``last_known`` is the latest such time. All three are null
    where the sender or the time of sending is.
    """
    spark = messages.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_spam, itself = F.col("label") == spam, F.coalesce(F.col("loaded_at") < F.col("sent_at"), F.lit(False))
    event = lambda time, is_load: F.struct(F.col(time).alias("time"), F.lit(is_load).alias("loaded"))
    events = messages.where("sender IS NOT NULL").select(
        "msg_id", "sender", is_spam.alias("spam"), itself.alias("itself"), F.inline(F.array(event("sent_at", False), event("loaded_at", True)))
    ).where("time IS NOT NULL")

    so_far = Window.partitionBy("part", "sender").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.struct("msg_id", "time", "earlier")
    counted = (
        events.repartitionByRange(parts, "sender", *ORDER).withColumn("part", F.spark_partition_id())
        .withColumn("earlier", F.last(F.when(F.col("loaded"), F.col("time")), ignorenulls=True).over(before))
        .withColumn("n", F.count_if("loaded").over(so_far)).withColumn("n_spam", F.count_if(F.col("loaded") & F.col("spam")).over(so_far))
        .withColumn("latest", F.last(F.when(F.col("loaded"), latest), ignorenulls=True).over(so_far)).checkpoint()
    )

    none = F.lit(0)
    last_id, last_time = F.coalesce("latest.msg_id", "latest0.msg_id"), F.coalesce("latest.time", "latest0.time")
    next_to_last = F.when(F.col("latest").isNull(), F.col("latest0.earlier")).otherwise(F.coalesce("latest.earlier", "latest0.time"))
    answered = counted.where("NOT loaded").join(F.broadcast(_carried(counted)), ["part", "sender"], "left").select(
        "msg_id",
        (F.col("n") + F.coalesce("n0", none) - F.col("itself").cast("int")).alias("n_known"),
        (F.col("n_spam") + F.coalesce("spam0", none) - (F.col("itself") & F.col("spam")).cast("int")).alias("n_spam"),
        F.when(last_id == F.col("msg_id"), next_to_last).otherwise(last_time).alias("last_known"),
    )
    unknown = messages.where("sender IS NULL OR sent_at IS NULL")
    return answered.unionByName(unknown.select("msg_id", *[F.lit(None).cast(answered.schema[c].dataType).alias(c) for c in ("n_known", "n_spam", "last_known")]))
