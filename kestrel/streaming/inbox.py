"""Streaming classification of incoming inbox messages with smoothed Naive Bayes.

The count model is trained in batch from the labelled messages and stored
once, including its per-word pivot. The pivot lies in buckets by word, and words
that very many messages hold are stored apart, so a micro-batch shuffles its own
words only and never the model.

* :func:`classify_stream` appends one prediction per new ``msg_id``.
  Re-deliveries are dropped by Spark's streaming de-duplication (its state is
  part of the checkpoint). A replayed micro-batch, or a new checkpoint over
  existing output, adds only messages that are not stored yet, so a restart
  neither loses nor repeats a message.
* :func:`hourly_class_counts_stream` also keeps a table of messages per received
  hour and predicted class, to which each micro-batch adds its counts. Late
  messages are counted in their own hour, never dropped.
* :func:`spam_rate_watermarked_stream` reports hourly spam rates that become
  final once the event-time watermark passes the end of the hour; messages
  later than the allowance are dropped. As in Spark's own semantics, a message
  counts as late when it is older than the watermark reached by the previous
  micro-batch. Scoring, de-duplication and both
  aggregations run inside the streaming plan, and results go to a file sink
  with exactly-once output.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.operators import bayes
from kestrel.operators.text_counts import with_tokens
from kestrel.streaming.sources import INBOX_SCHEMA, read_stream, run_available, stream_partitions

PREDICTION_SCHEMA = "msg_id bigint, received_at timestamp, prediction bigint, log_score double"
# Stored predictions lie in one folder for each checkpoint and micro-batch.
STORED_SCHEMA = f"{PREDICTION_SCHEMA}, stream string, batch bigint"
# So do the hourly counts of these predictions.
HOURLY_SCHEMA = "hour timestamp, prediction bigint, n_messages bigint, stream string, batch bigint"


# Words in at least this share of the messages are stored apart. There are few of them: at
# most a hundred times as many as a message has different words on average.
COMMON_SHARE = 0.01


def store_model(model: bayes.NaiveBayesModel, path: str, buckets: int | None = None) -> bayes.NaiveBayesModel:
    """Write the class, word and per-word pivot tables; return the model over the stored copies.

    There are as many ``buckets`` as a stream has shuffle partitions unless told otherwise.
    """
    spark = model.classes.sparkSession
    buckets = buckets or stream_partitions(spark)
    spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{path}/layout")
    model.classes.select("label", "n_docs", "n_tokens").write.parquet(f"{path}/classes")
    model.words.select("label", "token", "doc_freq").write.parquet(f"{path}/words")
    # Rows are dealt by the buckets' own hash first, so that each bucket is one file.
    pivot = model.pivot_by_token().repartition(buckets, "token")
    table = _table_name(path)
    pivot.write.bucketBy(buckets, "token").sortBy("token").option("path", f"{path}/pivot").saveAsTable(table)
    n_messages = sum((F.coalesce(f"df_{i}", F.lit(0)) for i in range(model.n_classes)), F.lit(0))
    spark.table(table).where(n_messages >= COMMON_SHARE * model.n_messages).write.parquet(f"{path}/common")
    return read_model(spark, path)


def _table_name(path: str) -> str:
    return f"kestrel_words_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def read_model(spark: SparkSession, path: str) -> bayes.NaiveBayesModel:
    """A model stored by :func:`store_model`, in this session or an earlier one."""
    buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
    model = bayes.from_tables(spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/words"))
    columns = ", ".join(["token STRING", *(f"df_{i} BIGINT" for i in range(model.n_classes))])
    table = _table_name(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY (token) SORTED BY (token) INTO {buckets} BUCKETS LOCATION '{path}/pivot'"
    )
    model.pivot, model.common = spark.table(table), spark.read.parquet(f"{path}/common")
    return model


def classify_batch(batch: DataFrame, model: bayes.NaiveBayesModel) -> DataFrame:
    """``(msg_id, received_at, prediction, log_score)`` for a static batch of unique messages."""
    msgs = with_tokens(batch.select("msg_id", "received_at", "text"))
    wide = bayes.score_wide(msgs, model, variants=("smoothed",))
    return bayes.predict(wide, model, "smoothed", keep=["received_at"])


def _unique_messages(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    stream = read_stream(spark, source, INBOX_SCHEMA, max_files)
    return stream.select("msg_id", "received_at", "text").dropDuplicates(["msg_id"])


def classify_stream(
    spark: SparkSession,
    source: str,
    model: bayes.NaiveBayesModel,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Classify arriving messages; returns every stored prediction so far.

    A message stored by an earlier attempt at the same micro-batch, or under another
    checkpoint, keeps its stored prediction. Other micro-batches of the same checkpoint cannot
    hold it, so their files are not read.
    """
    return _classify_arrivals(spark, source, model, out_path, checkpoint, max_files_per_trigger).drop("stream", "batch")


def _classify_arrivals(
    spark: SparkSession,
    source: str,
    model: bayes.NaiveBayesModel,
    out_path: str,
    checkpoint: str,
    max_files: int,
    when_stored: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """The stored predictions with their ``stream`` and ``batch``.

    ``when_stored`` gets those of each micro-batch before it counts as done, and again if it is replayed.
    """
    spark.createDataFrame([], STORED_SCHEMA).write.mode("ignore").partitionBy("stream", "batch").parquet(out_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stream = session.read.json(f"{checkpoint}/metadata").first()["id"]
        stored = session.read.schema(STORED_SCHEMA).parquet(out_path)
        known = stored.where((F.col("stream") != stream) | (F.col("batch") == batch_id)).select("msg_id")
        fresh = batch.join(known, "msg_id", "left_anti").persist()
        try:
            classify_batch(fresh, model).write.mode("append").parquet(f"{out_path}/stream={stream}/batch={batch_id}")
        finally:
            fresh.unpersist()
        if when_stored:
            stored = session.read.schema(STORED_SCHEMA).parquet(out_path)
            when_stored(stored.where((F.col("stream") == stream) & (F.col("batch") == batch_id)))

    writer = _unique_messages(spark, source, max_files).writeStream.foreachBatch(write_batch)
    run_available(spark, writer, checkpoint)
    return spark.read.schema(STORED_SCHEMA).parquet(out_path)


def hourly_class_counts_stream(
    spark: SparkSession,
    source: str,
    model: bayes.NaiveBayesModel,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep ``(hour, prediction, n_messages)`` over every message classified so far; returns the current table.

    The table lies beside the predictions, in ``{out_path}_hourly``. Each micro-batch adds the
    counts of its own predictions, so a run never counts those of earlier ones again.
    """
    hourly_path = f"{out_path.rstrip('/')}_hourly"
    spark.createDataFrame([], HOURLY_SCHEMA).write.mode("ignore").partitionBy("stream", "batch").parquet(hourly_path)

    def add_counts(predictions: DataFrame) -> None:
        hour = F.date_trunc("hour", "received_at").alias("hour")
        counts = predictions.groupBy("stream", "batch", hour, "prediction").agg(F.count(F.lit(1)).alias("n_messages"))
        counts.write.mode("append").partitionBy("stream", "batch").parquet(hourly_path)

    stored = _classify_arrivals(spark, source, model, out_path, checkpoint, max_files_per_trigger, add_counts)
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(hourly_path)
    # Predictions stored by classify_stream, or by a job that stopped before it counted them.
    batch = F.concat_ws("/", "stream", F.col("batch").cast("string"))
    uncounted = stored.select(batch.alias("name")).distinct().join(counts.select(batch.alias("name")), "name", "left_anti")
    names = [r["name"] for r in uncounted.collect()]
    if names:
        add_counts(stored.where(batch.isin(names)))
        counts = spark.read.schema(HOURLY_SCHEMA).parquet(hourly_path)
    # A replayed micro-batch adds its counts again; they never fall.
    once = counts.groupBy("stream", "batch", "hour", "prediction").agg(F.max("n_messages").alias("n_messages"))
    return once.groupBy("hour", "prediction").agg(F.sum("n_messages").alias("n_messages"))


def spam_rate_watermarked_stream(
    spark: SparkSession,
    source: str,
    model: bayes.NaiveBayesModel,
    out_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    spam_label: int = 1,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Hourly ``(hour, n_messages, n_spam, spam_rate)``, final once the watermark passes the hour."""
    stream = (
        read_stream(spark, source, INBOX_SCHEMA, max_files_per_trigger)
        .select("msg_id", "received_at", "text")
        .withWatermark("received_at", lateness)
        .dropDuplicatesWithinWatermark(["msg_id"])
    )
    words = stream.select("msg_id", "received_at", F.explode_outer(tokens("text")).alias("token"))
    joined = bayes.with_word_counts(words, model)
    n, k = float(model.n_messages), float(model.n_classes)
    aggs = [F.count("token").alias("m")]
    for i, s in enumerate(model.stats):
        seen = F.col(f"df_{i}") > 0
        aggs.append(F.count_if(seen).alias(f"hits_{i}"))
        aggs.append(
            F.sum(F.when(seen, F.log((F.col(f"df_{i}") + 1) / F.lit(float(s.n_docs + 2))))).alias(f"sum_{i}")
        )
    per_message = joined.groupBy(F.window("received_at", "1 hour"), "msg_id").agg(*aggs)

    scores = []
    for i, s in enumerate(model.stats):
        misses = (F.col("m") - F.col(f"hits_{i}")).cast("double")
        score = (
            F.lit(math.log((s.n_docs + 1) / (n + k)))
            + F.coalesce(F.col(f"sum_{i}"), F.lit(0.0))
            - misses * F.lit(math.log(s.n_docs + 2.0))
        )
        scores.append(
            F.struct(
                F.coalesce(-F.round(score, bayes.TIE_DECIMALS), F.lit(float("inf"))).alias("key"),
                F.lit(s.label).cast("long").alias("label"),
            )
        )
    best = scores[0] if len(scores) == 1 else F.least(*scores)
    predicted = per_message.select("window", best.getField("label").alias("prediction"))
    hourly = predicted.groupBy(F.window(F.window_time("window"), "1 hour").alias("hour_window")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("prediction") == spam_label).alias("n_spam"),
    )
    result = hourly.select(
        F.col("hour_window.start").alias("hour"),
        "n_messages",
        "n_spam",
        (F.col("n_spam") / F.col("n_messages")).alias("spam_rate"),
    )
    writer = result.writeStream.format("parquet").option("path", out_path).outputMode("append")
    run_available(spark, writer, checkpoint)
    return spark.read.parquet(out_path)
