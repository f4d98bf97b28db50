"""Keeping the Naive Bayes count model current while labelled messages stream in.

Each micro-batch is merged into a :class:`~kestrel.operators.model_store.CountModelStore`:
messages already counted (by ``msg_id``) add nothing, also when a micro-batch is
replayed after a restart or a new checkpoint reads old files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.model_store import CountModelStore
from kestrel.streaming.sources import MESSAGES_SCHEMA, read_stream, run_available


def model_counts_stream(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    compact_every: int = 50,
) -> DataFrame:
    """Merge arriving messages into the stored counts; returns ``(label, token, doc_freq, n_docs, n_tokens)``.

    Every ``compact_every`` micro-batches the stored versions are compacted.
    """
    store = CountModelStore(spark, store_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)
        if (batch_id + 1) % compact_every == 0:
            store.compact()

    stream = read_stream(spark, source, MESSAGES_SCHEMA, max_files_per_trigger)
    run_available(spark, stream.writeStream.foreachBatch(merge_batch), checkpoint)
    return store.model_rows()
