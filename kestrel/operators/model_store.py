"""A stored Naive Bayes count model that new labelled messages are merged into.

Layout under the store's folder::

    log/                      one row per committed version
    data/<uuid>/classes       label, n_docs, n_tokens        (added by that version)
    data/<uuid>/words         label, token, doc_freq         (added by that version)
    data/<uuid>/ids           msg_id                         (added by that version)

A merge writes only what it adds, into a fresh folder, and then appends its row to
``log``; a failed merge leaves an unreferenced folder and changes nothing. Readers add up the
versions. Message ids already counted are remembered, so merging the same messages again adds
nothing. :meth:`CountModelStore.compact` writes the totals as one version, which
readers then start from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import bayes
from kestrel.operators.text_counts import class_doc_freq, class_stats, with_tokens

LOG_SCHEMA = "version long, data string, complete boolean"
SCHEMAS = {
    "classes": "label bigint, n_docs bigint, n_tokens bigint",
    "words": "label bigint, token string, doc_freq bigint",
    "ids": "msg_id bigint",
}


class CountModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # ------------------------------------------------------------ reading
    def _log(self) -> list:
        """Versions that count, oldest first: the last complete one and those after it."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        rows.sort(key=lambda r: r["version"])
        return rows[max((i for i, r in enumerate(rows) if r["complete"]), default=0) :]

    def _added(self, table: str) -> DataFrame:
        paths = [f"{self.path}/data/{r['data']}/{table}" for r in self._log()]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def classes(self) -> DataFrame:
        return self._added("classes").groupBy("label").agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )

    def words(self) -> DataFrame:
        return self._added("words").groupBy("label", "token").agg(F.sum("doc_freq").alias("doc_freq"))

    def ids(self) -> DataFrame:
        return self._added("ids")

    def model(self) -> bayes.NaiveBayesModel:
        return bayes.from_tables(self.classes(), self.words())

    def model_rows(self) -> DataFrame:
        """``(label, token, doc_freq, n_docs, n_tokens)`` over all versions."""
        return self.words().join(F.broadcast(self.classes()), "label").select(
            "label", "token", "doc_freq", "n_docs", "n_tokens"
        )

    # ------------------------------------------------------------ merging
    def merge(self, messages: DataFrame) -> None:
        """Count the labelled, not yet counted messages of ``messages`` into a new version."""
        labelled = messages.select("msg_id", "label", "text").where(F.col("label").isNotNull()).distinct()
        fresh = with_tokens(labelled.join(self.ids(), "msg_id", "left_anti")).persist()
        try:
            self._write(fresh.select("msg_id"), class_stats(fresh), class_doc_freq(fresh), complete=False)
        finally:
            fresh.unpersist()

    def compact(self) -> None:
        """Write all ids and totals as one version."""
        self._write(self.ids(), self.classes(), self.words(), complete=True)

    def _write(self, ids: DataFrame, classes: DataFrame, words: DataFrame, complete: bool) -> None:
        log, data = self._log(), uuid.uuid4().hex
        for name, table in {"ids": ids, "classes": classes, "words": words}.items():
            columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
            table.select(*(F.col(c).cast("long") if c != "token" else F.col(c) for c in columns)).write.parquet(f"{self.path}/data/{data}/{name}")
        row = (log[-1]["version"] + 1 if log else 1, data, complete)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
