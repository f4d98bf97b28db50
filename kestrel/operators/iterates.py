"""Saved iterates of long gradient-descent fits, so a stopped fit resumes.

Iterates are appended as ``(step, theta)`` rows to a small Parquet table under
the checkpoint folder, keyed by a fingerprint of the training data and the fit
settings. A fit asked for ``steps`` starts from the furthest saved iterate not
beyond ``steps``; an interrupted run therefore loses at most the work since
its last save, and re-running a finished fit costs one read.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

SCHEMA = "step long, theta array<double>"


def rows_key(df: DataFrame, columns: list[str]) -> str:
    """Key of the rows in ``columns``: the same in any order and partitioning.

    Built from the row count and exact sums of two hashes of each row, so repeated rows count.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    found = df.agg(F.count(F.lit(1)), *sums).first()
    return hashlib.sha256(repr((columns, *map(str, found))).encode()).hexdigest()[:32]


class IterateStore:
    def __init__(self, spark: SparkSession, key: str, root: str | None = None):
        self.spark = spark
        base = root or f"{checkpoint_dir(spark)}/kestrel/fits"
        self.path = f"{base.rstrip('/')}/{key}"

    def latest(self, max_step: int) -> tuple[int, np.ndarray] | None:
        try:
            rows = (
                self.spark.read.schema(SCHEMA).parquet(self.path)
                .where(f"step <= {int(max_step)}")
                .orderBy("step", ascending=False)
                .limit(1)
                .collect()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if not rows:
            return None
        return int(rows[0]["step"]), np.array(rows[0]["theta"], dtype=np.float64)

    def save(self, step: int, theta: np.ndarray) -> None:
        self.save_many([(step, theta)])

    def save_many(self, iterates: list[tuple[int, np.ndarray]]) -> None:
        """Append several ``(step, theta)`` iterates in one small write."""
        if not iterates:
            return
        rows = [(int(step), [float(v) for v in theta]) for step, theta in iterates]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
