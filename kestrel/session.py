"""Session helpers: the shared checkpoint folder and per-run scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``SparkContext.getCheckpointDir()`` or, when that is
    unset, from the ``spark.checkpoint.dir`` setting. Jobs that cut lineage or
    store intermediate tables need it. On a cluster a missing setting is an
    error, never a silent fall-back to a machine-local folder; only a
    ``local[...]`` session, whose executors share the driver's disk, gets a
    fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/kestrel/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it arrives in fewer partitions.

    A Parquet file is split by row groups, so a small file written as one row
    group is read by a single task. Jobs that do per-row work before their first
    shuffle (line validation, regex parsing) repartition such scans round-robin;
    scans that already have enough splits are left alone.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
