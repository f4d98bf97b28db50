"""The stored student table, and the history of its records.

A JSON record sets the fields that it carries. For each field the table keeps the order key
(``received_at``, ``batch_id``, ``pos``) of the record that set it last. A record therefore
changes a field only if it is newer than what the field holds: batches may be merged in any
order, in parts, or twice, and give the same table.

Layout under the store's folder::

    log/              one row per version: version, data
    data/<uuid>/      the whole table of that version
    quarantine/       payloads that could not be read, once per batch

A merge writes a new version and then its row in ``log``. A merge that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = ["firstName", "lastName", "age"]
ORDER_KEY = ["received_at", "batch_id", "pos"]
SET_BY = "struct<received_at:timestamp,batch_id:bigint,pos:int>"
LOG_SCHEMA = "version long, data string"


def _latest(field: str, order: Column) -> Column:
    """The last value of a field that is not null, with the order key of its record."""
    value = F.struct(order.cast(SET_BY).alias("set_by"), F.col(field).alias("value"))
    return F.max_by(value, F.when(F.col(field).isNotNull(), order))


def merge_records(table: DataFrame, records: DataFrame) -> DataFrame:
    """Apply JSON records to a table of ``id``, its fields and ``<field>_set_by``.

    Records of one id are reduced by partial aggregates, however many batches repeat it.
    """
    order = F.struct(*ORDER_KEY)
    news = records.groupBy("id").agg(*[_latest(f, order).alias(f"{f}_new") for f in FIELDS])
    columns = []
    for f in FIELDS:
        new, old = F.col(f"{f}_new"), F.col(f"{f}_set_by")
        newer = new.isNotNull() & (old.isNull() | (new["set_by"] > old))
        columns += [F.when(newer, new["value"]).otherwise(F.col(f)).alias(f), F.when(newer, new["set_by"]).otherwise(old).alias(f"{f}_set_by")]
    return table.join(news, "id", "full_outer").select("id", *columns)


class StudentStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _versions(self) -> list:
        log = self._read("log", LOG_SCHEMA)
        return [] if log is None else log.orderBy("version").collect()

    def _write(self, table: DataFrame) -> None:
        versions, data = self._versions(), uuid.uuid4().hex
        table.write.parquet(f"{self.path}/data/{data}")
        row = (versions[-1]["version"] + 1 if versions else 1, data)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/data/{self._versions()[-1]['data']}")

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self, students: DataFrame) -> None:
        """Store students that no record has changed yet."""
        self._write(students.select("id", *FIELDS, *[F.lit(None).cast(SET_BY).alias(f"{f}_set_by") for f in FIELDS]))

    def merge(self, records: DataFrame) -> None:
        """Store a new version with the records applied."""
        self._write(merge_records(self._table(), records))

    def set_aside(self, unreadable: DataFrame) -> None:
        """Keep unreadable payloads, those of a batch only once."""
        known = self._read("quarantine", unreadable.schema.simpleString()[7:-1].replace(":", " "))
        fresh = unreadable if known is None else unreadable.join(known.select("batch_id"), "batch_id", "left_anti")
        fresh.select(unreadable.columns).write.mode("append").parquet(f"{self.path}/quarantine")

    def students(self) -> DataFrame:
        """``(id, firstName, lastName, age)`` as of the last merge."""
        return self._table().select("id", *FIELDS)


def record_history(students: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of every student: ``id``, its fields, ``valid_from`` and ``valid_to``.

    Records count in the order of ``received_at``, ``batch_id`` and ``pos``. Those received at
    the same time make one version at most, and none if they leave all values as they were.
    Values from ``students`` hold from null on, and the latest version holds until null.

    The records of an id and time are reduced by partial aggregates first. What is left of an
    id is read in order as a stream.
    """
    within = F.struct("batch_id", "pos")
    steps = records.groupBy("id", "received_at").agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), within)).alias(f) for f in FIELDS])
    first = students.select("id", *FIELDS, F.lit(0).alias("step"), F.lit(None).cast("timestamp").alias("received_at"))
    in_order = Window.partitionBy("id").orderBy("step", "received_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = first.unionByName(steps.withColumn("step", F.lit(1))).select(
        "id", "step", "received_at", F.struct(*[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in FIELDS]).alias("state")
    )
    changed = states.select("*", F.lag("state").over(in_order).alias("before")).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("id", "state.*", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))
