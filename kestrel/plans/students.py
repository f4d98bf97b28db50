"""Student-table jobs over the ``students`` and ``student_json`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.student_store import ORDER_KEY, StudentStore, record_history
from kestrel.session import scratch_path
from kestrel.sources.students import (
    json_lines,
    json_quarantine,
    json_records,
    numeric_id,
    read_student_json,
    read_students,
    typed_students,
)


def student_table_build(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the typed student table and return it as stored."""
    path = table_path or scratch_path(spark, "students")
    typed_students(read_students(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def students_first_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` students with the smallest ids (a distributed top-n, not a full sort)."""
    students = typed_students(read_students(spark, tables_dir))
    return students.orderBy("id").limit(n).select("id", "firstName", "lastName", "age")


def student_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``young`` (age known and below 25, never null) and ``max_grade`` (100)."""
    students = typed_students(read_students(spark, tables_dir))
    return students.withColumn(
        "young", F.when(F.col("age") < 25, F.lit(True)).otherwise(F.lit(False))
    ).withColumn("max_grade", F.lit(100).cast("int"))


def student_json_load(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse JSON batches into one row per record; store records and the quarantine."""
    path = out_path or scratch_path(spark, "student_json_load")
    batches = read_student_json(spark, tables_dir)
    json_quarantine(batches).write.parquet(f"{path}/quarantine")
    json_records(batches).select(
        "batch_id", "pos", "id", "firstName", "lastName", "age"
    ).write.parquet(f"{path}/records")
    return spark.read.parquet(f"{path}/records")


def student_json_schema(spark: SparkSession, tables_dir: str, scratch: str | None = None) -> DataFrame:
    """Spark's inferred schema of the JSON batches: ``(field, type, nullable)`` per field.

    Valid payloads are written as they are, one to a line, and read back with the JSON reader, so the schema is inferred by Spark itself over every
    record (top-level arrays give one record per element), in parallel.
    """
    path = scratch or scratch_path(spark, "student_json_schema")
    json_lines(read_student_json(spark, tables_dir)).write.text(path)
    schema = spark.read.json(path).schema
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields]
    return spark.createDataFrame(rows, "field string, type string, nullable boolean")


def _counted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = json_records(read_student_json(spark, tables_dir))
    return recs.withColumn("id", numeric_id(F.col("id"))).where(F.col("id").isNotNull())


def student_source_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare typed rows with the latest JSON record per id."""
    order = F.struct(*ORDER_KEY)
    latest = _counted_records(spark, tables_dir).groupBy("id").agg(
        F.max_by(F.col("age"), order).alias("json_age")
    )
    rows = typed_students(read_students(spark, tables_dir)).select("id", F.col("age").alias("row_age"))
    joined = rows.withColumn("_in_rows", F.lit(True)).join(
        latest.withColumn("_in_json", F.lit(True)), "id", "full_outer"
    )
    status = (
        F.when(F.col("_in_json").isNull(), F.lit("only_rows"))
        .when(F.col("_in_rows").isNull(), F.lit("only_json"))
        .when(F.col("row_age").eqNullSafe(F.col("json_age")), F.lit("same"))
        .otherwise(F.lit("age_differs"))
    )
    return joined.select("id", "row_age", "json_age", status.alias("status"))


def student_upsert_from_json(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the JSON batches into the stored student table and return it as stored.

    The table is created from ``students`` where there is none yet. Batches that were merged
    before change nothing, whatever came after them.
    """
    store = StudentStore(spark, table_path or scratch_path(spark, "student_upsert"))
    if not store.exists():
        store.create(typed_students(read_students(spark, tables_dir)))
    store.set_aside(json_quarantine(read_student_json(spark, tables_dir)))
    store.merge(_counted_records(spark, tables_dir))
    return store.students()


def student_history_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which values every student record held from when to when."""
    return record_history(typed_students(read_students(spark, tables_dir)), _counted_records(spark, tables_dir))
