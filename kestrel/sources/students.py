"""Student records from typed rows and from batches of JSON text.

JSON payloads are parsed with Spark's VARIANT type (``try_parse_json``), which
keeps each value's JSON type: an ``id`` written as a number is told apart from
one written as a string, and an ``age`` that is a JSON integer is told apart
from a string of digits. Payloads that are not valid JSON parse to null and are
set aside with their ``batch_id``; nothing is dropped silently. Where an object
repeats a key, its last value counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import table_path

REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def read_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "students"))


def read_student_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "student_json"))


def typed_students(students: DataFrame) -> DataFrame:
    """``(id bigint, age bigint, firstName string, lastName string)``, values as stored."""
    return students.select(
        F.col("id").cast("long").alias("id"),
        F.col("age").cast("long").alias("age"),
        F.col("firstName").cast("string").alias("firstName"),
        F.col("lastName").cast("string").alias("lastName"),
    )


def _json_age(record: Column) -> Column:
    raw = F.variant_get(record, "$.age", "variant")
    kind = F.schema_of_variant(raw)
    text = F.try_variant_get(record, "$.age", "string")
    return (
        F.when(kind.isin(INTEGER_TYPES), F.try_variant_get(record, "$.age", "bigint"))
        .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    )


def _is_one_value(payload: Column) -> Column:
    """Whether the payload is a single JSON value with nothing after it.

    The parser stops at the end of the first value. So the payload is put inside an object
    and inside an array, each with a mark behind it: no other text leaves both marks in place.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), payload, F.lit(',"end":true}')))
    in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]')))
    ends = F.try_variant_get(in_object, "$.end", "boolean") & (F.try_variant_get(in_array, "$[1]", "string") == "end")
    return F.coalesce(ends, F.lit(False))


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let JSON parsers made meanwhile accept repeated keys; the session keeps its own setting."""
    before = spark.conf.get(REPEATED_KEYS_CONF)
    spark.conf.set(REPEATED_KEYS_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS_CONF, before)


def parsed_payloads(student_json: DataFrame) -> DataFrame:
    """Adds ``doc``: the payload as VARIANT, null for null or invalid JSON."""
    with _repeated_keys_allowed(student_json.sparkSession):
        return student_json.withColumn("doc", F.when(_is_one_value(F.col("payload")), F.try_parse_json("payload")))


def json_quarantine(student_json: DataFrame) -> DataFrame:
    """``(batch_id, received_at, payload, reason)`` for null and invalid payloads."""
    parsed = parsed_payloads(student_json)
    return parsed.where(F.col("doc").isNull()).select(
        "batch_id",
        "received_at",
        "payload",
        F.when(F.col("payload").isNull(), F.lit("null_payload")).otherwise(F.lit("invalid_json")).alias("reason"),
    )


def json_records(student_json: DataFrame) -> DataFrame:
    """One row per object of each valid payload.

    Columns: ``batch_id, received_at, pos`` (0-based index in the array, 0 for a
    lone object), ``id`` (string as written; numbers as their digits),
    ``firstName``, ``lastName`` and ``age`` (bigint for a JSON integer or a string
    of ASCII digits, else null). Absent and JSON-null fields are null; unknown
    keys are ignored.
    """
    doc = F.col("doc")
    kind = F.schema_of_variant(doc)
    elements = (
        F.when(kind.startswith("ARRAY"), F.variant_get(doc, "$", "array<variant>"))
        .when(kind.startswith("OBJECT"), F.array(doc))
    )
    exploded = parsed_payloads(student_json).select(
        "batch_id", "received_at", F.posexplode(elements).alias("pos", "rec")
    )
    rec = F.col("rec")
    return exploded.where(F.schema_of_variant(rec).startswith("OBJECT")).select(
        "batch_id",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(rec, "$.id", "string").alias("id"),
        F.try_variant_get(rec, "$.firstName", "string").alias("firstName"),
        F.try_variant_get(rec, "$.lastName", "string").alias("lastName"),
        _json_age(rec).alias("age"),
    )


def numeric_id(id_text: Column) -> Column:
    """The id as bigint when, trimmed of spaces, it is ASCII digits; else null."""
    trimmed = F.btrim(id_text, F.lit(" "))
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))


def json_lines(student_json: DataFrame) -> DataFrame:
    """Each valid payload as written, on one line (``value``); JSON has line breaks only between tokens."""
    return parsed_payloads(student_json).where(F.col("doc").isNotNull()).select(
        F.regexp_replace("payload", r"[\r\n]+", " ").alias("value")
    )
