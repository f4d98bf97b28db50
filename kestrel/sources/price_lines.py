"""House-price text lines: validation, quarantine reasons and typed parsing.

Each row of ``price_lines`` is one line of a comma-separated file, identified
by ``(file, line_no)``. A line is valid when, after dropping one trailing
carriage return, it splits at every comma into exactly twelve fields and each
field, trimmed of spaces and tabs, is a finite decimal number. The twelve
fields are, in order: tax index, baths, lot area, floor area, garage, rooms,
bedrooms, age, build type, style, fireplace (0/1) and price; they become
columns ``c0`` to ``c11``.

Invalid lines get the first reason they fail, checked in this order:

* ``empty``       - nothing but spaces and tabs;
* ``width``       - not twelve fields;
* ``not_number``  - some field is neither a decimal number nor a non-finite word;
* ``not_finite``  - some field is a non-finite word (nan, inf, ...) or a
  decimal number too large for a double.

All checks are built-in column expressions, so validation runs inside
whole-stage code generation next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import (
    DECIMAL_NUMBER,
    NON_FINITE_WORD,
    drop_one_trailing_cr,
    strip_spaces_tabs,
)
from kestrel.session import table_path

N_FIELDS = 12
FIELD_COLUMNS = [f"c{i}" for i in range(N_FIELDS)]
REASONS = ["empty", "width", "not_number", "not_finite"]

# Fast path: twelve comma-separated decimal fields (spaces and tabs around
# each allowed) whose size cannot overflow a double: at most 200 integer digits
# and an exponent of at most two digits. Matching the whole line with one
# pattern keeps the common case inside generated code. Lines it does not match
# (invalid ones, and the rare valid number with a longer exponent) are taken
# apart field by field, which also finds their reason.
_FIELD = r"[ \t]*[+-]?([0-9]{1,200}(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?[ \t]*"
FAST_VALID_LINE = "^(" + _FIELD + ",){" + str(N_FIELDS - 1) + "}" + _FIELD + r"\z"


def read_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "price_lines"))


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), strip_spaces_tabs)


def _is_number(field: Column) -> Column:
    return field.rlike(DECIMAL_NUMBER)


def _is_non_finite_word(field: Column) -> Column:
    return field.rlike(NON_FINITE_WORD)


def _overflows(field: Column) -> Column:
    return F.abs(field.cast("double")) == F.lit(float("inf"))


def _field_values(line: Column) -> list[Column]:
    parts = F.split(line, ",", -1)
    return [parts[i].cast("double") for i in range(N_FIELDS)]


def _checked_reason(line: Column) -> Column:
    """Field-by-field checks: the first failing reason, or null when all pass."""
    fields = _fields(line)
    return (
        F.when(strip_spaces_tabs(line) == "", F.lit("empty"))
        .when(F.size(fields) != N_FIELDS, F.lit("width"))
        .when(
            F.exists(fields, lambda f: ~(_is_number(f) | _is_non_finite_word(f))),
            F.lit("not_number"),
        )
        .when(
            F.exists(fields, lambda f: _is_non_finite_word(f) | (_is_number(f) & _overflows(f))),
            F.lit("not_finite"),
        )
    )


def line_reason(value: Column) -> Column:
    """The first failing check for a raw line, or null for a valid line."""
    line = drop_one_trailing_cr(value)
    return F.when(line.rlike(FAST_VALID_LINE), F.lit(None).cast("string")).otherwise(_checked_reason(line))


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``reason`` column (null when valid)."""
    return lines.withColumn("reason", line_reason(F.col("value")))


def parse_valid(lines: DataFrame) -> DataFrame:
    """Valid lines as ``(file, line_no, c0..c11)`` doubles; invalid lines are dropped."""
    line = drop_one_trailing_cr(F.col("value"))
    values = _field_values(line)
    return (
        lines.select("file", "line_no", "value")
        .where(line.rlike(FAST_VALID_LINE) | _checked_reason(line).isNull())
        .select("file", "line_no", *[v.alias(name) for v, name in zip(values, FIELD_COLUMNS)])
    )


def parse_damaged(lines: DataFrame) -> DataFrame:
    """Lines of twelve fields of which one is no number: ``(file, line_no, missing, c0..c11)``.

    ``missing`` is the position of that field, whose column is null.
    """
    line = drop_one_trailing_cr(F.col("value"))
    numbers = F.transform(_fields(line), lambda f: F.when(_is_number(f) & ~_overflows(f), f.cast("double")))
    places = F.filter(F.sequence(F.lit(0), F.lit(N_FIELDS - 1)), lambda i: F.get("numbers", i).isNull())
    return (
        lines.where(~line.rlike(FAST_VALID_LINE)).select("file", "line_no", numbers.alias("numbers"))
        .where(F.size("numbers") == N_FIELDS).withColumn("places", places).where(F.size("places") == 1)
        .select("file", "line_no", F.get("places", F.lit(0)).alias("missing"), *[F.get("numbers", F.lit(i)).alias(c) for i, c in enumerate(FIELD_COLUMNS)])
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines as ``(file, line_no, value, reason)``."""
    return (
        lines.select("file", "line_no", "value")
        .withColumn("reason", line_reason(F.col("value")))
        .where(F.col("reason").isNotNull())
    )
