"""Validation of numeric text fields in comma-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction
# (or a fraction alone), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Words that read as non-finite numbers, in any case: nan, inf, +inf, -inf, infinity.
NON_FINITE_WORD = r"^(?i)(nan|inf|\+inf|-inf|infinity)\z"


def strip_spaces_tabs(col: Column) -> Column:
    """Remove spaces and tabs (only those) from both ends."""
    return F.btrim(col, F.lit(" \t"))


def drop_one_trailing_cr(col: Column) -> Column:
    """Drop a single carriage return at the end of a line, if there is one."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)
