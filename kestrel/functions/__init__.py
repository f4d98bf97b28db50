"""Column expressions shared by the jobs."""

from kestrel.functions.numbers import DECIMAL_NUMBER, NON_FINITE_WORD, strip_spaces_tabs
from kestrel.functions.ratios import safe_ratio
from kestrel.functions.text import TOKEN_PATTERN, WHITE_SPACE_CLASS, tokens

__all__ = [
    "DECIMAL_NUMBER",
    "NON_FINITE_WORD",
    "TOKEN_PATTERN",
    "WHITE_SPACE_CLASS",
    "safe_ratio",
    "strip_spaces_tabs",
    "tokens",
]
