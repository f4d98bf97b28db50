"""Tokenising text the way the classifiers see it.

A token is a maximal run of characters that are not white space. White space
is every character with the Unicode White_Space property plus the four
information separators U+001C to U+001F (Python's ``str.split()`` treats those
as white space too). The zero-width space U+200B is *not* white space. Case,
punctuation and Unicode form are kept, so ``Click`` and ``click`` differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space code points: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. The same bracket syntax
# is understood by Java regular expressions and by RE2.
WHITE_SPACE_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

TOKEN_PATTERN = "[^" + WHITE_SPACE_CLASS + "]+"
# The same tokens for Java only. Most characters are printable ASCII and match its first range,
# instead of being compared with every range of white space.
FAST_TOKEN_PATTERN = "[!-~[^" + WHITE_SPACE_CLASS + "]]+"
# White space other than the space, for Java only. Printable ASCII is ruled out first.
RARE_SPACE_PATTERN = "[[^ -~]&&[" + WHITE_SPACE_CLASS + "]]"
BLANK_PATTERN = "^[" + WHITE_SPACE_CLASS + r"]*\z"


def tokens(text: Column | str) -> Column:
    """Array of the text's tokens in order, repeats kept; null text gives [].

    Most texts have no white space but spaces. Those are cut at each space, which takes
    much less time than finding every token with a pattern.
    """
    col = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    found = F.regexp_extract_all(col, F.lit(FAST_TOKEN_PATTERN), 0)
    return F.when(col.rlike(RARE_SPACE_PATTERN), found).otherwise(F.array_remove(F.split(col, " "), ""))


def is_blank(text: Column | str) -> Column:
    """True when a non-null text holds nothing but white space (or nothing)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(BLANK_PATTERN)
