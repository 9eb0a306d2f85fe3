"""Text cleaning as native Column expressions.

Java's ``\\s`` misses most of the characters Python treats as white space, so
the class below lists them all: ASCII space and controls, the information
separators U+001C..U+001F, next line, no-break space and the Unicode space,
line and paragraph separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
NON_WHITESPACE = "[^" + WHITESPACE_CLASS[1:]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Every run of white space to one ASCII space, then trimmed; null stays null."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_text(c: Column | str) -> Column:
    """Null to the empty string, white-space runs to one space, outer space removed."""
    return collapse_whitespace(F.coalesce(_col(c), F.lit("")))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text; a text is read up to its first other character."""
    return F.coalesce(~F.rlike(_col(c), F.lit(NON_WHITESPACE)), F.lit(True))


def split_code_label(c: Column | str) -> tuple[Column, Column]:
    """Split ``CODE: Label`` at the first colon; both halves cleaned.

    A value without a colon is all code and an empty label.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ":", 2)
    return clean_text(F.get(parts, 0)), clean_text(F.get(parts, 1))
