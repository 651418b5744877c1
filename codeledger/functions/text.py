"""Column functions that clean the text of code-list cells.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on whole tables without Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at the ends of a cell: the Unicode White_Space
# set (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space)
# plus the information separators U+001C to U+001F.
_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
_STRIP_PATTERN = f"\\A{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+\\z"


def strip_whitespace(c: Column) -> Column:
    """Remove every kind of white space from both ends; inner text stays."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def is_blank(c: Column) -> Column:
    """True for null or for text made only of white space."""
    return c.isNull() | (F.length(strip_whitespace(c)) == 0)


def null_if_token(c: Column, tokens: Iterable[str]) -> Column:
    """Null when the whole cell equals one of ``tokens``, else the cell unchanged."""
    return F.when(~c.isin(list(tokens)), c)


def to_text(c: Column) -> Column:
    """Write a whole number stored as ``1234.0`` as ``1234``; other text is unchanged."""
    return F.regexp_replace(c, "\\A([0-9]+)\\.0\\z", "$1")


def restore_leading_zeros(c: Column, width: int = 5) -> Column:
    """Left-pad codes of length ``width - 2`` or ``width - 1`` with zeros.

    Shorter and longer codes pass through, so nothing is ever cut, and applying
    the function twice gives the same result as applying it once.
    """
    return F.when(F.length(c).isin(width - 2, width - 1), F.lpad(c, width, "0")).otherwise(c)


def replace_literal(c: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of ``old``, read literally and not as a pattern."""
    return F.replace(c, F.lit(old), F.lit(new))


def slice_text(c: Column, start: int, length: int) -> Column:
    """Characters ``start`` to ``start + length - 1`` (1-based); short text gives less."""
    return F.substring(c, start, length)


def concat_text(*cols: Column) -> Column:
    """Concatenate texts; a null part makes the whole result null."""
    return F.concat(*cols)


def text_length(c: Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(c)


def packed_date_text(c: Column, missing: str | None = None) -> Column:
    """Dashed ``yyyy-mm-dd`` text from a packed ``yyyymmdd`` cell, without validation.

    Every literal ``.0`` is removed first; pieces of short text are short or empty.
    A null cell gives ``missing`` (null by default).
    """
    t = replace_literal(c, ".0")
    dashed = F.concat(slice_text(t, 1, 4), F.lit("-"), slice_text(t, 5, 2), F.lit("-"), slice_text(t, 7, 2))
    if missing is None:
        return dashed
    return F.when(c.isNull(), F.lit(missing)).otherwise(dashed)


def drop_trailing_point_zero(c: Column) -> Column:
    """Remove one final ``.0``."""
    return F.regexp_replace(c, "\\.0\\z", "")


def packed_date(c: Column) -> Column:
    """Date from a packed ``yyyymmdd`` cell; malformed or impossible text gives null.

    One trailing ``.0`` is dropped; then exactly eight digits forming a real
    calendar date are required.
    """
    t = drop_trailing_point_zero(c)
    return F.when(t.rlike("\\A[0-9]{8}\\z"), F.try_to_date(t, "yyyyMMdd"))


def is_valid_packed_date(c: Column) -> Column:
    """True when :func:`packed_date` finds a date in a non-null cell."""
    return packed_date(c).isNotNull()


def words(c: Column) -> Column:
    """The words of a text in lower case, repeats kept: runs of letters and decimal digits of any script; none for a null."""
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.array().cast("array<string>"))
