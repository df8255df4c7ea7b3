"""Positional fields of delimited text lines.

Lines are split the way a plain ``String.split(sep)`` does it: at every
separator, no quoting, trailing empty fields dropped. So ``"A,"`` has one
field, a blank line has one empty field and a separator-only line has none.
Spark's ``split`` keeps trailing empties, so the trailing separators are
trimmed first and separator-only lines are counted as having zero fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_SPECIAL = set(".$|()[]{}^?*+\\")


def _pattern(sep: str) -> str:
    """The separator as a literal Java regular expression.

    A single ordinary character is passed as it is: Java's ``String.split``
    then takes its fast path instead of compiling a pattern for every line.
    Anything else is quoted.
    """
    if len(sep) == 1 and sep not in _REGEX_SPECIAL:
        return sep
    return "\\Q" + sep + "\\E"


def _trimmed(value: Column, sep: str) -> Column:
    return F.rtrim(value, F.lit(sep))


def split_fields(value: str | Column, sep: str) -> Column:
    """Array of the fields of ``value`` with trailing empty fields removed."""
    return F.split(_trimmed(_as_col(value), sep), _pattern(sep), -1)


def field_count(value: str | Column, sep: str) -> Column:
    """Number of fields; 1 for a blank line, 0 for a line of separators only.

    Counted from the separators left after trimming, without building an
    array or running a regular expression.
    """
    v = _as_col(value)
    trimmed = _trimmed(v, sep)
    separators = (F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))) / len(sep)
    return F.when((trimmed == "") & (v != ""), F.lit(0)).otherwise((separators + 1).cast("int"))


def has_fields(value: str | Column, sep: str, n: int) -> Column:
    """Whether the line has at least ``n`` fields; a cheap test meant for filters.

    One field needs only that the line is not separators alone; ``n`` fields
    need ``n - 1`` separators before the trimmed end, found by one scan.
    """
    v = _as_col(value)
    trimmed = _trimmed(v, sep)
    if n <= 0:
        return F.lit(True)
    if n == 1:
        return (v == "") | (trimmed != "")
    if n == 2:
        return F.instr(trimmed, sep) > 0
    return F.length(F.substring_index(trimmed, sep, n - 1)) < F.length(trimmed)


def field_at(value: str | Column, sep: str, index: int) -> Column:
    """Field ``index`` of a line known to have more than ``index`` fields, without splitting it."""
    trimmed = _trimmed(_as_col(value), sep)
    head = F.substring_index(trimmed, sep, index + 1)
    return head if index == 0 else F.substring_index(head, sep, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` of a split array, NULL when the line is shorter."""
    return F.get(parts, index)


INTEGER_TEXT = r"\A-?[0-9]+\z"  # optional minus sign, then ASCII digits only


def parse_integer(text: Column, type_name: str) -> Column:
    """Strict decimal parse: NULL unless ``-?[0-9]+`` and within the type's range.

    ``try_cast`` alone would also accept ``+12`` and surrounding white space.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))
