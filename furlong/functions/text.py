"""Guarded parsing helpers shared by every cleaner.

All of them are plain Column expressions, so they stay inside whole-stage code
generation and never raise on dirty text: a value that does not have the
expected shape becomes NULL (or the documented default) instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits, optional fraction.
PLAIN_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# Java's \s is ASCII-only; this flag makes it cover Unicode white space too.
UNICODE_WS = r"(?U)\s"
# The characters it covers, for functions that take no pattern.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
               + "\u2028\u2029\u202f\u205f\u3000")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes NULL; any other text, white space included, is kept."""
    return F.nullif(col(c), F.lit(""))


def extract(c: str | Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern``'s group, or NULL when there is no match."""
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def num(c: str | Column) -> Column:
    """A plain number with optional surrounding white space as a double, else NULL.

    ``try_cast`` alone would accept '3F', '1d', 'NaN' and 'Infinity'; the
    pattern check rejects them first. The cast itself ignores ASCII white space around
    the number; the pattern also admits one other line end behind it.
    """
    c = col(c)
    bare = F.rtrim(c, F.lit("\x85\u2028\u2029"))
    return F.when(c.rlike(r"^\s*" + PLAIN_NUMBER + r"\s*$"), bare.try_cast("double"))


def leading_int(c: str | Column) -> Column:
    """The run of ASCII digits at the very start of the text, as an int, else NULL."""
    return F.regexp_extract(col(c), r"^([0-9]+)", 1).try_cast("int")


def unicode_trim(c: str | Column) -> Column:
    """Removes leading and trailing white space, Unicode white space included."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def delete_ws(c: str | Column) -> Column:
    """Deletes every white-space character."""
    return F.regexp_replace(col(c), r"\s+", "")


def lower(c: str | Column) -> Column:
    return F.lower(col(c))
