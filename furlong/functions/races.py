"""Race-level value parsers: prize money, winning time and sectional time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions.text import PLAIN_NUMBER, col

# minutes ':' seconds '.' fraction, anywhere in the text
_TIME = r"([0-9]+):([0-9]+\.[0-9]+)"
# the same time followed by ' at <metres>m'
_SECTIONAL = _TIME + r"\s+at\s+([0-9]+)m"


def prize_amount(c: str | Column) -> Column:
    """'$35,000' -> 35000.0: every '$' and ',' deleted, then a plain number or NULL."""
    stripped = F.translate(col(c), "$,", "")
    pattern = "^(" + PLAIN_NUMBER + ")$"
    return F.when(stripped.rlike(pattern), stripped.try_cast("double"))


def _seconds(text: Column, pattern: str) -> Column:
    minutes = F.regexp_extract(text, pattern, 1).try_cast("double")
    seconds = F.regexp_extract(text, pattern, 2).try_cast("double")
    return F.when(text.rlike(pattern), minutes * 60 + seconds)


def winning_seconds(c: str | Column = "winning_time") -> Column:
    """First 'm:ss.f' in the text as seconds; '58.20' and '1:09' have no match."""
    return _seconds(col(c), _TIME)


def sectional_seconds(c: str | Column = "sectional_time") -> Column:
    """Seconds of the first 'm:ss.f at Nm' in the text, else NULL."""
    return _seconds(col(c), _SECTIONAL)


def sectional_distance(c: str | Column = "sectional_time") -> Column:
    """The metres of the first 'm:ss.f at Nm' in the text, else NULL."""
    text = col(c)
    return F.when(text.rlike(_SECTIONAL),
                  F.regexp_extract(text, _SECTIONAL, 3).try_cast("bigint"))
