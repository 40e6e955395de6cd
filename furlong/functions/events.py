"""Event-class tokens: age, sex, weighting type and grade of a race.

``event_class`` is free text such as ``3YO+ Fillies & Mares BM70 Handicap``.
Each dimension is read by one regular-expression search over the lower-cased
text: the leftmost match wins, and at the same start position the alternative
listed first wins (Java's regex engine tries alternatives in order). The match
is upper-cased with its white space deleted; no match, NULL or '' gives
``OPEN``. Synonyms stay distinct ('WFA' and 'WEIGHTFORAGE', 'LR' and 'LISTED').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions.text import col

# Age restriction alternatives, in priority order.
AGE_PATTERNS = [
    r"2[-\s&/]*y[-\s]*o\+?",
    r"3[-\s&/]*y[-\s]*o\+?",
    r"4[-\s&/]*y[-\s]*o\+?",
    r"5[-\s&/]*y[-\s]*o\+?",
    r"2\s*&\s*3[-\s]*y[-\s]*o",
    r"3\s*&\s*4[-\s]*y[-\s]*o",
    r"3,4\s*&\s*5[-\s]*y[-\s]*o",
    r"4\s*&\s*5[-\s]*y[-\s]*o",
    r"open",
]

# Sex restriction alternatives, in priority order.
SEX_PATTERNS = [
    r"fillies\s*&\s*mares",
    r"fillies",
    r"mares",
    r"colts\s*,?\s*horses\s*&\s*geldings",
    r"colts\s*&\s*geldings",
    r"c,g&e",
    r"c&g",
    r"e&g",
]

# Weighting or format type alternatives, in priority order.
TYPE_PATTERNS = [
    r"weight\s*for\s*age",
    r"wfa",
    r"sw\s*\+\s*p",
    r"\bsw\b",
    r"set\s*weights",
    r"handicap",
    r"highweight",
    r"quality",
    r"hurdle",
    r"steeple",
    r"special\s*conditions",
    r"trophy\s*race",
]

# Grade or class alternatives, in priority order.
CLASS_PATTERNS = [
    r"group\s*1",
    r"group\s*2",
    r"group\s*3",
    r"lr",
    r"listed",
    r"class\s*\d{1,2}",
    r"class\s*[ab]",
    r"bm\d{2,3}\+?",
    r"benchmark\s*\d{2,3}",
    r"rtg\d{2,3}\+?",
    r"0\s*-\s*\d{2,3}",
    r"rst\.?\s*\d{2,3}",
    r"rest\.?\s*\d{2,3}",
    r"open\s*trophy\s*race",
    r"benchmark\s*nt",
    r"bmnt",
    r"maiden",
    r"restricted",
    r"trophy\s*race(?:\(\d\))?",
]

DIMENSIONS = {
    "age_restriction": AGE_PATTERNS,
    "sex_restriction": SEX_PATTERNS,
    "race_type": TYPE_PATTERNS,
    "race_class": CLASS_PATTERNS,
}


def alternation(patterns: list[str]) -> str:
    """One search pattern; (?U) gives \\s, \\d and \\b their Unicode meaning."""
    return "(?U)(" + "|".join(patterns) + ")"


def token(c: str | Column, patterns: list[str]) -> Column:
    """The token of one dimension, or 'OPEN' when nothing matches."""
    text = F.lower(col(c))
    pattern = alternation(patterns)
    found = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
    return F.coalesce(
        F.upper(F.regexp_replace(found, r"(?U)\s+", "")),
        F.lit("OPEN"),
    )


def age_restriction(c: str | Column = "event_class") -> Column:
    return token(c, AGE_PATTERNS)


def sex_restriction(c: str | Column = "event_class") -> Column:
    return token(c, SEX_PATTERNS)


def race_type(c: str | Column = "event_class") -> Column:
    return token(c, TYPE_PATTERNS)


def race_class(c: str | Column = "event_class") -> Column:
    return token(c, CLASS_PATTERNS)


def has_any_token(c: str | Column = "event_class") -> Column:
    """True when the text matches an alternative of at least one dimension."""
    text = F.lower(col(c))
    return F.coalesce(
        F.greatest(*[text.rlike(alternation(p)) for p in DIMENSIONS.values()]),
        F.lit(False),
    )
