"""Runner-level value parsers: positions, numbers, weights, prices, form and records.

Each function maps raw scraped text to a typed value with a Column expression.
Defaults differ by feature on purpose: ratings, record counts, last-starts
features and percentages fall back to 0, the other parsers to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions.text import PLAIN_NUMBER, col, leading_int, num, unicode_trim

# ---------------------------------------------------------------- positions


def finish(c: str | Column = "finish_position") -> Column:
    """'3rd' -> 3, '12th' -> 12; text not starting with a digit gives NULL."""
    return leading_int(c)


def position_at(c: str | Column) -> Column:
    """In-run position ('3rd' at the 400 m mark) as an int, else NULL."""
    return leading_int(c)


def is_emergency(c: str | Column = "running_number") -> Column:
    """An emergency runner's raw number ends in a lower-case 'e' ('15e'; not '12E')."""
    return F.coalesce(col(c).endswith("e"), F.lit(False))


def saddle_number(c: str | Column = "running_number") -> Column:
    """Trim, lower-case, drop one trailing 'e', then an integer or NULL."""
    t = F.lower(unicode_trim(col(c)))
    t = F.regexp_replace(t, "e$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def barrier_number(c: str | Column = "barrier") -> Column:
    return num(c)


def age_years(c: str | Column = "age") -> Column:
    return num(F.replace(col(c), F.lit("yo"), F.lit("")))


# ---------------------------------------------------------------- weights

_WEIGHT = r"\(([0-9]+(?:\.[0-9]+)?)kg(?: cd ([0-9]+(?:\.[0-9]+)?)kg)?\)"


def original_weight(c: str | Column = "weight") -> Column:
    """W of the first '(Wkg)' or '(Wkg cd Akg)' in the text."""
    w = col(c)
    return F.when(w.rlike(_WEIGHT), F.regexp_extract(w, _WEIGHT, 1).try_cast("double"))


def adjusted_weight(c: str | Column = "weight") -> Column:
    """A of '(Wkg cd Akg)', or W when the weight carries no claim."""
    w = col(c)
    claim = F.nullif(F.regexp_extract(w, _WEIGHT, 2), F.lit(""))
    return F.when(
        w.rlike(_WEIGHT),
        F.coalesce(claim, F.regexp_extract(w, _WEIGHT, 1)).try_cast("double"),
    )


# ---------------------------------------------------------------- prices and margins


def margin_lengths(margin: str | Column = "margin",
                   finish_position: str | Column = "finish_position",
                   parsed_finish: Column | None = None) -> Column:
    """0 for a winner; otherwise the margin with trailing 'L's removed, as a number."""
    fin = parsed_finish if parsed_finish is not None else finish(finish_position)
    return F.when(fin == 1, F.lit(0.0)).otherwise(
        num(F.regexp_replace(col(margin), "L+$", ""))
    )


def starting_price(c: str | Column = "sp") -> Column:
    """'4.60' -> 4.6; '-', '$4.50' and other text give NULL rather than failing."""
    return num(c)


def rating_value(c: str | Column = "rating") -> Column:
    return F.coalesce(num(c), F.lit(0.0))


def best_win_odds(c: str | Column = "best_win") -> Column:
    """'$4.80' -> 4.8; '$' is trimmed from both ends only, so '$1,001' is NULL."""
    return num(F.btrim(col(c), F.lit("$")))


# ---------------------------------------------------------------- form letters

# Single-letter gear and form codes, and the flags read from whole markers.
FORM_LETTERS = ["t", "d", "s", "h", "n", "b", "o"]
FORM_FLAGS = [f"has_{x}" for x in FORM_LETTERS] + ["has_HT", "has_G", "has_DA"]


def form_flag_columns(c: str | Column = "form_letters") -> list[Column]:
    """Ten tinyint 0/1 columns, in FORM_FLAGS order.

    NULL, '' and 'None' count as empty; white space is deleted first, so
    't HT' loses its word boundary and sets only 't' and 'h'.
    """
    raw = col(c)
    s = F.when(raw.isNull() | (raw == "None"), F.lit("")).otherwise(raw)
    s = F.regexp_replace(s, r"(?U)\s+", "")
    singles = F.lower(F.regexp_replace(s, r"(?i)\(HT\)", ""))
    flags = [F.instr(singles, x) > 0 for x in FORM_LETTERS]
    flags += [
        s.rlike(r"(?iU)\(HT\)|\bHT\b"),
        s.rlike(r"(?i)\(G\)"),
        s.rlike(r"(?i)D/A"),
    ]
    return [f.cast("tinyint").alias(name) for f, name in zip(flags, FORM_FLAGS)]


# ---------------------------------------------------------------- records

# 'starts: wins-seconds-thirds'; (?U) lets the outer white space be any Unicode
# white space, which is the same as trimming first.
_RECORD = r"(?U)^\s*([0-9]+)\s*:\s*([0-9]+)\s*-\s*([0-9]+)\s*-\s*([0-9]+)\s*$"
RECORD_PARTS = ["starts", "wins", "seconds", "thirds"]


def record_counts(c: str | Column) -> Column:
    """[starts, wins, seconds, thirds] as array<smallint>, or NULL for any other text.

    One pattern check and one split per value; the four counts are then taken
    from the array, so a record is parsed once however many counts are used. The split
    is at a single character, because Java compiles any other pattern anew for every value.
    The cast ignores white space around a count, if it is ASCII.
    """
    x = col(c)
    plain = F.when(F.octet_length(x) == F.char_length(x), x).otherwise(F.regexp_replace(x, "[^0-9:-]", ""))
    counts = F.split(F.replace(plain, F.lit(":"), F.lit("-")), "-")
    return F.when(x.rlike(_RECORD), counts.try_cast("array<smallint>"))


def record_part_of(counts: Column, part: str) -> Column:
    """One count from :func:`record_counts`; a value that is not a record gives 0."""
    return F.coalesce(F.get(counts, RECORD_PARTS.index(part)), F.lit(0).cast("smallint"))


def record_part(c: str | Column, part: str) -> Column:
    return record_part_of(record_counts(c), part)


# ---------------------------------------------------------------- last starts

LAST10_FEATURES = [
    "last10_wavg_pos", "last10_last_pos", "last10_best_pos", "last10_top5",
    "last10_runs_since_spell",
]


def last10_symbols(c: str | Column = "last_10") -> Column:
    """Upper-cased last-starts text with only digits, X, F and L kept."""
    return F.regexp_replace(F.upper(F.coalesce(col(c), F.lit(""))), "[^0-9XFL]", "")


def last10_runs(kept: Column) -> Column:
    """Values of the runs (every kept symbol but X): '0' is 10, 'F' and 'L' are 11."""
    symbols = F.regexp_extract_all(kept, F.lit("[0-9FL]"), 0)
    return F.transform(
        symbols,
        lambda s: F.when(s == "0", F.lit(10))
        .when(s.isin("F", "L"), F.lit(11))
        .otherwise(s.try_cast("int")),
    )


def last10_features_of(kept: Column, runs: Column) -> list[Column]:
    """The five last-starts features from the kept symbols and their run values.

    The weighted average gives run i (1-based, left to right) weight i, so the
    most recent start counts most. A runner with no runs gets zeros; the
    string is not cut to ten symbols.
    """
    n = F.size(runs)
    weighted = F.aggregate(
        F.transform(runs, lambda v, i: v * (i + 1)), F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    has_runs = n > 0
    zero = F.lit(0).cast("smallint")
    wavg = F.when(has_runs, weighted.cast("double") / (n * (n + 1) / 2)).otherwise(0.0)
    last = F.when(has_runs, F.get(runs, n - 1)).otherwise(0)
    best = F.when(has_runs, F.array_min(runs)).otherwise(0)
    top5 = F.size(F.filter(runs, lambda v: v <= 5))
    since = F.length(F.substring_index(kept, "X", -1))
    return [
        wavg.alias("last10_wavg_pos"),
        last.cast("smallint").alias("last10_last_pos"),
        best.cast("smallint").alias("last10_best_pos"),
        F.coalesce(top5.cast("smallint"), zero).alias("last10_top5"),
        since.cast("smallint").alias("last10_runs_since_spell"),
    ]


def last10_feature_columns(c: str | Column = "last_10") -> list[Column]:
    kept = last10_symbols(c)
    return last10_features_of(kept, last10_runs(kept))


# ---------------------------------------------------------------- money and percentages

_MONEY = r"(?U)^\$?\s*([0-9]+(?:\.[0-9]+)?)\s*([KM]?)\s*$"


def money(c: str | Column) -> Column:
    """'$1,250' -> 1250, '$12.5K' -> 12500, '$1.2M' -> 1200000, other text NULL."""
    t = F.upper(F.replace(unicode_trim(col(c)), F.lit(","), F.lit("")))
    amount = F.regexp_extract(t, _MONEY, 1).try_cast("double")
    unit = F.regexp_extract(t, _MONEY, 2)
    scale = F.when(unit == "K", 1000.0).when(unit == "M", 1000000.0).otherwise(1.0)
    return F.when(t.rlike(_MONEY), amount * scale)


# Texts that mean "no value" in a percentage column: empty, a dash of any of
# three kinds, and the word None.
PERCENT_EMPTY = ["", "-", "–", "—", "None"]


def fraction(c: str | Column) -> Column:
    """'25%' -> 0.25, '-12%' -> -0.12; empty markers give 0 and other text NULL."""
    raw = col(c)
    t = F.replace(unicode_trim(raw), F.lit("%"), F.lit(""))
    return (F.when(raw.isNull() | t.isin(*PERCENT_EMPTY), F.lit(0.0))
            .otherwise(num(t) / 100.0))


PERCENT_COLUMNS = ["win_percent", "place_percent", "tj_win_percent", "roi"]
MONEY_COLUMNS = ["prize", "avg_earn"]

__all__ = [
    "PLAIN_NUMBER", "finish", "position_at", "is_emergency", "saddle_number",
    "barrier_number", "age_years", "original_weight", "adjusted_weight",
    "margin_lengths", "starting_price", "rating_value", "best_win_odds",
    "form_flag_columns", "record_part", "last10_feature_columns", "money", "fraction",
]
