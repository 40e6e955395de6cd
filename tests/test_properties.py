"""Property tests: the Spark parsers agree with a plain-Python statement of each rule on
generated dirty text, and no input makes a parser fail."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furlong.functions import races, runners as R

# Text built from the characters the scraped values are made of, plus odd ones.
ALPHABET = list("0123456789 .:-+$,%KkMmLlXxFfe()/kgcdTHGDAyo\t") + ["–", "—", " ", "　"]
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14))

PLAIN = re.compile(r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$", re.ASCII)


def py_num(x):
    m = PLAIN.match(x) if x is not None else None
    return float(m.group(1)) if m else None


def py_leading_int(x):
    m = re.match(r"[0-9]+", x) if x is not None else None
    return int(m.group(0)) if m and int(m.group(0)) < 2 ** 31 else None


def py_money(x):
    if x is None:
        return None
    t = x.strip().replace(",", "").upper()
    m = re.fullmatch(r"\$?\s*([0-9]+(?:\.[0-9]+)?)\s*([KM]?)\s*", t)
    if not m:
        return None
    return float(m.group(1)) * {"K": 1000.0, "M": 1000000.0, "": 1.0}[m.group(2)]


def py_fraction(x):
    if x is None:
        return 0.0
    t = x.strip().replace("%", "")
    if t in ("", "-", "–", "—", "None"):
        return 0.0
    n = py_num(t)
    return None if n is None else n / 100.0


def py_record(x):
    m = re.fullmatch(r"\s*([0-9]+)\s*:\s*([0-9]+)\s*-\s*([0-9]+)\s*-\s*([0-9]+)\s*", x or "")
    if not m or any(int(g) > 32767 for g in m.groups()):
        return (0, 0, 0, 0) if not m else tuple(int(g) if int(g) <= 32767 else 0
                                                for g in m.groups())
    return tuple(int(g) for g in m.groups())


def py_last10(x):
    kept = re.sub(r"[^0-9XFL]", "", (x or "").upper())
    runs = [10 if c == "0" else 11 if c in "FL" else int(c) for c in kept if c != "X"]
    if not runs:
        return (0.0, 0, 0, 0, 0)
    n = len(runs)
    wavg = sum((i + 1) * v for i, v in enumerate(runs)) / (n * (n + 1) / 2)
    since = len(kept.split("X")[-1])
    return (wavg, runs[-1], min(runs), sum(v <= 5 for v in runs), since)


def py_time(x):
    m = re.search(r"([0-9]+):([0-9]+\.[0-9]+)", x or "")
    return float(m.group(1)) * 60 + float(m.group(2)) if m else None


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_match_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    x = F.col("x")
    rows = df.select(
        R.barrier_number(x), R.finish(x), R.money(x), R.fraction(x), races.winning_seconds(x),
        *[R.record_part(x, p) for p in R.RECORD_PARTS], *R.last10_feature_columns(x),
    ).collect()
    for v, r in zip(values, rows):
        expected = [py_num(v), py_leading_int(v), py_money(v), py_fraction(v), py_time(v),
                    *py_record(v), *py_last10(v)]
        for got, want in zip(r, expected):
            assert _close(got, want), (v, list(r), expected)


# Fragments of event-class texts, combined at random; made up for the test.
FRAGMENTS = ["3YO+", "2 & 3-Y-O", "4&5YO", "3,4 & 5yo", "Fillies & Mares", "Mares", "C&G",
             "Colts, Horses & Geldings", "c,g&e", "E&G", "BM70", "Benchmark 84", "bm64+",
             "Rst. 64", "Rest 58", "0 - 58", "RTG75+", "Class 1", "class b", "Group 1", "LR",
             "Listed", "Open", "Maiden", "Restricted", "Trophy Race(2)", "Open Trophy Race",
             "Handicap", "Weight For Age", "WFA", "SW + P", "SW", "Set Weights", "Quality",
             "Hurdle", "Steeple", "Special Conditions", "Highweight", "Benchmark NT", "sweep",
             "Plate", "", "  "]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=5).map(" ".join),
                min_size=1, max_size=30))
def test_event_class_tokens_match_python_re(spark, texts):
    from furlong.functions import events

    df = spark.createDataFrame([(t,) for t in texts], "event_class string")
    rows = df.select(*[events.token("event_class", p) for p in events.DIMENSIONS.values()]
                     ).collect()
    for text, row in zip(texts, rows):
        for got, patterns in zip(row, events.DIMENSIONS.values()):
            m = re.search("(" + "|".join(patterns) + ")", text.lower())
            want = re.sub(r"\s+", "", m.group(0).upper()) if m else "OPEN"
            assert got == want, (text, got, want)
