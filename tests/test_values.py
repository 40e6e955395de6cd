"""Value rules of the cleaners on hand-picked dirty inputs, including the odd ones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from furlong.functions import events, races, runners as R
from furlong.functions.text import num, unicode_trim
from furlong.plans.meetings import transform_meetings
from furlong.schemas import MEETINGS


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_prize_and_times(spark):
    assert one(spark, ["$35,000", "", None, "35k", "NaN", "-1,000.5"], races.prize_amount) == [
        35000.0, None, None, None, None, -1000.5]
    assert one(spark, ["1:09.45", "58.20", "1:09", "Time: 1:09.45 (record)", None],
               races.winning_seconds) == [69.45, None, None, 69.45, None]
    assert one(spark, ["0:34.12 at 600m", "0:34.12", "x 1:02.5  at  800m y"],
               races.sectional_seconds) == [34.12, None, 62.5]
    assert one(spark, ["0:34.12 at 600m", "0:34.12", "n/a"], races.sectional_distance) == [
        600, None, None]


@pytest.mark.parametrize("text, age, sex, kind, grade", [
    ("3YO+ Fillies & Mares BM70 Handicap", "3YO+", "FILLIES&MARES", "HANDICAP", "BM70"),
    ("2 & 3-Y-O Maiden SW + P", "2&3-Y-O", "OPEN", "SW+P", "MAIDEN"),
    ("Group 1 Weight For Age", "OPEN", "OPEN", "WEIGHTFORAGE", "GROUP1"),
    ("Quality Handicap Listed", "OPEN", "OPEN", "QUALITY", "LISTED"),
    ("Open Trophy Race", "OPEN", "OPEN", "TROPHYRACE", "OPENTROPHYRACE"),
    ("Rst. 64 C&G", "OPEN", "C&G", "OPEN", "RST.64"),
    (None, "OPEN", "OPEN", "OPEN", "OPEN"),
    ("", "OPEN", "OPEN", "OPEN", "OPEN"),
    ("Trophy Race(2) Handicap 3YO", "3YO", "OPEN", "TROPHYRACE", "TROPHYRACE(2)"),
    ("Colts, Horses & Geldings LR Quality", "OPEN", "COLTS,HORSES&GELDINGS", "QUALITY", "LR"),
])
def test_event_class_tokens(spark, text, age, sex, kind, grade):
    df = spark.createDataFrame([(text,)], "event_class string")
    row = df.select(events.age_restriction(), events.sex_restriction(), events.race_type(),
                    events.race_class()).first()
    assert tuple(row) == (age, sex, kind, grade)


def test_positions_numbers_and_flags(spark):
    assert one(spark, ["1st", "12th", "FF", "=2nd", " 3rd", None], R.finish) == [
        1, 12, None, None, None, None]
    assert one(spark, ["7", "15e", "12E", "1a", "", None, " 7 "], R.saddle_number) == [
        7, 15, 12, None, None, None, 7]
    assert one(spark, ["7", "15e", "12E", "1a", "", None], R.is_emergency) == [
        False, True, False, False, False, False]
    assert one(spark, ["7", "3F", " 7 ", "NaN", "1e5"], R.barrier_number) == [
        7.0, None, 7.0, None, None]
    assert one(spark, ["4yo", "aged"], R.age_years) == [4.0, None]
    assert one(spark, ["(58.5kg)", "(58kg cd 56.5kg)", "58kg", None], R.original_weight) == [
        58.5, 58.0, None, None]
    assert one(spark, ["(58.5kg)", "(58kg cd 56.5kg)", "58kg"], R.adjusted_weight) == [
        58.5, 56.5, None]


def test_margins_prices_and_rating(spark):
    df = spark.createDataFrame(
        [("1st", "2.5L"), ("2nd", "0.75L"), ("2nd", "Nose"), ("FF", "9L"), ("3rd", "1LL")],
        "finish_position string, margin string")
    assert [r[0] for r in df.select(R.margin_lengths()).collect()] == [0.0, 0.75, None, 9.0, 1.0]
    assert one(spark, ["4.60", "-", "$4.50", None], R.starting_price) == [4.6, None, None, None]
    assert one(spark, ["72", "-", None, ""], R.rating_value) == [72.0, 0.0, 0.0, 0.0]
    assert one(spark, ["$4.80", "$1,001", "4.8$"], R.best_win_odds) == [4.8, None, 4.8]


def test_form_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["t d (HT)", "(D/A)", "HT", "t HT", "(G) s",
                                              "None", None]], "form_letters string")
    got = [{k for k, v in r.asDict().items() if v == 1}
           for r in df.select(*R.form_flag_columns()).collect()]
    assert got == [{"has_t", "has_d", "has_HT"}, {"has_d", "has_DA"},
                   {"has_h", "has_t", "has_HT"}, {"has_h", "has_t"}, {"has_s", "has_G"},
                   set(), set()]


def test_records_money_and_percentages(spark):
    df = spark.createDataFrame([(v,) for v in ["12: 3-2-1", " 2 : 0 - 0 - 1 ", "9%", None]],
                               "career string")
    got = [tuple(r) for r in df.select(*[R.record_part("career", p) for p in R.RECORD_PARTS])
           .collect()]
    assert got == [(12, 3, 2, 1), (2, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert one(spark, ["$1,250", "$12.5k", "$1.2M", "-", None, " $ 7 K "], R.money) == [
        1250.0, 12500.0, 1200000.0, None, None, 7000.0]
    assert one(spark, ["25%", "-12%", "-", None, "n/a", "–", "—", "None", ""], R.fraction) == [
        0.25, -0.12, 0.0, 0.0, None, 0.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize("text, wavg, last, best, top5, since", [
    ("12X0F", 79 / 10, 11, 1, 2, 2),
    ("321x", 10 / 6, 1, 1, 3, 0),
    ("5-6l", 50 / 6, 11, 5, 1, 3),
    ("X", 0.0, 0, 0, 0, 0),
    ("", 0.0, 0, 0, 0, 0),
    (None, 0.0, 0, 0, 0, 0),
    ("1234567890123", None, 3, 1, 8, 13),
])
def test_last10_features(spark, text, wavg, last, best, top5, since):
    df = spark.createDataFrame([(text,)], "last_10 string")
    row = df.select(*R.last10_feature_columns()).first()
    if wavg is None:
        vals = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1, 2, 3]
        wavg = sum((i + 1) * v for i, v in enumerate(vals)) / (len(vals) * (len(vals) + 1) / 2)
    assert row[0] == pytest.approx(wavg)
    assert tuple(row[1:]) == (last, best, top5, since)


def test_transform_meetings_rules(spark):
    blank = {c: None for c in MEETINGS.fieldNames()}
    rows = [
        {**blank, "meeting_id": "1", "track_comments": "N/A", "address": "  12 Rd  ",
         "name": "BIG TRACK"},
        {**blank, "meeting_id": "2", "track_comments": "n/a", "address": " "},
        {**blank, "meeting_id": "3", "track_comments": "", "address": "　Hall "},
    ]
    df = spark.createDataFrame(rows, MEETINGS)
    got = {r.meeting_id: (r.track_comments, r.address, r.name)
           for r in transform_meetings(df).collect()}
    assert got == {"1": ("no comments", "12 rd", "big track"), "2": ("n/a", "", None),
                   "3": (None, "hall", None)}


def test_compat_flags_missing_number_as_emergency(spark):
    from furlong.plans.runners import transform_horse_results
    from furlong.schemas import HORSE_RESULTS
    blank = {c: None for c in HORSE_RESULTS.fieldNames()}
    rows = [{**blank, "race_id": "r", "running_number": v} for v in ["", "15e", "7"]]
    df = spark.createDataFrame(rows, HORSE_RESULTS)
    plain = [r.is_emergency_runner for r in transform_horse_results(df).collect()]
    compat = [r.is_emergency_runner for r in transform_horse_results(df, compat=True).collect()]
    assert plain == [False, True, False]
    assert compat == [True, True, False]


def test_white_space_of_any_kind_is_trimmed_around_values(spark):
    spaces = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(f"{c}a{c}b{c}{c}", f"{c}7{c}", f"{c}12{c}:{c}3 - 2-1{c}") for c in spaces], "t string, n string, r string")
    number = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
    digits = F.split(F.regexp_replace("r", "[^0-9:-]", ""), "[:-]").try_cast("array<smallint>")
    wrong = df.where(
        (unicode_trim("t") != F.regexp_replace("t", r"(?U)^\s+|\s+$", ""))
        | ~num("n").eqNullSafe(F.when(F.col("n").rlike(number), F.regexp_extract("n", number, 1).try_cast("double")))
        | ~R.record_counts("r").eqNullSafe(F.when(F.col("r").rlike(R._RECORD), digits)))
    assert wrong.count() == 0


def test_records_are_split_without_compiling_a_pattern_for_each(spark):
    df = spark.createDataFrame([("12: 3-2-1",)], "career string").select(R.record_counts("career").alias("counts"))
    assert df.first().counts == [12, 3, 2, 1]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"split\(.*, (\S+), -1\)", plan) == ["-"]
