"""Form before a race, strength ratings and chances of winning. All horses are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.plans import jobs
from furlong.plans.form import runner_prior_form
from furlong.plans.ratings import _compare, horse_strength_ratings
from furlong.plans.winners import predict_race_winners
from furlong.schemas import HORSE_RESULTS, MEETINGS
from furlong.session import fresh_folder


def runners(spark, rows):
    """Runner rows of (meeting_id, race_id, running_number, finish_position, name); all else is empty."""
    fields = ("meeting_id", "race_id", "running_number", "finish_position", "name")
    blank = dict.fromkeys(HORSE_RESULTS.fieldNames(), "")
    return spark.createDataFrame([tuple((blank | dict(zip(fields, r, strict=True))).values()) for r in rows], HORSE_RESULTS)


def meetings(spark, dates):
    blank = dict.fromkeys(MEETINGS.fieldNames())
    return spark.createDataFrame([tuple((blank | {"meeting_id": m, "date_utc": d}).values()) for m, d in dates.items()], MEETINGS)


def test_prior_form_counts_earlier_days_only(spark):
    days = {"a": "2020-01-01", "b": "2020-01-05", "c": "2020-01-05", "d": "2021-01-05", "e": "soon"}
    table = runners(spark, [
        ("a", "1", "1", "2nd", "Comet"), ("b", "2", "1", "1st", "COMET"), ("c", "3", "1", "FF", "comet"), ("c", "3", "2", "4th", "Comet"),
        ("d", "4", "1", "3rd", "Comet"), ("e", "5", "1", "1st", "Comet"), ("gone", "6", "1", "1st", "Comet"), ("d", "4", "2", "1st", ""),
        ("d", "4", "3", "1st", None), ("b", "2", "2", "SCR", "Rush"), ("d", "4", "4", "1st", "Rush")])
    got = {(r.race_id, r.running_number): tuple(r)[2:] for r in runner_prior_form(table, meetings(spark, days)).collect()}
    first, second, last = dt.date(2020, 1, 1), dt.date(2020, 1, 5), dt.date(2021, 1, 5)
    nothing = (None,) * 6
    assert got == {
        ("1", "1"): ("comet", first, 0, 0, 0, None, None, None), ("2", "1"): ("comet", second, 1, 0, 1, first, 4, 2),
        ("3", "1"): ("comet", second, 1, 0, 1, first, 4, 2), ("3", "2"): ("comet", second, 1, 0, 1, first, 4, 2),
        ("4", "1"): ("comet", last, 4, 1, 2, second, 366, 1), ("5", "1"): ("comet", None, *nothing), ("6", "1"): ("comet", None, *nothing),
        ("4", "2"): (None, last, *nothing), ("4", "3"): (None, last, *nothing), ("2", "2"): ("rush", second, 0, 0, 0, None, None, None),
        ("4", "4"): ("rush", last, 1, 0, 0, second, 366, None)}


def exact_strengths(rows):
    """Strengths by Newton's method on the full matrix, with the comparisons won and lost."""
    races, names = defaultdict(list), {}
    for _, race, _, place, name in rows:
        if name and place[:1].isdigit():
            races[race].append((names.setdefault(name.lower(), len(names)), int(place.rstrip("stndrh"))))
    pairs = [(a, b) for field in races.values() for a, f in field for b, g in field if f < g and a != b]
    won, lost = np.array(pairs).T
    s = np.zeros(len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(s[won] - s[lost]))
        slope, bend = s.copy(), np.eye(len(s))
        np.add.at(slope, won, -p)
        np.add.at(slope, lost, p)
        for a, b, w in zip(won, lost, p * (1 - p), strict=True):
            bend[[a, b], [a, b]] += w
            bend[[a, b], [b, a]] -= w
        s -= np.linalg.solve(bend, slope)
    counts = np.bincount(won, minlength=len(s)), np.bincount(lost, minlength=len(s))
    return {n: (counts[0][i], counts[1][i], np.exp(s[i])) for n, i in names.items() if counts[0][i] + counts[1][i]}


def test_ratings_are_the_exact_maximum(spark):
    rng = random.Random(3)
    horses = [f"Horse {i}" for i in range(60)]
    rows = [("m", str(race), str(n), f"{n // 2 + 1}th", rng.choice([str.upper, str])(h))
            for race in range(80) for n, h in enumerate(sorted(rng.sample(horses, rng.randint(1, 12)), key=lambda h: int(h[6:]) + rng.gauss(0, 25)))]
    rows += [("m", "x", "1", "1st", "Lone"), ("m", "y", "1", "1st", "Twice"), ("m", "y", "2", "2nd", "twice"), ("m", "y", "3", "FF", "Horse 1"),
             ("m", "z", "1", "1st", ""), ("m", "z", "2", "2nd", "Horse 1"), ("m", "w", "1", "1st", "New"), ("m", "w", "2", "2nd", "Newer")]
    got = {r.horse: (r.n_won, r.n_lost, r.rating) for r in horse_strength_ratings(runners(spark, rows)).collect()}
    want = exact_strengths(rows)
    assert got.keys() == want.keys()
    for horse, (won, lost, rating) in want.items():
        assert got[horse][:2] == (won, lost) and got[horse][2] == pytest.approx(rating, rel=1e-3), horse
    assert horse_strength_ratings(runners(spark, rows).limit(0)).count() == 0


def test_chances_learn_from_the_past_and_never_from_later_results(spark):
    rng = random.Random(8)
    horses = {f"Horse {i}": i / 10 for i in range(40)}
    rows, dates = [], {}
    for n in range(500):
        dates[f"m{n}"] = str(dt.date(2022, 1, 1) + dt.timedelta(days=n))
        field = sorted(rng.sample(sorted(horses), 8), key=lambda h: horses[h] + rng.gauss(0, 1))
        rows += [(f"m{n}", f"r{n}", str(k), f"{k + 1}th", h) for k, h in enumerate(field)]
    days = meetings(spark, dates)
    folder = fresh_folder(spark, "test-winners")
    table = runners(spark, rows)
    got = predict_race_winners(spark, table, days, f"{folder}/a").collect()
    assert len(got) == 8 * sum(d >= "2023-01-01" for d in dates.values())
    sums = defaultdict(float)
    for r in got:
        sums[r.race_id] += r.win_probability
    assert all(s == pytest.approx(1, abs=1e-6) for s in sums.values())
    assert np.mean([-np.log(r.win_probability) for r in got if r.finish == 1]) < np.log(8) - 0.2
    assert spark.read.parquet(f"{folder}/a").count() > 5

    changed = table.withColumn("finish_position", F.when(F.substring("race_id", 2, 9).cast("int") >= 420, F.lit("1st"))
                               .otherwise(F.col("finish_position"))).withColumn("sp", F.lit("2.50"))
    again = {(r.race_id, r.running_number): r.win_probability
             for r in predict_race_winners(spark, changed, days, f"{folder}/b").collect() if int(r.race_id[1:]) <= 420}
    assert len(again) > 400
    assert all(again[k] == pytest.approx(r.win_probability, rel=1e-6) for r in got if (k := (r.race_id, r.running_number)) in again)
    nothing = predict_race_winners(spark, table, days, f"{folder}/c", split="2021-01-01").collect()
    assert {round(r.win_probability, 9) for r in nothing} == {0.125}


def test_jobs_read_the_stored_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        chances = jobs.predict_race_winners(spark, folder)
        assert chances.columns == ["race_id", "running_number", "run_date", "finish", "win_probability"]
        totals = chances.groupBy("race_id", "run_date").agg(F.sum("win_probability").alias("s"))
        assert totals.where(~F.col("s").between(1 - 1e-6, 1 + 1e-6)).isEmpty()
        assert jobs.horse_strength_ratings(spark, folder).where("rating > 0").count() > 0


def test_comparisons_are_added_up_in_compiled_code(spark):
    runs = spark.createDataFrame([("r", "a", 1), ("r", "b", 2), ("r", "b", 3), ("r", "c", 2)], "race_id string, horse string, finish int")
    compared = _compare(runs, runs.select("horse", F.lit(0.0).alias("strength")).distinct())
    assert {r.horse: (r.won, r.lost, r.gradient, r.curvature) for r in compared.collect()} == {
        "a": (3, 0, -1.5, 0.75), "b": (0, 3, 1.5, 0.75), "c": (1, 1, 0.0, 0.5)}
    assert "lambda" not in compared._jdf.queryExecution().optimizedPlan().toString()
