"""Feed-derived reports against plain-Python computations over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of_spark
from furlong.plans import jobs
from test_feed import classify, feed_rows, flattened

START, END = dt.date(2015, 1, 1), dt.date(2025, 6, 30)


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _days():
    d = START
    while d <= END:
        yield d
        d += dt.timedelta(days=1)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_resume_feed_backfill(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    attempts, ok = Counter(), set()
    for row in feed_rows(folder):
        attempts[row["feed_date"]] += 1
        if classify(row["payload"])[0] == "ok":
            ok.add(row["feed_date"])
    expected = [(str(d), attempts[d]) for d in _days() if d not in ok]
    got = [(str(r[0]), r[1]) for r in rows_of_spark(jobs.resume_feed_backfill(spark, folder))]
    assert_same_rows(got, expected, "resume")


def _iso(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_daily_load_coverage(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    meeting_day = {}
    n_meetings = Counter()
    for m in _table(folder, "meetings"):
        day = _iso(m["date_utc"])
        if day is not None:
            n_meetings[day] += 1
            meeting_day.setdefault(m["meeting_id"], set()).add(day)
    runners_per_race = Counter(r["race_id"] for r in _table(folder, "horse_results"))
    n_races, race_days = Counter(), defaultdict(set)
    for r in _table(folder, "races"):
        for day in meeting_day.get(r["meeting_id"], ()):
            n_races[day] += 1
            race_days[day].add(r["race_id"])
    ok = {row["feed_date"] for row in feed_rows(folder) if classify(row["payload"])[0] == "ok"}
    expected = [(str(d), n_meetings[d], n_races[d],
                 sum(runners_per_race[r] for r in race_days[d]), int(d in ok))
                for d in _days()]
    got = [(str(r[0]), *r[1:]) for r in rows_of_spark(jobs.daily_load_coverage(spark, folder))]
    assert_same_rows(got, expected, "coverage")


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_feed_group_names(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    groups, payloads, meetings = Counter(), defaultdict(set), Counter()
    for row in feed_rows(folder):
        status, _, _, _ = classify(row["payload"])
        if status == "bad_json":
            continue
        body = row["payload"] if row["payload"] and row["payload"].strip() else "{}"
        doc = json.loads(body)
        data = doc.get("data")
        items = data.get("meetingsGrouped") if isinstance(data, dict) else None
        for g in items if isinstance(items, list) else []:
            name = g.get("group") if isinstance(g, dict) else None
            name = name if name is None or isinstance(name, str) else json.dumps(name)
            ms = g.get("meetings") if isinstance(g, dict) else None
            groups[name] += 1
            payloads[name].add(row["load_seq"])
            meetings[name] += len(ms) if isinstance(ms, list) else 0
    expected = [(k, groups[k], len(payloads[k]), meetings[k]) for k in groups]
    assert_same_rows(rows_of_spark(jobs.feed_group_names(spark, folder)), expected, "groups")


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_feed_duplicate_meetings(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    meetings, _ = flattened(folder)
    by_id = defaultdict(list)
    for m in meetings:
        if m[3] is not None:
            by_id[m[3]].append(m)
    expected = []
    for mid, rows in by_id.items():
        if len(rows) < 2:
            continue
        first = min(rows, key=lambda m: (m[0], m[2]))
        variants = {tuple(m[4:]) for m in rows}
        expected.append((mid, len(rows), len({m[1] for m in rows}), first[0], str(first[1]),
                         len(variants)))
    got = [(r[0], r[1], r[2], r[3], str(r[4]), r[5])
           for r in rows_of_spark(jobs.feed_duplicate_meetings(spark, folder))]
    assert_same_rows(got, expected, "duplicates")
