"""Feed decoding, flattening and loading, checked against a plain-Python reading of the
same payloads with ``json.loads`` (a brute-force version of each job)."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of_spark
from furlong.plans import feed as feed_plan
from furlong.plans import jobs
from furlong.session import fresh_folder
from furlong.sources.store import TableStore
from furlong.sources.tables import read_table

MEETING_FIELDS = [
    ("meeting_id", ("id",)), ("name", ("name",)), ("slug", ("slug",)),
    ("date_utc", ("meetingDateUtc",)), ("time_group", ("timeGroup",)),
    ("address", ("venue", "address")), ("state", ("state",)),
    ("country", ("venue", "country", "name")), ("rail_position", ("railPosition",)),
    ("track_comments", ("trackComments",)), ("penetrometer", ("penetrometer",)),
    ("weather_last_updated", ("venue", "weatherLastUpdated")),
    ("meeting_type", ("meetingType",)), ("meeting_category", ("meetingCategory",)),
    ("meeting_total_prize", ("totalPrizeMoney",)),
]
RACE_FIELDS = [
    ("race_id", ("id",)), ("slug", ("slug",)), ("event_number", ("eventNumber",)),
    ("name", ("name",)), ("distance", ("distance",)), ("event_class", ("eventClass",)),
    ("group_type", ("groupType",)), ("track_type", ("trackType",)),
    ("start_time", ("startTime",)), ("end_time", ("endTime",)),
    ("track_condition_overall", ("trackCondition", "overall")),
    ("track_condition_rating", ("trackCondition", "rating")),
    ("track_condition_surface", ("trackCondition", "surface")),
    ("is_abandoned", ("isAbandoned",)), ("place_winners", ("placeWinners",)),
]
DOUBLE = {"penetrometer", "meeting_total_prize"}


def _get(obj, path):
    for k in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def classify(payload):
    """(status, groups_seen, n_meetings, meetings) the slow, obvious way."""
    body = payload if payload is not None and payload.strip() else "{}"
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None, 0, None
    if not isinstance(doc, dict):
        return "bad_json", None, 0, None
    groups = _get(doc, ("data", "meetingsGrouped"))
    groups = groups if isinstance(groups, list) else []
    seen = tuple(_text(g.get("group")) if isinstance(g, dict) else None for g in groups)
    first = next((g for g in groups if isinstance(g, dict) and isinstance(g.get("group"), str)
                  and g["group"].lower() == "australia"), None)
    meetings = first.get("meetings") if first is not None else None
    n = len(meetings) if isinstance(meetings, list) else 0
    errors = doc.get("errors")
    if isinstance(errors, list) and errors:
        status = "errors"
    elif first is None:
        status = "group_missing"
    elif n == 0:
        status = "no_meetings"
    else:
        status = "ok"
    return status, seen, n, meetings


def feed_rows(folder):
    return pq.read_table(os.path.join(folder, "feed_payloads.parquet")).to_pylist()


def flattened(folder):
    meetings, races = [], []
    for row in feed_rows(folder):
        status, _, _, ms = classify(row["payload"])
        if status != "ok":
            continue
        for i, m in enumerate(ms):
            vals = {c: _get(m, p) for c, p in MEETING_FIELDS}
            for c in DOUBLE:
                vals[c] = float(vals[c]) if vals[c] is not None else None
            vals = {c: (_text(v) if c not in DOUBLE else v) for c, v in vals.items()}
            meetings.append((row["load_seq"], row["feed_date"], i, *vals.values()))
            events = m.get("events") if isinstance(m, dict) else None
            for j, e in enumerate(events if isinstance(events, list) else []):
                r = {c: _get(e, p) for c, p in RACE_FIELDS}
                race = (row["load_seq"], i, j, _text(r["race_id"]), vals["meeting_id"],
                        *[r[c] if c in ("distance", "is_abandoned", "place_winners")
                          else _text(r[c]) for c, _ in RACE_FIELDS[1:]])
                races.append(race)
    return meetings, races


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_classify_matches_json_loads(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = []
    for row in feed_rows(folder):
        status, seen, n, _ = classify(row["payload"])
        expected.append((row["load_seq"], str(row["feed_date"]), status, seen, n))
    got = [(r[0], str(r[1]), *r[2:]) for r in
           rows_of_spark(jobs.classify_feed_payloads(spark, folder))]
    assert_same_rows(got, expected, "classify")


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_flatten_matches_json_loads(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    meetings, races = flattened(folder)
    got = rows_of_spark(jobs.flatten_feed_meetings(spark, folder))
    assert_same_rows([(r[0], str(r[1]), *r[2:]) for r in got],
                     [(m[0], str(m[1]), *m[2:]) for m in meetings], "meetings")
    assert_same_rows(rows_of_spark(jobs.flatten_feed_races(spark, folder)),
                     [tuple(x) for x in races], "races")


def _first_wins(stored, batch, key_index, order):
    have = {r[0] for r in stored}
    out = list(stored)
    for r in sorted(batch, key=order):
        k = r[key_index]
        if k is not None and k not in have:
            have.add(k)
            out.append(r)
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_ingest_feed_first_row_wins_and_is_idempotent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    meetings, races = flattened(folder)
    stored_m = [tuple(r.values()) for r in
                pq.read_table(os.path.join(folder, "meetings.parquet")).to_pylist()]
    stored_r = [tuple(r.values()) for r in
                pq.read_table(os.path.join(folder, "races.parquet")).to_pylist()]
    batch_m = sorted(meetings, key=lambda m: (m[0], m[2]))
    exp_m = _first_wins(stored_m, [m[3:] for m in batch_m], 0, lambda r: 0)
    batch_r = sorted(races, key=lambda r: (r[0], r[1], r[2]))
    exp_r = _first_wins(stored_r, [r[3:] for r in batch_r], 0, lambda r: 0)

    store = TableStore(spark, fresh_folder(spark, "test-ingest"),
                       {t: read_table(spark, folder, t) for t in ("meetings", "races")})
    feed = read_table(spark, folder, "feed_payloads")
    out = feed_plan.ingest_feed(spark, feed, store)
    assert_same_rows(rows_of_spark(out["meetings"]), [tuple(map(_n, r)) for r in exp_m], "m")
    assert_same_rows(rows_of_spark(out["races"]), [tuple(map(_n, r)) for r in exp_r], "r")
    counts = {t: store.read(t).count() for t in ("meetings", "races", "rejects")}
    feed_plan.ingest_feed(spark, feed, store)
    assert {t: store.read(t).count() for t in counts} == counts


def _n(v):
    return int(v) if isinstance(v, bool) else v


def test_feed_rejects_cover_every_failure(spark, sf001):
    expected = []
    for row in feed_rows(sf001):
        status, seen, _, ms = classify(row["payload"])
        if status != "ok":
            expected.append((row["load_seq"], str(row["feed_date"]), status, None,
                             seen if status == "group_missing" else None))
            continue
        for i, m in enumerate(ms):
            if _get(m, ("id",)) is None:
                expected.append((row["load_seq"], str(row["feed_date"]), "null_meeting_id", i,
                                 None))
            events = m.get("events") if isinstance(m, dict) else None
            for j, e in enumerate(events if isinstance(events, list) else []):
                if _get(e, ("id",)) is None:
                    expected.append((row["load_seq"], str(row["feed_date"]), "null_race_id",
                                     i * 1000 + j, None))
    got = [(r[0], str(r[1]), *r[2:]) for r in rows_of_spark(jobs.feed_rejects(spark, sf001))]
    assert_same_rows(got, expected, "rejects")


# Payloads made up for the test, one per failure kind and a few accepted shapes.
HAND_PAYLOADS = [
    ('{"data": {"meetingsGrouped": [{"group": "International", "meetings": [{"id": "9"}]},'
     ' {"group": "AUSTRALIA", "meetings": [{"id": "1"}, {"id": "2", "venue": null}]}]}}',
     "ok", 2),
    ('{"data": {"meetingsGrouped": [{"group": "Australia", "meetings": [{"id": "3"}]},'
     ' {"group": "australia", "meetings": [{"id": "4"}, {"id": "5"}]}]}}', "ok", 1),
    ("{oops", "bad_json", 0),
    *[('{"data": {"meetingsGrouped": [{"group": "Australia", "meetings": [{"id": "7"}]}]}}' + tail, status, n)
      for tail, status, n in [("]", "bad_json", 0), ("] text", "bad_json", 0), ("}", "bad_json", 0), ("} ]", "bad_json", 0),
                              (" {}", "bad_json", 0), (", 1", "bad_json", 0), (" \n", "ok", 1)]],
    ("[1, 2]", "bad_json", 0),
    ('{"errors": [{"message": "x"}], "data": {"meetingsGrouped": '
     '[{"group": "Australia", "meetings": [{"id": "6"}]}]}}', "errors", 1),
    ("", "group_missing", 0),
    ("   ", "group_missing", 0),
    ('{"data": null}', "group_missing", 0),
    ('{"data": {"meetingsGrouped": [{"group": "International", "meetings": []}]}}',
     "group_missing", 0),
    ('{"data": {"meetingsGrouped": [{"group": "Australia", "meetings": []}]}}',
     "no_meetings", 0),
    ('{"data": {"meetingsGrouped": [{"group": "Australia", "meetings": null}]}}',
     "no_meetings", 0),
]


def test_hand_built_payloads(spark):
    import datetime as dt
    rows = [(dt.date(2020, 1, 1 + i), p, i) for i, (p, _, _) in enumerate(HAND_PAYLOADS)]
    feed = spark.createDataFrame(rows, "feed_date date, payload string, load_seq bigint")
    got = {r.load_seq: (r.status, r.n_meetings)
           for r in feed_plan.classify_feed_payloads(feed).collect()}
    assert got == {i: (s, n) for i, (_, s, n) in enumerate(HAND_PAYLOADS)}
    flat = feed_plan.flatten_feed_meetings(feed).orderBy("load_seq", "meeting_ordinal")
    assert [r.meeting_id for r in flat.collect()] == ["1", "2", "3", "7"]
    assert flat.where("meeting_id = '2'").first().address is None


def test_oversized_numbers_become_null_and_the_rest_loads(spark):
    import datetime as dt
    event = '{"id": "r%d", "distance": %s, "placeWinners": %s}'
    payload = '{"data": {"meetingsGrouped": [{"group": "Australia", "meetings": [{"id": "m", "events": [%s, %s]}]}]}}' % (
        event % (1, "3e9", "-1e300"), event % (2, "1200", "3"))  # a made-up response with numbers beyond any column
    feed = spark.createDataFrame([(dt.date(2020, 1, 1), payload, 1)], "feed_date date, payload string, load_seq bigint")
    store = TableStore(spark, fresh_folder(spark, "test-oversized"))
    races = feed_plan.ingest_feed(spark, feed, store)["races"].collect()
    assert {(r.race_id, r.distance, r.place_winners) for r in races} == {("r1", None, None), ("r2", 1200, 3)}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_outdated_meetings_match_a_plain_comparison(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    latest = {m[3]: m for m in sorted(flattened(folder)[0], key=lambda m: (m[0], m[2]))}
    names, expected = [c for c, _ in MEETING_FIELDS], []
    for row in pq.read_table(os.path.join(folder, "meetings.parquet")).to_pylist():
        new = latest.get(row["meeting_id"])
        if new is None or row["meeting_id"] is None:
            continue
        changed = sorted(c for c, v in zip(names, new[3:], strict=True) if (row[c] if row[c] != "" else None) != (v if v != "" else None))
        if changed:
            expected.append((row["meeting_id"], new[0], str(new[1]), tuple(changed)))
    got = [(r[0], r[1], str(r[2]), r[3]) for r in rows_of_spark(jobs.outdated_meetings(spark, folder))]
    assert expected or folder_fixture == "odd"
    assert_same_rows(got, expected, "outdated")
