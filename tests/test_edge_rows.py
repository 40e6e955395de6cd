"""Odd inputs of the feed, summary and feature jobs. All rows are made up for the tests."""

import json

from furlong import schemas
from furlong.plans.features import runner_feature_table
from furlong.plans.meetings import meeting_load_summary
from furlong.sources.feed import classify_feed, flatten_meetings, flatten_races


def test_only_one_whole_json_object_is_a_payload(spark):
    bodies = ["{} trailing", "{}{}", "{'a': 1}", "[]", "1", '{"a": ', "{}", ' {"data": null} ', '{"a": "}{"}']
    feed = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                                 "load_seq long, feed_date date, payload string")
    status = {r.load_seq: r.status for r in classify_feed(feed).collect()}
    assert [status[i] for i in range(len(bodies))] == ["bad_json"] * 6 + ["group_missing"] * 3


def test_whole_numbers_may_have_a_decimal_point(spark):
    event = '{"id": "r", "distance": 1200.0, "placeWinners": 3.0}'
    meeting = f'{{"id": "m", "events": [{event}]}}'
    body = f'{{"data": {{"meetingsGrouped": [{{"group": "Australia", "meetings": [{meeting}]}}]}}}}'
    assert json.loads(body)
    feed = spark.createDataFrame([(1, None, body)], "load_seq long, feed_date date, payload string")
    race = flatten_races(flatten_meetings(classify_feed(feed))).first()
    assert (race.distance, race.place_winners) == (1200, 3)


def test_summary_without_runners(spark):
    races = spark.createDataFrame([("r", "m")], "race_id string, meeting_id string")
    runners = races.filter("false")
    row = meeting_load_summary(runners=runners, races=races).first()
    assert (row.n_races, row.n_runners, row.share) == (1, 0, None)


def test_runners_without_a_stored_race_keep_their_meeting(spark):
    def table(name, *rows):
        schema = schemas.RAW_TABLES[name]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)

    runners = table("horse_results", {"race_id": "known", "meeting_id": "m1", "name": "a"},
                    {"race_id": "unknown", "meeting_id": "m2", "name": "b"}, {"race_id": "alone", "meeting_id": "m3", "name": "c"})
    races = table("races", {"race_id": "known", "meeting_id": "m1", "slug": "first"})
    meetings = table("meetings", {"meeting_id": "m1", "state": "vic"}, {"meeting_id": "m2", "state": "nsw"})
    wide = runner_feature_table(runners, races, table("race_details"), meetings)
    assert {(r.race_id, r.state) for r in wide.select("race_id", "state").collect()} == {
        ("known", "vic"), ("unknown", "nsw"), ("alone", None)}
