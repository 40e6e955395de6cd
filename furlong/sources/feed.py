"""The daily meetings feed: decoding, classifying and flattening landed payloads.

A landed payload is the JSON body of one feed response. It holds
``data.meetingsGrouped[]`` of ``{group, meetings[]}``; only the first group named
Australia (any case) is loaded. Everything here is a Column expression over
``from_json``'s nested result, so decoding, checking and flattening run inside
the scan stage with no Python in the loop and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.schemas import FEED_DOCUMENT

# Verdicts, in the order they are tested.
BAD_JSON = "bad_json"
ERRORS = "errors"
GROUP_MISSING = "group_missing"
NO_MEETINGS = "no_meetings"
OK = "ok"

DEFAULT_GROUP = "australia"

MEETING_COLUMNS = [
    "meeting_id", "name", "slug", "date_utc", "time_group", "address", "state", "country",
    "rail_position", "track_comments", "penetrometer", "weather_last_updated",
    "meeting_type", "meeting_category", "meeting_total_prize",
]

RACE_COLUMNS = [
    "race_id", "meeting_id", "slug", "event_number", "name", "distance", "event_class",
    "group_type", "track_type", "start_time", "end_time", "track_condition_overall",
    "track_condition_rating", "track_condition_surface", "is_abandoned", "place_winners",
]


def _body(payload: Column) -> Column:
    """An empty, blank or missing body counts as the empty object."""
    return F.when(payload.isNull() | payload.rlike(r"^\s*$"), F.lit("{}")).otherwise(payload)


def _is_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    Spark's reader stops after the first value and takes single quotes. Text after
    the object shows when the body stands in an array and in an object in an array:
    a stray ``]`` closes only the first early, a stray ``}`` only the second. Strict
    quotes settle the rest.
    """
    alone = ((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit('[{"body":'), body, F.lit("}]"))) == 1))
    strict = F.from_json(body, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(alone & strict & F.json_object_keys(body).isNotNull(), F.lit(False))


def read_feed(feed: DataFrame) -> DataFrame:
    """Decodes every payload: ``load_seq, feed_date, is_object, doc``.

    ``is_object`` is false for text that is not a JSON object (bad or
    truncated JSON, arrays, scalars); an empty or blank body reads as ``{}``.
    ``doc`` holds the fields the loaders use, NULL where absent or null.
    """
    body = _body(F.col("payload"))
    return feed.select(
        "load_seq", "feed_date",
        _is_object(body).alias("is_object"),
        F.from_json(body, FEED_DOCUMENT).alias("doc"),
    )


def select_group(groups: Column, name: str = DEFAULT_GROUP) -> Column:
    """The first group whose lower-cased name equals ``name``, or NULL."""
    return F.get(F.filter(groups, lambda g: F.lower(g["group"]) == name.lower()), 0)


def classify_feed(feed: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Adds the verdict of every payload, the group names it holds and its meeting count.

    Output columns: ``load_seq, feed_date, status, groups_seen, n_meetings`` and
    ``meetings`` (the chosen group's meeting list, for flattening). The
    verdict is the first failure of: not a JSON object; a non-empty top-level
    ``errors`` array; no group of that name; the group has no meetings.
    """
    parsed = read_feed(feed)
    is_object = F.col("is_object")
    groups = F.col("doc.data.meetingsGrouped")
    chosen = select_group(groups, group)
    meetings = chosen["meetings"]
    has_errors = F.coalesce(F.size(F.col("doc.errors")) > 0, F.lit(False))
    status = (
        F.when(~is_object, F.lit(BAD_JSON))
        .when(has_errors, F.lit(ERRORS))
        .when(chosen.isNull(), F.lit(GROUP_MISSING))
        .when(F.coalesce(F.size(meetings), F.lit(0)) == 0, F.lit(NO_MEETINGS))
        .otherwise(F.lit(OK))
    )
    seen = F.when(is_object, F.coalesce(
        F.transform(groups, lambda g: g["group"]), F.array().cast("array<string>")))
    return parsed.select(
        "load_seq", "feed_date",
        status.alias("status"),
        seen.alias("groups_seen"),
        F.when(is_object, F.coalesce(F.size(meetings), F.lit(0)))
        .otherwise(F.lit(0)).alias("n_meetings"),
        F.when(is_object, meetings).alias("meetings"),
    )


def feed_groups(feed: DataFrame) -> DataFrame:
    """One row per group element of every payload that decodes to a JSON object."""
    parsed = read_feed(feed).where("is_object")
    return parsed.select(
        "load_seq", "feed_date",
        F.posexplode("doc.data.meetingsGrouped").alias("group_ordinal", "g"),
    ).select(
        "load_seq", "feed_date", "group_ordinal",
        F.col("g.group").alias("group_name"),
        F.coalesce(F.size("g.meetings"), F.lit(0)).alias("n_meetings"),
    )


def flatten_meetings(classified: DataFrame) -> DataFrame:
    """One raw meeting row per meeting of every accepted payload.

    Keeps ``load_seq``, ``feed_date``, ``meeting_ordinal`` (0-based position in
    the group) and the nested ``events`` list for :func:`flatten_races`. A JSON
    null or absent field, or a null ``venue``/``country``, gives NULL.
    """
    exploded = classified.where(F.col("status") == OK).select(
        "load_seq", "feed_date", F.posexplode("meetings").alias("meeting_ordinal", "m"))
    m = F.col("m")
    return exploded.select(
        "load_seq", "feed_date", "meeting_ordinal",
        m["id"].alias("meeting_id"),
        m["name"].alias("name"),
        m["slug"].alias("slug"),
        m["meetingDateUtc"].alias("date_utc"),
        m["timeGroup"].alias("time_group"),
        m["venue"]["address"].alias("address"),
        m["state"].alias("state"),
        m["venue"]["country"]["name"].alias("country"),
        m["railPosition"].alias("rail_position"),
        m["trackComments"].alias("track_comments"),
        m["penetrometer"].alias("penetrometer"),
        m["venue"]["weatherLastUpdated"].alias("weather_last_updated"),
        m["meetingType"].alias("meeting_type"),
        m["meetingCategory"].alias("meeting_category"),
        m["totalPrizeMoney"].alias("meeting_total_prize"),
        m["events"].alias("events"),
    )


def flatten_races(meetings: DataFrame) -> DataFrame:
    """One raw race row per event of every flattened meeting, with its meeting id.

    A number too large for its column gives NULL.
    """
    exploded = meetings.select(
        "load_seq", "feed_date", "meeting_ordinal", F.col("meeting_id").alias("_meeting_id"),
        F.posexplode("events").alias("event_ordinal", "e"))
    e = F.col("e")
    return exploded.select(
        "load_seq", "feed_date", "meeting_ordinal", "event_ordinal",
        e["id"].alias("race_id"),
        F.col("_meeting_id").alias("meeting_id"),
        e["slug"].alias("slug"),
        e["eventNumber"].alias("event_number"),
        e["name"].alias("name"),
        e["distance"].try_cast("int").alias("distance"),
        e["eventClass"].alias("event_class"),
        e["groupType"].alias("group_type"),
        e["trackType"].alias("track_type"),
        e["startTime"].alias("start_time"),
        e["endTime"].alias("end_time"),
        e["trackCondition"]["overall"].alias("track_condition_overall"),
        e["trackCondition"]["rating"].alias("track_condition_rating"),
        e["trackCondition"]["surface"].alias("track_condition_surface"),
        e["isAbandoned"].alias("is_abandoned"),
        e["placeWinners"].try_cast("int").alias("place_winners"),
    )
