"""Declared schemas of the stored raw tables, the landing tables and the feed document.

Every raw value is kept as text exactly as it was scraped; only the handful of
columns the feed delivers as numbers or flags are typed. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _strings(names: str) -> list[T.StructField]:
    return [T.StructField(n.strip(), S) for n in names.split(",") if n.strip()]


MEETINGS = T.StructType(
    _strings("meeting_id, name, slug, date_utc, time_group, address, state, country, "
             "rail_position, track_comments")
    + [T.StructField("penetrometer", T.DoubleType())]
    + _strings("weather_last_updated, meeting_type, meeting_category")
    + [T.StructField("meeting_total_prize", T.DoubleType())]
)

RACES = T.StructType(
    _strings("race_id, meeting_id, slug, event_number, name")
    + [T.StructField("distance", T.IntegerType())]
    + _strings("event_class, group_type, track_type, start_time, end_time, "
               "track_condition_overall, track_condition_rating, track_condition_surface")
    + [T.StructField("is_abandoned", T.BooleanType()),
       T.StructField("place_winners", T.IntegerType())]
)

RACE_DETAILS = T.StructType(
    _strings("race_id, total_prize, first_prize, second_prize, third_prize, winning_time, "
             "sectional_time, track_rail_info")
)

# The 25 "starts: wins-seconds-thirds" record columns of a runner.
RECORD_COLUMNS = [
    "career", "jh", "twelve_month", "season", "track", "distance", "track_dist", "firm",
    "good", "soft", "heavy", "wet", "first_up", "second_up", "third_up", "class", "group1",
    "group2", "group3", "listed", "clockwise", "a_clockwise", "night", "synthetic", "as_fav",
]

# The 33 form-grid columns, in the order of the form page's grid labels.
FORM_GRID_COLUMNS = [
    "career", "last_10", "prize", "avg_earn", "last_win", "win_percent", "place_percent",
    "tj_win_percent", "jh", "twelve_month", "season", "track", "distance", "track_dist",
    "firm", "good", "soft", "heavy", "wet", "first_up", "second_up", "third_up", "class",
    "group1", "group2", "group3", "listed", "clockwise", "a_clockwise", "night", "synthetic",
    "as_fav", "roi",
]

# Sire statistics and price fluctuations read from the form page's text block.
SIRE_COLUMNS = ["sire_all", "sire_dry", "sire_wet", "sire_starts"]

HORSE_RESULTS_COLUMNS = [
    "meeting_id", "race_id", "finish_position", "running_number", "name", "barrier", "age",
    "sex", "trainer", "jockey", "weight", "sire", "dam", "position_400m", "position_800m",
    "margin", "sp", "flucs", "sire_all", "sire_dry", "sire_wet", "sire_starts",
    "form_letters", "rating", "last_race", "best_win",
] + FORM_GRID_COLUMNS

HORSE_RESULTS = T.StructType([T.StructField(c, S) for c in HORSE_RESULTS_COLUMNS])

FEED_PAYLOADS = T.StructType([
    T.StructField("feed_date", T.DateType()),
    T.StructField("payload", S),
    T.StructField("load_seq", T.LongType()),
])

RACE_PAGES = T.StructType([
    T.StructField("race_id", S),
    T.StructField("kind", S),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", S),
    T.StructField("load_seq", T.LongType()),
])

# Rows a load could not take, with the reason. ``reject_id`` names the rejected
# item, so recording the same rejection twice keeps one row.
REJECTS = T.StructType([
    T.StructField("reject_id", S),
    T.StructField("stage", S),
    T.StructField("load_seq", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("race_id", S),
    T.StructField("reason", S),
    T.StructField("item_ordinal", T.IntegerType()),
    T.StructField("detail", T.ArrayType(S)),
])

RAW_TABLES = {
    "meetings": MEETINGS,
    "races": RACES,
    "race_details": RACE_DETAILS,
    "horse_results": HORSE_RESULTS,
}

LANDING_TABLES = {
    "feed_payloads": FEED_PAYLOADS,
    "race_pages": RACE_PAGES,
}

# Keys the stored tables keep unique.
TABLE_KEYS = {
    "meetings": ["meeting_id"],
    "races": ["race_id"],
    "race_details": ["race_id"],
    "horse_results": ["race_id", "running_number"],
}

# The part of the feed document the loaders read. Fields absent from a payload,
# or JSON nulls, come out as NULL.
_EVENT = T.StructType([
    T.StructField("id", S),
    T.StructField("slug", S),
    T.StructField("eventNumber", S),
    T.StructField("name", S),
    T.StructField("distance", T.DoubleType()),  # whole numbers, at times written 1200.0
    T.StructField("eventClass", S),
    T.StructField("groupType", S),
    T.StructField("trackType", S),
    T.StructField("startTime", S),
    T.StructField("endTime", S),
    T.StructField("trackCondition", T.StructType([
        T.StructField("overall", S),
        T.StructField("rating", S),
        T.StructField("surface", S),
    ])),
    T.StructField("isAbandoned", T.BooleanType()),
    T.StructField("placeWinners", T.DoubleType()),
])

_MEETING = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("slug", S),
    T.StructField("meetingDateUtc", S),
    T.StructField("timeGroup", S),
    T.StructField("state", S),
    T.StructField("railPosition", S),
    T.StructField("trackComments", S),
    T.StructField("penetrometer", T.DoubleType()),
    T.StructField("meetingType", S),
    T.StructField("meetingCategory", S),
    T.StructField("totalPrizeMoney", T.DoubleType()),
    T.StructField("venue", T.StructType([
        T.StructField("address", S),
        T.StructField("weatherLastUpdated", S),
        T.StructField("country", T.StructType([T.StructField("name", S)])),
    ])),
    T.StructField("events", T.ArrayType(_EVENT)),
])

FEED_DOCUMENT = T.StructType([
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("data", T.StructType([
        T.StructField("meetingsGrouped", T.ArrayType(T.StructType([
            T.StructField("group", S),
            T.StructField("meetings", T.ArrayType(_MEETING)),
        ]))),
    ])),
])
