"""Reference SQL (DuckDB) for the race jobs, over views ``races`` and ``race_details``."""

from __future__ import annotations

from furlong.functions.events import DIMENSIONS
from furlong.plans import sql_text as s

_RACE_COLS = ("race_id, meeting_id, slug, event_number, name, distance, event_class, "
              "group_type, track_type, start_time, end_time, track_condition_overall, "
              "track_condition_rating, track_condition_surface, is_abandoned, place_winners")
_DETAIL_COLS = ("total_prize, first_prize, second_prize, third_prize, winning_time, "
                "sectional_time, track_rail_info")
_PRIZES = ["total_prize", "first_prize", "second_prize", "third_prize"]


def _tokens(x: str) -> str:
    return ", ".join(f"{s.token(x, p)} AS {n}" for n, p in DIMENSIONS.items())


RACES_WITH_DETAILS_SQL = f"""
SELECT {', '.join('r.' + c.strip() for c in _RACE_COLS.split(','))},
       {', '.join('d.' + c.strip() for c in _DETAIL_COLS.split(','))}
FROM races r LEFT JOIN race_details d ON r.race_id = d.race_id"""

RACE_PRIZE_AMOUNTS_SQL = f"""
SELECT race_id, {', '.join(f'{s.prize(c)} AS {c}' for c in _PRIZES)} FROM race_details"""

RACE_WINNING_TIME_SQL = f"""
SELECT race_id, {s.time_seconds('winning_time')} AS winning_seconds FROM race_details"""

RACE_SECTIONAL_TIME_SQL = f"""
SELECT race_id, {s.time_seconds('sectional_time', True)} AS sectional_seconds,
       {s.sectional_distance('sectional_time')} AS sectional_distance
FROM race_details"""


def _token_sql(dimension: str) -> str:
    return (f"SELECT race_id, event_class, {s.token('event_class', DIMENSIONS[dimension])} "
            f"AS {dimension} FROM races")


RACE_AGE_RESTRICTION_SQL = _token_sql("age_restriction")
RACE_SEX_RESTRICTION_SQL = _token_sql("sex_restriction")
RACE_TYPE_TOKEN_SQL = _token_sql("race_type")
RACE_CLASS_TOKEN_SQL = _token_sql("race_class")

RACE_CLASS_SUMMARY_SQL = f"""
WITH t AS (
  SELECT {s.token('r.event_class', DIMENSIONS['race_class'])} AS race_class,
         {s.token('r.event_class', DIMENSIONS['race_type'])} AS race_type,
         {s.time_seconds('d.winning_time')} AS sec
  FROM races r LEFT JOIN race_details d ON r.race_id = d.race_id)
SELECT race_class, race_type, count(*) AS n_races, count(sec) AS n_timed,
       avg(sec) AS mean_winning_seconds
FROM t GROUP BY race_class, race_type"""

EVENT_CLASS_TOKEN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dimension, {s.token('event_class', p)} AS token, count(*) AS n "
    f"FROM races GROUP BY 2"
    for n, p in DIMENSIONS.items())

_ANY = " OR ".join(
    f"regexp_matches(lower(event_class), {s.q('(' + '|'.join(p) + ')')})"
    for p in DIMENSIONS.values())

UNCLASSIFIED_EVENT_CLASSES_SQL = f"""
SELECT event_class, count(*) AS n FROM races
WHERE event_class IS NOT NULL AND event_class <> '' AND NOT ({_ANY})
GROUP BY event_class"""

WINNING_TIME_BY_DISTANCE_SQL = f"""
WITH t AS (
  SELECT r.distance,
         CASE WHEN lower(r.track_condition_overall) IN ('', 'n/a') THEN NULL
              ELSE lower(r.track_condition_overall) END AS condition,
         {s.time_seconds('d.winning_time')} AS sec
  FROM races r JOIN race_details d ON r.race_id = d.race_id)
SELECT distance, condition, count(*) AS n, avg(sec) AS mean_seconds, min(sec) AS min_seconds
FROM t WHERE sec IS NOT NULL GROUP BY distance, condition"""

_J = {c.strip(): f"NULLIF({'d' if c.strip() in _DETAIL_COLS else 'r'}.{c.strip()}, '')"
      for c in (_RACE_COLS + ", " + _DETAIL_COLS).split(",")
      if c.strip() not in ("distance", "is_abandoned", "place_winners")}

TRANSFORM_RACES_SQL = f"""
SELECT {_J['race_id']} AS race_id, {_J['meeting_id']} AS meeting_id, {_J['slug']} AS slug,
  {_J['event_number']} AS event_number, lower({_J['name']}) AS name, r.distance,
  {_J['event_class']} AS event_class, lower({_J['group_type']}) AS group_type,
  lower({_J['track_type']}) AS track_type, {_J['start_time']} AS start_time,
  {_J['end_time']} AS end_time,
  CASE WHEN {_J['track_condition_overall']} = 'N/A' THEN NULL
       ELSE {_J['track_condition_overall']} END AS track_condition_overall,
  {_J['track_condition_rating']} AS track_condition_rating, r.is_abandoned, r.place_winners,
  {', '.join(f"{s.prize(_J[c])} AS {c}" for c in _PRIZES)},
  {s.time_seconds(_J['winning_time'])} AS winning_time,
  {s.time_seconds(_J['sectional_time'], True)} AS sectional_time,
  lower({_J['track_rail_info']}) AS track_rail_info,
  {s.sectional_distance(_J['sectional_time'])} AS sectional_distance,
  {_tokens(_J['event_class'])}
FROM races r LEFT JOIN race_details d ON r.race_id = d.race_id"""

REFERENCE_SQL = {
    "races_with_details": RACES_WITH_DETAILS_SQL,
    "race_prize_amounts": RACE_PRIZE_AMOUNTS_SQL,
    "race_winning_time": RACE_WINNING_TIME_SQL,
    "race_sectional_time": RACE_SECTIONAL_TIME_SQL,
    "race_age_restriction": RACE_AGE_RESTRICTION_SQL,
    "race_sex_restriction": RACE_SEX_RESTRICTION_SQL,
    "race_type_token": RACE_TYPE_TOKEN_SQL,
    "race_class_token": RACE_CLASS_TOKEN_SQL,
    "race_class_summary": RACE_CLASS_SUMMARY_SQL,
    "event_class_token_counts": EVENT_CLASS_TOKEN_COUNTS_SQL,
    "unclassified_event_classes": UNCLASSIFIED_EVENT_CLASSES_SQL,
    "winning_time_by_distance": WINNING_TIME_BY_DISTANCE_SQL,
    "transform_races": TRANSFORM_RACES_SQL,
}
