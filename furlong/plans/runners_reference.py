"""Reference SQL (DuckDB) for the runner jobs, over views named as the tables."""

from __future__ import annotations

from furlong.plans import sql_text as s
from furlong.schemas import RECORD_COLUMNS

_KEY = "race_id, running_number"

RUNNER_FINISH_POSITION_SQL = f"""
SELECT {_KEY}, {s.leading_int('finish_position')} AS finish FROM horse_results"""

RUNNER_NUMBER_AND_EMERGENCY_SQL = f"""
SELECT {_KEY}, {s.saddle_number('running_number')} AS number,
       {s.is_emergency('running_number')} AS is_emergency_runner
FROM horse_results"""

RUNNER_BARRIER_AGE_SQL = f"""
SELECT {_KEY}, {s.num('barrier')} AS barrier_number,
       {s.num("replace(age, 'yo', '')")} AS age_years
FROM horse_results"""

RUNNER_WEIGHTS_SQL = f"""
SELECT {_KEY}, {s.original_weight('weight')} AS original_weight,
       {s.adjusted_weight('weight')} AS adjusted_weight
FROM horse_results"""

RUNNER_IN_RUN_POSITIONS_SQL = f"""
SELECT {_KEY}, {s.leading_int('position_400m')} AS pos_400,
       {s.leading_int('position_800m')} AS pos_800
FROM horse_results"""

RUNNER_MARGIN_LENGTHS_SQL = f"""
SELECT {_KEY}, {s.margin_lengths('margin', 'finish_position')} AS margin_lengths
FROM horse_results"""

RUNNER_STARTING_PRICE_SQL = f"""
SELECT {_KEY}, {s.num('sp')} AS starting_price FROM horse_results"""

RUNNER_FORM_FLAGS_SQL = f"""
SELECT {_KEY}, {', '.join(s.form_flags('form_letters'))} FROM horse_results"""

RUNNER_RATING_AND_ODDS_SQL = f"""
SELECT {_KEY}, COALESCE({s.num('rating')}, 0.0) AS rating_value,
       {s.best_win('best_win')} AS best_win_odds
FROM horse_results"""

RUNNER_MONEY_SQL = f"""
SELECT {_KEY}, {s.money('prize')} AS prize, {s.money('avg_earn')} AS avg_earn
FROM horse_results"""

RUNNER_PERCENTAGES_SQL = f"""
SELECT {_KEY}, {s.fraction('win_percent')} AS win_percent,
       {s.fraction('place_percent')} AS place_percent,
       {s.fraction('tj_win_percent')} AS tj_win_percent, {s.fraction('roi')} AS roi
FROM horse_results"""

RUNNER_LAST10_FEATURES_SQL = f"""
SELECT {_KEY}, {', '.join(s.last10('last_10'))} FROM horse_results"""

_LOWER = ["name", "sex", "trainer", "jockey", "sire", "dam"]
_PASS = ["weight", "flucs", "sire_all", "sire_dry", "sire_wet", "sire_starts", "last_race",
         "last_win", "form_letters"]

RUNNER_CLEAN_TEXT_SQL = f"""
SELECT {_KEY}, {', '.join(f"lower(NULLIF({c}, '')) AS {c}" for c in _LOWER)},
       {', '.join(f"NULLIF({c}, '') AS {c}" for c in _PASS)}
FROM horse_results"""

RUNNER_CAREER_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_KEY}, '{c}' AS record, "
    + ", ".join(f"{s.record_part(c, p)} AS {p}" for p in s.RECORD_PARTS)
    + " FROM horse_results"
    for c in RECORD_COLUMNS)

HORSE_CAREER_SUMMARY_SQL = f"""
WITH r AS (
  SELECT lower(name) AS horse, {s.leading_int('finish_position')} AS fin, {s.num('sp')} AS sp
  FROM horse_results WHERE name IS NOT NULL AND name <> '')
SELECT horse, count(*) AS starts, count(*) FILTER (WHERE fin = 1) AS wins,
       count(*) FILTER (WHERE fin BETWEEN 1 AND 3) AS places,
       min(fin) AS best_finish, avg(sp) AS mean_sp
FROM r GROUP BY horse"""

PEOPLE_STRIKE_RATES_SQL = f"""
WITH r AS (
  SELECT 'trainer' AS role, lower(trainer) AS person, {s.leading_int('finish_position')} AS fin
  FROM horse_results
  UNION ALL
  SELECT 'jockey', lower(jockey), {s.leading_int('finish_position')} FROM horse_results)
SELECT role, person, count(*) AS rides, count(*) FILTER (WHERE fin = 1) AS wins,
       count(*) FILTER (WHERE fin BETWEEN 1 AND 3) AS places,
       count(*) FILTER (WHERE fin = 1) / count(*) AS win_rate,
       count(*) FILTER (WHERE fin BETWEEN 1 AND 3) / count(*) AS place_rate
FROM r WHERE person IS NOT NULL AND person <> '' GROUP BY role, person"""

RACE_FIELD_SIZES_SQL = f"""
WITH c AS (
  SELECT race_id, count(*) AS n_runners,
         count(*) FILTER (WHERE {s.is_emergency('running_number')}) AS n_emergency,
         count({s.leading_int('finish_position')}) AS n_finishers,
         count(*) FILTER (WHERE {s.leading_int('finish_position')} = 1) AS winner_count
  FROM horse_results GROUP BY race_id)
SELECT r.race_id, COALESCE(n_runners, 0) AS n_runners, COALESCE(n_emergency, 0) AS n_emergency,
       COALESCE(n_finishers, 0) AS n_finishers, COALESCE(winner_count, 0) AS winner_count
FROM races r LEFT JOIN c ON r.race_id = c.race_id"""

STORED_RUNNER_KEY_AUDIT_SQL = f"""
SELECT race_id, {s.saddle_number('running_number')} AS number, count(*) AS n_rows,
       list_sort(list_distinct(list(running_number))) AS raw_values
FROM horse_results GROUP BY ALL HAVING count(*) >= 2"""

WIN_PERCENT_COUNTS_SQL = f"""
SELECT win_percent, count(*) AS n FROM (
  SELECT {s.fraction('win_percent')} AS win_percent FROM horse_results)
WHERE win_percent IS NOT NULL GROUP BY win_percent"""

_R = {c: f"NULLIF({c}, '')" for c in
      ["finish_position", "running_number", "barrier", "age", "weight", "margin", "sp",
       "form_letters", "rating", "best_win", "prize", "avg_earn", "win_percent",
       "place_percent", "tj_win_percent", "roi", "position_400m", "position_800m", "last_10"]
      + RECORD_COLUMNS}

TRANSFORM_HORSE_RESULTS_SQL = f"""
SELECT NULLIF(meeting_id, '') AS meeting_id, NULLIF(race_id, '') AS race_id,
  {s.leading_int(_R['finish_position'])} AS finish_position,
  {s.saddle_number(_R['running_number'])} AS running_number,
  lower(NULLIF(name, '')) AS name,
  {s.num(_R['barrier'])} AS barrier,
  {s.num(f"replace({_R['age']}, 'yo', '')")} AS age,
  lower(NULLIF(sex, '')) AS sex, lower(NULLIF(trainer, '')) AS trainer,
  lower(NULLIF(jockey, '')) AS jockey, {_R['weight']} AS weight,
  lower(NULLIF(sire, '')) AS sire, lower(NULLIF(dam, '')) AS dam,
  {s.margin_lengths(_R['margin'], _R['finish_position'])} AS margin,
  {s.num(_R['sp'])} AS sp,
  NULLIF(flucs, '') AS flucs, NULLIF(sire_all, '') AS sire_all,
  NULLIF(sire_dry, '') AS sire_dry, NULLIF(sire_wet, '') AS sire_wet,
  NULLIF(sire_starts, '') AS sire_starts, {_R['form_letters']} AS form_letters,
  COALESCE({s.num(_R['rating'])}, 0.0) AS rating, NULLIF(last_race, '') AS last_race,
  {s.best_win(_R['best_win'])} AS best_win,
  {s.money(_R['prize'])} AS prize, {s.money(_R['avg_earn'])} AS avg_earn,
  NULLIF(last_win, '') AS last_win,
  {s.fraction(_R['win_percent'])} AS win_percent,
  {s.fraction(_R['place_percent'])} AS place_percent,
  {s.fraction(_R['tj_win_percent'])} AS tj_win_percent,
  {s.fraction(_R['roi'])} AS roi,
  {s.is_emergency(_R['running_number'])} AS is_emergency_runner,
  {s.original_weight(_R['weight'])} AS original_weight,
  {s.adjusted_weight(_R['weight'])} AS adjusted_weight,
  {s.leading_int(_R['position_400m'])} AS pos_400,
  {s.leading_int(_R['position_800m'])} AS pos_800,
  {', '.join(s.form_flags(_R['form_letters']))},
  {', '.join(f"{s.record_part(_R[c], p)} AS {c}_{p}" for c in RECORD_COLUMNS
             for p in s.RECORD_PARTS)},
  {', '.join(s.last10(_R['last_10']))}
FROM horse_results"""

RUNNER_PRIOR_FORM_SQL = f"""
WITH dated AS (
  SELECT meeting_id, min({s.iso_date('date_utc')}) AS run_date FROM meetings GROUP BY meeting_id),
runs AS (
  SELECT {_KEY}, lower(NULLIF(name, '')) AS horse, run_date, {s.leading_int('finish_position')} AS finish
  FROM horse_results LEFT JOIN dated USING (meeting_id)),
days AS (SELECT DISTINCT horse, run_date FROM runs WHERE horse IS NOT NULL AND run_date IS NOT NULL),
before AS (
  SELECT d.horse, d.run_date, count(r.horse) AS prior_starts, count(*) FILTER (WHERE r.finish = 1) AS prior_wins,
         count(*) FILTER (WHERE r.finish BETWEEN 1 AND 3) AS prior_places, max(r.run_date) AS last_run_date
  FROM days d LEFT JOIN runs r ON r.horse = d.horse AND r.run_date < d.run_date GROUP BY ALL)
SELECT {_KEY}, horse, run_date, prior_starts, prior_wins, prior_places, last_run_date,
       CAST(run_date - last_run_date AS INTEGER) AS days_since_last_run,
       (SELECT min(r.finish) FROM runs r WHERE r.horse = runs.horse AND r.run_date = last_run_date) AS last_finish
FROM runs LEFT JOIN before USING (horse, run_date)"""

REFERENCE_SQL = {
    "runner_prior_form": RUNNER_PRIOR_FORM_SQL,
    "runner_finish_position": RUNNER_FINISH_POSITION_SQL,
    "runner_number_and_emergency": RUNNER_NUMBER_AND_EMERGENCY_SQL,
    "runner_barrier_age": RUNNER_BARRIER_AGE_SQL,
    "runner_weights": RUNNER_WEIGHTS_SQL,
    "runner_in_run_positions": RUNNER_IN_RUN_POSITIONS_SQL,
    "runner_margin_lengths": RUNNER_MARGIN_LENGTHS_SQL,
    "runner_starting_price": RUNNER_STARTING_PRICE_SQL,
    "runner_form_flags": RUNNER_FORM_FLAGS_SQL,
    "runner_rating_and_odds": RUNNER_RATING_AND_ODDS_SQL,
    "runner_money": RUNNER_MONEY_SQL,
    "runner_percentages": RUNNER_PERCENTAGES_SQL,
    "runner_last10_features": RUNNER_LAST10_FEATURES_SQL,
    "runner_clean_text": RUNNER_CLEAN_TEXT_SQL,
    "runner_career_records": RUNNER_CAREER_RECORDS_SQL,
    "horse_career_summary": HORSE_CAREER_SUMMARY_SQL,
    "people_strike_rates": PEOPLE_STRIKE_RATES_SQL,
    "race_field_sizes": RACE_FIELD_SIZES_SQL,
    "stored_runner_key_audit": STORED_RUNNER_KEY_AUDIT_SQL,
    "win_percent_counts": WIN_PERCENT_COUNTS_SQL,
    "transform_horse_results": TRANSFORM_HORSE_RESULTS_SQL,
}
