"""Reference SQL (DuckDB) for the form-study reports."""

from __future__ import annotations

from furlong.functions.events import CLASS_PATTERNS
from furlong.plans import sql_text as s

_FIN = s.leading_int("finish_position")

TRAINER_JOCKEY_COMBINATIONS_SQL = f"""
WITH r AS (SELECT lower(trainer) AS trainer, lower(jockey) AS jockey, {_FIN} AS fin
           FROM horse_results)
SELECT trainer, jockey, count(*) AS rides, count(*) FILTER (WHERE fin = 1) AS wins,
       count(*) FILTER (WHERE fin BETWEEN 1 AND 3) AS places,
       count(*) FILTER (WHERE fin = 1) / count(*) AS win_rate
FROM r WHERE trainer IS NOT NULL AND trainer <> '' AND jockey IS NOT NULL AND jockey <> ''
GROUP BY trainer, jockey"""

BARRIER_WIN_RATES_SQL = f"""
WITH r AS (SELECT race_id, {s.num('barrier')} AS barrier, {_FIN} AS fin FROM horse_results),
d AS (SELECT race_id, min(distance) AS distance FROM races GROUP BY race_id)
SELECT barrier, d.distance, count(*) AS runs, count(*) FILTER (WHERE fin = 1) AS wins,
       count(*) FILTER (WHERE fin = 1) / count(*) AS win_rate
FROM r LEFT JOIN d ON r.race_id = d.race_id
WHERE barrier IS NOT NULL GROUP BY barrier, d.distance"""

FAVOURITE_RESULTS_SQL = f"""
WITH p AS (SELECT race_id, {s.num('sp')} AS sp, {_FIN} AS fin FROM horse_results),
f AS (SELECT * FROM p WHERE sp IS NOT NULL
      QUALIFY sp = min(sp) OVER (PARTITION BY race_id)),
per AS (SELECT race_id, bool_or(fin = 1) AS won, bool_or(fin BETWEEN 1 AND 3) AS placed
        FROM f GROUP BY race_id),
c AS (SELECT race_id, min({s.token('event_class', CLASS_PATTERNS)}) AS race_class
      FROM races GROUP BY race_id)
SELECT COALESCE(c.race_class, 'OPEN') AS race_class, count(*) AS races,
       count(*) FILTER (WHERE COALESCE(won, false)) AS favourite_wins,
       count(*) FILTER (WHERE COALESCE(placed, false)) AS favourite_places,
       count(*) FILTER (WHERE COALESCE(won, false)) / count(*) AS win_rate
FROM per LEFT JOIN c ON per.race_id = c.race_id GROUP BY 1"""

REFERENCE_SQL = {
    "trainer_jockey_combinations": TRAINER_JOCKEY_COMBINATIONS_SQL,
    "barrier_win_rates": BARRIER_WIN_RATES_SQL,
    "favourite_results": FAVOURITE_RESULTS_SQL,
}
