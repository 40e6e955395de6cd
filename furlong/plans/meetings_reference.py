"""Reference SQL (DuckDB) for the meeting, cross-table and page-audit jobs."""

from __future__ import annotations

from furlong.plans import sql_text as s
from furlong.schemas import HORSE_RESULTS, MEETINGS, RACE_DETAILS, RACES

# Unicode white space, spelled out (RE2's \s is ASCII only).
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TRANSFORM_MEETINGS_SQL = f"""
WITH b AS (
  SELECT {', '.join(f"NULLIF({c}, '') AS {c}" if t.simpleString() == 'string' else c
                    for c, t in ((f.name, f.dataType) for f in MEETINGS.fields))}
  FROM meetings)
SELECT meeting_id, lower(name) AS name, slug, date_utc, lower(time_group) AS time_group,
  lower(regexp_replace(address, {s.q('^' + _WS + '+|' + _WS + '+$')}, '', 'g')) AS address,
  lower(state) AS state, lower(country) AS country, lower(rail_position) AS rail_position,
  lower(CASE WHEN track_comments = 'N/A' THEN 'no comments' ELSE track_comments END)
    AS track_comments,
  penetrometer, weather_last_updated, lower(meeting_type) AS meeting_type,
  lower(meeting_category) AS meeting_category, meeting_total_prize
FROM b"""

MEETING_PRIZE_BY_STATE_SQL = f"""
SELECT lower(NULLIF(state, '')) AS state,
       CAST(year({s.iso_date('date_utc')}) AS INTEGER) AS year,
       count(*) AS n_meetings, sum(meeting_total_prize) AS total_prize,
       avg(meeting_total_prize) AS mean_prize
FROM meetings GROUP BY ALL"""

MEETING_LOAD_SUMMARY_SQL = """
WITH h AS (
  SELECT meeting_id, count(DISTINCT race_id) AS n_result_races, count(*) AS n_runners
  FROM horse_results WHERE meeting_id IS NOT NULL GROUP BY meeting_id),
r AS (SELECT meeting_id, count(*) AS n_races FROM races
      WHERE meeting_id IS NOT NULL GROUP BY meeting_id),
total AS (SELECT count(*) AS n FROM horse_results WHERE meeting_id IS NOT NULL)
SELECT COALESCE(r.meeting_id, h.meeting_id) AS meeting_id, COALESCE(n_races, 0) AS n_races,
       COALESCE(n_result_races, 0) AS n_result_races, COALESCE(n_runners, 0) AS n_runners,
       COALESCE(n_runners, 0) / (SELECT n FROM total) AS share
FROM r FULL JOIN h ON r.meeting_id = h.meeting_id"""

ORPHAN_ROWS_SQL = """
SELECT 'races' AS child, 'meetings' AS parent, race_id AS child_key,
       CAST(NULL AS VARCHAR) AS running_number, meeting_id AS ref
FROM races r WHERE NOT EXISTS (SELECT 1 FROM meetings m WHERE m.meeting_id = r.meeting_id)
UNION ALL
SELECT 'race_details', 'races', race_id, NULL, race_id
FROM race_details d WHERE NOT EXISTS (SELECT 1 FROM races r WHERE r.race_id = d.race_id)
UNION ALL
SELECT 'horse_results', 'races', race_id, running_number, race_id
FROM horse_results h WHERE NOT EXISTS (SELECT 1 FROM races r WHERE r.race_id = h.race_id)"""


def _profile(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        text = f.dataType.simpleString() == "string"
        empty = f"count(*) FILTER (WHERE {f.name} = '')" if text else "0"
        blank = (f"count(*) FILTER (WHERE {f.name} <> '' AND "
                 f"regexp_matches({f.name}, {s.q('^' + _WS + '+$')}))") if text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({f.name}) AS n_null, {empty} AS n_empty, {blank} AS n_blank "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, sch) for t, sch in (("meetings", MEETINGS), ("races", RACES),
                                    ("race_details", RACE_DETAILS),
                                    ("horse_results", HORSE_RESULTS)))

RACE_PAGE_KEYS_SQL = f"""
WITH k AS (
  SELECT r.race_id, r.meeting_id, {s.iso_date('m.date_utc')} AS meeting_date,
         m.slug || '/' || r.slug AS page_slug
  FROM races r JOIN meetings m ON r.meeting_id = m.meeting_id)
SELECT race_id, meeting_id, meeting_date, page_slug, kind, url FROM (
  SELECT *, 'results' AS kind, '/results//' || page_slug AS url FROM k
  UNION ALL
  SELECT *, 'overview', '/form-guide//' || page_slug || '/overview' FROM k
  UNION ALL
  SELECT *, 'form', '/form-guide//' || page_slug || '/full-form' FROM k)
WHERE meeting_date BETWEEN DATE '2015-01-01' AND DATE '2025-06-30'"""

_USED = """
used AS (
  SELECT race_id, kind, arg_max(status, load_seq) AS status, max(load_seq) AS load_seq
  FROM race_pages GROUP BY race_id, kind)"""

RESUME_PAGE_BACKFILL_SQL = f"""
WITH keys AS ({RACE_PAGE_KEYS_SQL}),
landed AS (
  SELECT race_id, kind, arg_max(status, load_seq) AS last_status, count(*) AS attempts
  FROM race_pages GROUP BY race_id, kind)
SELECT race_id, kind, meeting_date, url, COALESCE(attempts, 0) AS attempts, last_status
FROM keys LEFT JOIN landed USING (race_id, kind)
WHERE last_status IS DISTINCT FROM 200"""

COMPLETE_PAGE_SETS_SQL = f"""
WITH {_USED},
ok AS (
  SELECT race_id, list(kind) FILTER (WHERE status = 200
           AND kind IN ('results', 'overview', 'form')) AS ok
  FROM used GROUP BY race_id)
SELECT race_id,
       len(list_filter(['form', 'overview', 'results'], lambda k: NOT list_contains(ok, k))) = 0
         AS complete,
       list_filter(['form', 'overview', 'results'], lambda k: NOT list_contains(ok, k))
         AS missing
FROM ok"""

PAGE_REJECTS_SQL = f"""
WITH {_USED},
per AS (
  SELECT race_id,
         list(kind) FILTER (WHERE status = 200 AND kind IN ('results', 'overview', 'form')) AS ok,
         list(kind || ':' || CAST(status AS VARCHAR) ORDER BY kind) AS statuses
  FROM used GROUP BY race_id)
SELECT race_id, 'incomplete_pages' AS reason,
       list_filter(['form', 'overview', 'results'], lambda k: NOT list_contains(ok, k))
         AS missing, statuses
FROM per
WHERE len(list_filter(['form', 'overview', 'results'], lambda k: NOT list_contains(ok, k))) > 0"""

PAGE_FETCH_SUMMARY_SQL = f"""
WITH {_USED}
SELECT p.kind, p.status, count(*) AS n_pages, count(DISTINCT p.race_id) AS n_races,
       count(*) FILTER (WHERE p.load_seq = u.load_seq) AS n_used
FROM race_pages p JOIN used u ON p.race_id = u.race_id AND p.kind = u.kind
GROUP BY p.kind, p.status"""

PAGE_REFETCH_AUDIT_SQL = """
SELECT race_id, kind, count(*) AS n_copies, min(load_seq) AS first_load_seq,
       max(load_seq) AS last_load_seq, arg_max(status, load_seq) AS last_status,
       (arg_min_null(html, load_seq) IS DISTINCT FROM arg_max_null(html, load_seq)) AS changed
FROM race_pages GROUP BY race_id, kind HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "transform_meetings": TRANSFORM_MEETINGS_SQL,
    "meeting_prize_by_state": MEETING_PRIZE_BY_STATE_SQL,
    "meeting_load_summary": MEETING_LOAD_SUMMARY_SQL,
    "orphan_rows": ORPHAN_ROWS_SQL,
    "missing_value_profile": MISSING_VALUE_PROFILE_SQL,
    "race_page_keys": RACE_PAGE_KEYS_SQL,
    "resume_page_backfill": RESUME_PAGE_BACKFILL_SQL,
    "complete_page_sets": COMPLETE_PAGE_SETS_SQL,
    "page_rejects": PAGE_REJECTS_SQL,
    "page_fetch_summary": PAGE_FETCH_SUMMARY_SQL,
    "page_refetch_audit": PAGE_REFETCH_AUDIT_SQL,
}
