"""All reference SQL (DuckDB) by job name, for tests that compare engines."""

from __future__ import annotations

from furlong.plans.meetings_reference import REFERENCE_SQL as _MEETINGS
from furlong.plans.races_reference import REFERENCE_SQL as _RACES
from furlong.plans.reports_reference import REFERENCE_SQL as _REPORTS
from furlong.plans.runners_reference import REFERENCE_SQL as _RUNNERS

REFERENCE_SQL: dict[str, str] = {**_RACES, **_RUNNERS, **_MEETINGS, **_REPORTS}

# The tables each reference query reads, registered as views of the same name.
TABLES = ["feed_payloads", "meetings", "races", "race_details", "horse_results", "race_pages"]
