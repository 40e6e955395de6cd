"""Page extraction, completeness and the page load.

Markup here is made up for the tests: the smallest pages that carry the
classes the extractors look for, plus a round trip that renders stored runner
rows into pages and reads them back.
"""

from __future__ import annotations

import gc
import html
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from furlong.plans import jobs
from furlong.plans import pages as P
from furlong.plans.pages import FORM_GRID_LABELS
from furlong.schemas import FORM_GRID_COLUMNS, RACE_DETAILS, RACE_PAGES
from furlong.session import fresh_folder, ship_package
from furlong.sources.store import TableStore

RESULTS_PAGE = """<html><body>
<div class="event-header__expand-column-row"><span class="header">Prize:</span> $35,000</div>
<div class="event-header__expand-column-row"><span class="header">Time:</span><span>1:09.45</span></div>
<div class="event-header__expand-column-row"><span class="header">Track Info</span></div>
<div class="selection-result">
  <div class="selection-result__competitor-place">2nd</div>
  <div class="selection-result__info-competitor-name"><a>4. Paper Kite</a></div>
  <span class="selection-result__info-barrier">(7)</span>
  <span class="selection-result__info-age">4yo</span>
  <span class="selection-result__info-sex">(G)</span>
  <span class="selection-result__info-trainer">T: A Example</span>
  <span class="selection-result__info-jockey">J: B Sample</span>
  <span class="selection-result__info-weight">(58kg cd 56.5kg)</span>
  <span class="selection-result__info-sire">High Wind x Folded Note</span>
  <div class="selection-result__table margin"><div class="selection-result__table-column">
    <div class="selection-result__table-column-header">400m</div>
    <div class="selection-result__table-column-details">3rd</div></div></div>
  <div class="selection-result__table odds"><div class="selection-result__table-column">
    <div class="selection-result__table-column-header">SP</div>
    <div class="selection-result__table-column-details">4.60</div>
    <div class="selection-result__table-column-details">1.80</div></div></div>
</div>
<div class="selection-result">
  <div class="selection-result__competitor-place">1st</div>
  <div class="selection-result__info-competitor-name"><a>St. Ives</a></div>
  <span class="selection-result__info-sire"><a>Sire</a> x <a>Dam</a></span>
</div>
<div class="selection-result">
  <div class="selection-result__info-competitor-name"><a>Unnumbered</a></div>
</div>
</body></html>"""

OVERVIEW_PAGE = """<html><body>
<div class="event-selection-row-container">
  <span class="horseracing-selection-details-name">4. Paper Kite</span>
  <span class="form-letters">t d (HT)</span>
  <div class="event-selection-row-right__column--rating">72</div>
  <div class="event-selection-row-right__column--lastRace">3 of 10</div>
  <span class="odds-link__odds">$4.80</span>
</div>
<div class="event-selection-row-container selection-scratched">
  <span class="horseracing-selection-details-name">5. Gone Home</span>
</div>
<div class="event-selection-row-container">
  <span class="horseracing-selection-details-name">6. Late Entry</span>
</div>
</body></html>"""

FORM_PAGE = """<html><body>
<div class="form-guide-full-form__selection">
  <div class="selection-details__name"><strong>4. Paper Kite</strong></div>
  <div class="racing-full-form-text">
    <span><strong>All:</strong> 6%</span><span><strong>Wet:</strong> 9%</span>
    <span><strong>Flucs:</strong> $5.00, $4.60</span></div>
  <div class="form-grid-box"><div class="form-grid-box__header">Wet</div>
    <div class="form-grid-box__details">3: 1-0-1</div></div>
  <div class="form-grid-box"><div class="form-grid-box__header">Mystery</div>
    <div class="form-grid-box__details">1: 1-0-0</div></div>
</div>
<div class="form-guide-full-form__selection">
  <span class="selection-details--scratched">SCR</span>
  <div class="selection-details__name"><strong>5. Gone Home</strong></div>
  <div class="racing-full-form-text"><span><strong>Dry:</strong> 50%</span></div>
</div>
<div class="form-guide-full-form__selection">
  <div class="selection-details__name"><strong>6. Late Entry</strong></div>
  <div class="racing-full-form-text"><span><strong>Dry:</strong> 11%</span>
    <span><strong>FLUCS (fixed):</strong> $9.00</span></div>
</div>
<div class="form-guide-full-form__selection">
  <div class="selection-details__name"><strong>6. Late Entry</strong></div>
  <div class="form-grid-box"><div class="form-grid-box__header">Career</div>
    <div class="form-grid-box__details">12: 3-2-1</div></div>
</div>
</body></html>"""


def pages_df(spark, rows):
    return spark.createDataFrame(rows, RACE_PAGES)


@pytest.fixture(scope="module")
def hand_pages(spark):
    ship_package(spark)
    return pages_df(spark, [
        ("R1", "results", 200, RESULTS_PAGE, 1),
        ("R1", "overview", 200, OVERVIEW_PAGE, 2),
        ("R1", "form", 200, FORM_PAGE, 3),
        ("R2", "results", 200, RESULTS_PAGE, 4),
        ("R2", "overview", 200, OVERVIEW_PAGE, 5),
        ("R2", "form", 503, "<html><body>Error 503</body></html>", 6),
        ("R3", "results", 200, RESULTS_PAGE, 7),
        ("R3", "overview", 200, OVERVIEW_PAGE, 8),
        ("R3", "form", 200, FORM_PAGE, 9),
        ("R3", "form", 404, "<html><body>Error 404</body></html>", 10),
    ])


def test_completeness_uses_the_latest_copy(hand_pages):
    sets = {r.race_id: (r.complete, r.missing) for r in P.complete_page_sets(hand_pages).collect()}
    assert sets == {"R1": (True, []), "R2": (False, ["form"]), "R3": (False, ["form"])}
    rej = {r.race_id: r.statuses for r in P.page_rejects(hand_pages).collect()}
    assert rej == {"R2": ["form:503", "overview:200", "results:200"],
                   "R3": ["form:404", "overview:200", "results:200"]}


def test_ingest_race_pages_loads_complete_races_once(spark, hand_pages):
    store = TableStore(spark, fresh_folder(spark, "test-pages"))
    out = P.ingest_race_pages(spark, hand_pages, store)
    runners = out["horse_results"].collect()
    assert {r.race_id for r in runners} == {"R1"}
    assert sorted(r.running_number for r in runners) == ["", "4", "St"]
    assert [r.race_id for r in out["race_details"].collect()] == ["R1"]
    assert sorted(r.race_id for r in out["rejects"].collect()) == ["R2", "R3"]
    again = P.ingest_race_pages(spark, hand_pages, store)
    assert again["horse_results"].count() == 3
    assert again["race_details"].count() == 1 and again["rejects"].count() == 2


def _render(race_rows):
    """Pages of one race rendered from stored runner rows."""
    e = html.escape
    res, ov, fm = [], [], []
    for r in race_rows:
        label = f"{r['running_number'].strip()}. {r['name']}"
        res.append(
            '<div class="selection-result">'
            f'<div class="selection-result__competitor-place">{e(r["finish_position"])}</div>'
            f'<div class="selection-result__info-competitor-name"><a>{e(label)}</a></div>'
            f'<span class="selection-result__info-barrier">({e(r["barrier"])})</span>'
            f'<span class="selection-result__info-age">{e(r["age"])}</span>'
            f'<span class="selection-result__info-sex">({e(r["sex"])})</span>'
            f'<span class="selection-result__info-trainer">T: {e(r["trainer"])}</span>'
            f'<span class="selection-result__info-jockey">J: {e(r["jockey"])}</span>'
            f'<span class="selection-result__info-weight">{e(r["weight"])}</span>'
            f'<span class="selection-result__info-sire">{e(r["sire"])} x {e(r["dam"])}</span>'
            '<div class="selection-result__table margin">'
            + "".join(
                '<div class="selection-result__table-column">'
                f'<div class="selection-result__table-column-header">{h}</div>'
                f'<div class="selection-result__table-column-details">{e(r[c])}</div></div>'
                for h, c in (("400m", "position_400m"), ("800m", "position_800m"),
                             ("Margin", "margin")))
            + '</div><div class="selection-result__table odds">'
            '<div class="selection-result__table-column">'
            '<div class="selection-result__table-column-header">SP</div>'
            f'<div class="selection-result__table-column-details">{e(r["sp"])}</div>'
            '</div></div></div>')
        ov.append(
            '<div class="event-selection-row-container">'
            f'<span class="horseracing-selection-details-name">{e(label)}</span>'
            f'<span class="form-letters">{e(r["form_letters"])}</span>'
            f'<div class="event-selection-row-right__column--rating">{e(r["rating"])}</div>'
            f'<div class="event-selection-row-right__column--lastRace">{e(r["last_race"])}</div>'
            f'<span class="odds-link__odds">{e(r["best_win"])}</span></div>')
        grid = "".join(
            f'<div class="form-grid-box"><div class="form-grid-box__header">{e(lab)}</div>'
            f'<div class="form-grid-box__details">{e(r[c])}</div></div>'
            for lab, c in zip(FORM_GRID_LABELS, FORM_GRID_COLUMNS))
        spans = "".join(
            f"<span><strong>{lab}:</strong> {e(r[c])}</span>"
            for lab, c in (("All", "sire_all"), ("Dry", "sire_dry"), ("Wet", "sire_wet"),
                           ("Starts", "sire_starts"), ("Flucs", "flucs")))
        fm.append(
            '<div class="form-guide-full-form__selection">'
            f'<div class="selection-details__name"><strong>{e(label)}</strong></div>'
            f'<div class="racing-full-form-text">{spans}</div>{grid}</div>')
    wrap = "<html><body>{}</body></html>".format
    return wrap("".join(res)), wrap("".join(ov)), wrap("".join(fm))


def test_races_for_dates_keeps_readable_dates_in_range(spark):
    from furlong.schemas import MEETINGS, RACES
    blank_m = {c: None for c in MEETINGS.fieldNames()}
    blank_r = {c: None for c in RACES.fieldNames()}
    meetings = spark.createDataFrame([
        {**blank_m, "meeting_id": "m1", "slug": "a", "date_utc": "2020-01-02"},
        {**blank_m, "meeting_id": "m2", "slug": "b", "date_utc": "2020-13-40"},
        {**blank_m, "meeting_id": "m3", "slug": "c", "date_utc": "2021-01-01"}], MEETINGS)
    races = spark.createDataFrame([
        {**blank_r, "race_id": "r1", "meeting_id": "m1", "slug": "race-1"},
        {**blank_r, "race_id": "r2", "meeting_id": "m2", "slug": "race-1"},
        {**blank_r, "race_id": "r3", "meeting_id": "m3", "slug": "race-1"},
        {**blank_r, "race_id": "r4", "meeting_id": "zz", "slug": "race-1"}], RACES)
    keys = P.race_page_keys(races, meetings, "2020-01-01", "2020-12-31", "https://host", "turf")
    got = sorted((r.race_id, r.kind, r.url) for r in keys.collect())
    assert got == [("r1", "form", "https://host/form-guide/turf/a/race-1/full-form"),
                   ("r1", "overview", "https://host/form-guide/turf/a/race-1/overview"),
                   ("r1", "results", "https://host/results/turf/a/race-1")]


def test_details_of_complete_races_load_behind_stored_ones(spark, hand_pages, tmp_path):
    other = hand_pages.where("race_id = 'R1'").withColumn("race_id", F.lit("R0"))
    hand_pages.unionByName(other).write.parquet(f"{tmp_path}/race_pages.parquet")
    spark.createDataFrame([("R0", *["stored"] * 7)], RACE_DETAILS).write.parquet(f"{tmp_path}/race_details.parquet")
    rows = {r.race_id: (r.total_prize, r.winning_time, r.first_prize) for r in jobs.load_race_details(spark, str(tmp_path)).collect()}
    assert rows == {"R0": ("stored",) * 3, "R1": ("$35,000", "1:09.45", None)}
