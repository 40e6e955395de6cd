"""Loading landed race pages into the stored race_details and horse_results tables.

A race loads only when the used copy (highest load_seq) of each of its three
pages has status 200; any other race is rejected whole. Results, overview and
form rows are merged by exact horse name within the race, shaped into the 59
raw runner columns and loaded: details first-wins, runners last-wins per
(race_id, running_number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions.text import unicode_trim
from furlong.operators.keyed import last_per_key
from furlong.operators.rejects import as_rejects
from furlong.operators.windows import carry_forward
from furlong.schemas import FORM_GRID_COLUMNS, HORSE_RESULTS_COLUMNS, SIRE_COLUMNS
from furlong.session import ship_package, work_root
from furlong.sources.calendar import iso_date
from furlong.sources.pages import FORM, OVERVIEW, PAGE_KINDS, RESULTS, parse_used_pages, used_pages
from furlong.sources.store import TableStore

# Results-page header labels and the race_details columns they fill.
DETAIL_LABELS = {
    "Prize": "total_prize",
    "1st": "first_prize",
    "2nd": "second_prize",
    "3rd": "third_prize",
    "Time": "winning_time",
    "Sectional Time": "sectional_time",
    "Track Info": "track_rail_info",
}

# Form-grid box headers, in the order of the columns they fill (FORM_GRID_COLUMNS).
FORM_GRID_LABELS = [
    "Career", "Last 10", "Prize", "Avg Earn", "Last Win", "Win %", "Place %", "T/J Win %",
    "J/H", "12 Month", "Season", "Track", "Distance", "Track/Dist", "Firm", "Good", "Soft",
    "Heavy", "Wet", "1st Up", "2nd Up", "3rd Up", "Class", "Group 1", "Group 2", "Group 3",
    "Listed", "Clockwise", "A-Clockwise", "Night", "Synthetic", "As Fav", "ROI $",
]

# Form-page text spans: sire statistics by exact label; flucs by any label
# starting with 'flucs' in any case.
SIRE_LABELS = {"All": "sire_all", "Dry": "sire_dry", "Wet": "sire_wet", "Starts": "sire_starts"}
CARRIED_COLUMNS = SIRE_COLUMNS + ["flucs"]


# ---------------------------------------------------------------- small expressions


def _last_value(pairs: Column, match) -> Column:
    """Value of the last (label, value) pair whose label satisfies ``match``, else NULL."""
    return F.try_element_at(F.filter(pairs, lambda p: match(p["label"])), F.lit(-1))["value"]


def _equals(label: str):
    return lambda lab: lab == label


def _on_label(match):
    return lambda p: match(p["label"])


def split_runner_label(text: Column) -> tuple[Column, Column]:
    """'4. Name' -> ('4', 'Name') split at the first dot, both trimmed; no dot: ('', text)."""
    has_dot = F.instr(text, ".") > 0
    number = F.when(has_dot, unicode_trim(F.substring_index(text, ".", 1))).otherwise("")
    rest = F.substring(text, F.instr(text, ".") + 1, 1 << 30)
    name = F.when(has_dot, unicode_trim(rest)).otherwise(text)
    return number, name


def split_pedigree(text: Column) -> tuple[Column, Column]:
    """'Sire x Dam' split at the first ' x '; with none the dam is ''."""
    pos = F.instr(text, " x ")
    sire = F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)).otherwise(text)
    dam = F.when(pos > 0, F.substring(text, pos + 3, 1 << 30)).otherwise("")
    return sire, dam


def strip_parentheses(text: Column) -> Column:
    """'(7)' -> '7': parentheses trimmed from both ends (barrier, sex)."""
    return F.btrim(text, F.lit("()"))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Every ``prefix`` ('T:' or 'J:') deleted, then the text trimmed (trainer, jockey)."""
    return unicode_trim(F.replace(text, F.lit(prefix), F.lit("")))


def _after_colon(text: Column) -> Column:
    """The text after the first ':', trimmed; '' when there is no colon."""
    return F.when(F.instr(text, ":") > 0,
                  unicode_trim(F.substring(text, F.instr(text, ":") + 1, 1 << 30))
                  ).otherwise(F.lit(""))


# ---------------------------------------------------------------- page completeness


def complete_page_sets(pages: DataFrame) -> DataFrame:
    """Per race with landed pages: whether all three used pages have status 200,
    and which of the three kinds lack one (alphabetical)."""
    used = used_pages(pages)
    good = F.when((F.col("status") == 200) & F.col("kind").isin(*PAGE_KINDS), F.col("kind"))
    per_race = used.groupBy("race_id").agg(F.collect_set(good).alias("ok"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(k) for k in PAGE_KINDS]), "ok"))
    return per_race.select("race_id", (F.size(missing) == 0).alias("complete"),
                           missing.alias("missing"))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Races whose page set is incomplete, with the missing kinds and used statuses."""
    used = used_pages(pages)
    per_race = used.groupBy("race_id").agg(
        F.array_sort(F.collect_list(F.struct("kind", F.concat_ws(
            ":", "kind", F.col("status").cast("string")).alias("text")))).alias("s"))
    sets = complete_page_sets(pages).where(~F.col("complete"))
    return sets.join(per_race, "race_id").select(
        "race_id", F.lit("incomplete_pages").alias("reason"), "missing",
        F.transform("s", lambda x: x["text"]).alias("statuses"))


# ---------------------------------------------------------------- extraction


def race_details_from(parsed: DataFrame) -> DataFrame:
    """One details row per parsed results page; absent labels NULL, the last repeat wins."""
    pages = parsed.where(F.col("kind") == RESULTS)
    cols = [_last_value(F.col("details"), _equals(label)).alias(col)
            for label, col in DETAIL_LABELS.items()]
    return pages.select("race_id", *cols, "load_seq")


def results_from(parsed: DataFrame) -> DataFrame:
    """One raw row per result block, in page order (``ordinal``)."""
    blocks = parsed.where(F.col("kind") == RESULTS).select(
        "race_id", "load_seq", F.explode("results").alias("b"))
    b = F.col("b")
    number, name = split_runner_label(b["name_text"])
    sire, dam = split_pedigree(b["sire_text"])
    cols = b["margin_cols"]
    pos_400 = _last_value(cols, lambda lab: F.instr(lab, "400") > 0)
    pos_800 = _last_value(cols, lambda lab: (F.instr(lab, "800") > 0) & (F.instr(lab, "400") == 0))
    margin = _last_value(cols, lambda lab: (F.instr(lab, "Margin") > 0)
                         & (F.instr(lab, "400") == 0) & (F.instr(lab, "800") == 0))
    sp = _last_value(b["odds_cols"], lambda lab: lab == "SP")
    return blocks.select(
        "race_id", b["ordinal"].alias("ordinal"),
        b["place"].alias("place"),
        number.alias("running_number"), name.alias("name"),
        strip_parentheses(b["barrier"]).alias("barrier"),
        b["age"].alias("age"),
        strip_parentheses(b["sex"]).alias("sex"),
        strip_prefix(b["trainer"], "T:").alias("trainer"),
        strip_prefix(b["jockey"], "J:").alias("jockey"),
        b["weight"].alias("weight"),
        sire.alias("sire"), dam.alias("dam"),
        F.coalesce(pos_400, F.lit("")).alias("position_400m"),
        F.coalesce(pos_800, F.lit("")).alias("position_800m"),
        F.coalesce(margin, F.lit("")).alias("margin"),
        F.coalesce(sp, F.lit("")).alias("sp"),
        "load_seq",
    )


def overview_from(parsed: DataFrame) -> DataFrame:
    """One row per unscratched runner container; ordinal counts every container."""
    rows = parsed.where(F.col("kind") == OVERVIEW).select(
        "race_id", F.explode("overview").alias("o")).where(~F.col("o.scratched"))
    o = F.col("o")
    _, name = split_runner_label(o["name_text"])
    return rows.select(
        "race_id", o["ordinal"].alias("ordinal"), name.alias("name"),
        o["form_letters"].alias("form_letters"), o["rating"].alias("rating"),
        o["last_race"].alias("last_race"), o["best_win"].alias("best_win"))


def form_with_presence(parsed: DataFrame) -> DataFrame:
    """One row per unscratched runner block with the grid and spans pivoted.

    Also returns ``has_<column>`` flags saying whether the block carried each
    sire-statistic or flucs span (used by :func:`carry_forward_sire_stats`).
    ``ordinal`` is the block's 0-based position among the unscratched blocks.
    """
    blocks = parsed.where(F.col("kind") == FORM).select(
        "race_id", F.filter("form", lambda f: ~f["scratched"]).alias("kept"))
    rows = blocks.select("race_id", F.posexplode("kept").alias("ordinal", "f"))
    f = F.col("f")
    _, name = split_runner_label(f["name_text"])
    grid = [F.coalesce(_last_value(f["grid"], _equals(label)), F.lit("")).alias(c)
            for label, c in zip(FORM_GRID_LABELS, FORM_GRID_COLUMNS)]
    span_matchers = {c: _equals(label) for label, c in SIRE_LABELS.items()}
    span_matchers["flucs"] = lambda lab: F.startswith(F.lower(lab), F.lit("flucs"))
    spans, present = [], []
    for c, match in span_matchers.items():
        text = _last_value(f["spans"], match)
        spans.append(F.coalesce(_after_colon(text), F.lit("")).alias(c))
        present.append(F.exists(f["spans"], _on_label(match)).alias(f"has_{c}"))
    return rows.select("race_id", F.col("ordinal").cast("int").alias("ordinal"),
                       name.alias("name"), *grid, *spans, *present)


def form_from(parsed: DataFrame, compat: bool = False) -> DataFrame:
    """One row per unscratched form block with grid and spans pivoted.

    With ``compat`` two legacy loading behaviours are kept, for comparison
    with runner tables loaded that way: a block without a sire-statistic or
    flucs span takes the previous block's value in the race, and the sire's
    'Wet' percentage replaces the runner's own 'Wet' record.
    """
    form = form_with_presence(parsed)
    if compat:
        form = carry_forward(form, {c: f"has_{c}" for c in CARRIED_COLUMNS}, ["race_id"],
                             ["ordinal"]).withColumn("wet", F.col("sire_wet"))
    return form.drop(*[f"has_{c}" for c in CARRIED_COLUMNS])


def carry_forward_sire_stats(parsed: DataFrame) -> DataFrame:
    """Form rows where a runner without a sire-statistic or flucs span takes the
    nearest earlier runner's value in the same race ('' before any)."""
    form = form_with_presence(parsed).select(
        "race_id", "ordinal", "name", *CARRIED_COLUMNS,
        *[f"has_{c}" for c in CARRIED_COLUMNS])
    filled = carry_forward(form, {c: f"has_{c}" for c in CARRIED_COLUMNS},
                           ["race_id"], ["ordinal"])
    return filled.select("race_id", "ordinal", "name", *CARRIED_COLUMNS)


# ---------------------------------------------------------------- merge


def merge_runner_sources(results: DataFrame, overview: DataFrame, form: DataFrame,
                         race_meetings: DataFrame | None = None) -> DataFrame:
    """The 59-column raw runner batch, plus ``load_seq`` and ``ordinal`` for ordering.

    Every result row is kept and enriched with the last overview and the last
    form row of the same race and exactly the same name; fields without a
    match are ''. ``race_meetings`` (race_id, meeting_id) supplies the meeting
    id when given (the least one if a race id is stored twice). All joins are on race_id (at most a few dozen runners per
    race), so no key is hot.
    """
    ov = last_per_key(overview, ["race_id", "name"], ["ordinal"]).drop("ordinal")
    fm = last_per_key(form, ["race_id", "name"], ["ordinal"]).drop("ordinal")
    merged = results.join(ov, ["race_id", "name"], "left").join(fm, ["race_id", "name"], "left")
    if race_meetings is not None:
        one_per_race = race_meetings.groupBy("race_id").agg(F.min("meeting_id").alias("meeting_id"))
        merged = merged.join(one_per_race, "race_id", "left")
    else:
        merged = merged.withColumn("meeting_id", F.lit(None).cast("string"))
    renamed = {"finish_position": "place"}
    cols = [F.coalesce(F.col(renamed.get(c, c)), F.lit("")).alias(c)
            for c in HORSE_RESULTS_COLUMNS]
    return merged.select(*cols, "load_seq", "ordinal")


def unmatched_runner_names(results: DataFrame, overview: DataFrame, form: DataFrame,
                           complete: DataFrame) -> DataFrame:
    """Result runners of complete races with no same-named overview or form row."""
    ok = complete.where("complete").select("race_id")
    res = results.join(ok, "race_id", "left_semi")
    ov = overview.select("race_id", "name").distinct().withColumn("in_overview", F.lit(True))
    fm = form.select("race_id", "name").distinct().withColumn("in_form", F.lit(True))
    flagged = res.join(ov, ["race_id", "name"], "left").join(fm, ["race_id", "name"], "left")
    return flagged.select(
        "race_id", "ordinal", "name",
        F.coalesce("in_overview", F.lit(False)).alias("in_overview"),
        F.coalesce("in_form", F.lit(False)).alias("in_form"),
    ).where(~F.col("in_overview") | ~F.col("in_form"))


# ---------------------------------------------------------------- keys and the load


def races_for_dates(races: DataFrame, meetings: DataFrame, start, end) -> DataFrame:
    """Races whose meeting's date (yyyy-mm-dd) lies in [start, end], with both slugs.

    Races without a stored meeting or with an unreadable date are left out.
    Meetings are the small side of the join (a few races each).
    """
    from furlong.sources.calendar import as_date
    m = meetings.select("meeting_id", iso_date("date_utc").alias("meeting_date"),
                        F.col("slug").alias("meeting_slug"))
    return races.select("race_id", "meeting_id", F.col("slug").alias("race_slug")).join(
        m, "meeting_id").where(
        F.col("meeting_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def race_page_keys(races: DataFrame, meetings: DataFrame, start, end, base: str = "",
                   section: str = "") -> DataFrame:
    """The three page addresses of every race whose meeting date is in [start, end].

    ``section`` is the site's path segment for the sport.
    """
    kept = races_for_dates(races, meetings, start, end)
    page_slug = F.concat(F.col("meeting_slug"), F.lit("/"), F.col("race_slug"))
    kinds = F.array(
        F.struct(F.lit(RESULTS).alias("kind"),
                 F.concat(F.lit(f"{base}/results/{section}/"), page_slug).alias("url")),
        F.struct(F.lit(OVERVIEW).alias("kind"),
                 F.concat(F.lit(f"{base}/form-guide/{section}/"), page_slug,
                          F.lit("/overview")).alias("url")),
        F.struct(F.lit(FORM).alias("kind"),
                 F.concat(F.lit(f"{base}/form-guide/{section}/"), page_slug,
                          F.lit("/full-form")).alias("url")),
    )
    return kept.select("race_id", "meeting_id", "meeting_date", page_slug.alias("page_slug"),
                       F.explode(kinds).alias("k")).select(
        "race_id", "meeting_id", "meeting_date", "page_slug", "k.kind", "k.url")


def pages_to_fetch(keys: DataFrame, pages: DataFrame) -> DataFrame:
    """Those of ``keys`` (from ``race_page_keys``) whose latest landed copy is missing or failed.

    ``attempts`` counts the copies landed so far, and ``last_status`` is the latest one's.
    """
    landed = used_pages(pages).select("race_id", "kind", F.col("status").alias("last_status"), "n_copies")
    return (keys.join(landed, ["race_id", "kind"], "left")
            .where(~F.col("last_status").eqNullSafe(F.lit(200)))
            .select("race_id", "kind", "meeting_date", "url",
                    F.coalesce("n_copies", F.lit(0).cast("bigint")).alias("attempts"), "last_status"))


def of_complete_races(rows: DataFrame, complete: DataFrame) -> DataFrame:
    """Those of ``rows`` whose race has all its pages."""
    return rows.join(complete.where("complete").select("race_id"), "race_id", "left_semi")


def page_set_outputs(spark: SparkSession, pages: DataFrame,
                     race_meetings: DataFrame | None = None,
                     compat: bool = False, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """What a set of landed pages contributes, race by race.

    ``details``: one row per complete race (with ``load_seq``); ``runners``:
    the merged raw runner rows of complete races, last row per
    (race_id, running_number); ``rejects``: incomplete races. Every output
    depends only on the pages of its own race. The completeness verdicts and
    the parsed pages are checkpointed once and shared by all three. ``parsed`` holds
    the records of the used pages where they have been read already.
    """
    work_root(spark)
    ship_package(spark)
    complete = complete_page_sets(pages).checkpoint()
    ok = complete.where("complete").select("race_id")
    parsed = parse_used_pages(pages) if parsed is None else parsed
    parsed = parsed.join(ok, "race_id", "left_semi").checkpoint()
    merged = merge_runner_sources(results_from(parsed), overview_from(parsed),
                                  form_from(parsed, compat), race_meetings)
    return {
        "details": race_details_from(parsed),
        "runners": last_per_key(merged, ["race_id", "running_number"], ["load_seq", "ordinal"]),
        "rejects": page_rejects(pages),
    }


def page_rejects_as_log(rejects: DataFrame) -> DataFrame:
    return as_rejects(rejects, "pages", race_id=F.col("race_id"), reason=F.col("reason"),
                      detail=F.col("missing"))


def ingest_race_pages(spark: SparkSession, pages: DataFrame, store: TableStore,
                      race_meetings: DataFrame | None = None,
                      compat: bool = False) -> dict[str, DataFrame]:
    """Loads the complete page sets of ``pages`` into ``store``.

    Details are added first-wins; runners replace stored rows last-wins per
    (race_id, running_number); incomplete races go to ``rejects`` and add
    nothing. Only the batch's own rows are written.
    """
    out = page_set_outputs(spark, pages, race_meetings, compat)
    store.insert_if_absent("race_details", out["details"], ["load_seq"])
    store.upsert("horse_results", out["runners"])
    store.insert_if_absent("rejects", page_rejects_as_log(out["rejects"]), ["reject_id"])
    return {"race_details": store.read("race_details"),
            "horse_results": store.read("horse_results"),
            "rejects": store.read("rejects")}


def page_fetch_summary(pages: DataFrame) -> DataFrame:
    """Landed pages per (kind, status): rows, races and used copies."""
    w = Window.partitionBy("race_id", "kind")
    flagged = pages.select("race_id", "kind", "status", "load_seq",
                           (F.col("load_seq") == F.max("load_seq").over(w)).alias("used"))
    return flagged.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("race_id").alias("n_races"),
        F.count_if("used").alias("n_used"))


def page_refetch_audit(pages: DataFrame) -> DataFrame:
    """Pages landed more than once, and whether the last copy differs from the first.

    Copies are compared by a SHA-256 digest of the markup, so whole pages
    never travel through the aggregation.
    """
    digest = pages.select("race_id", "kind", "load_seq", "status",
                          F.sha2(F.col("html"), 256).alias("h"))
    agg = digest.groupBy("race_id", "kind").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("load_seq").alias("first_load_seq"),
        F.max("load_seq").alias("last_load_seq"),
        F.max_by("status", "load_seq").alias("last_status"),
        F.min_by("h", "load_seq").alias("first_h"),
        F.max_by("h", "load_seq").alias("last_h"))
    return agg.where(F.col("n_copies") >= 2).select(
        "race_id", "kind", "n_copies", "first_load_seq", "last_load_seq", "last_status",
        (~F.col("first_h").eqNullSafe(F.col("last_h"))).alias("changed"))
