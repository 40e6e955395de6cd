"""Every job as a function of (spark, root), reading the tables under ``root``.

``root`` is a folder holding the landing tables (``feed_payloads``,
``race_pages``) and the stored raw tables (``meetings``, ``races``,
``race_details``, ``horse_results``) as ``<name>.parquet``. Jobs that load data
never write under ``root``: they keep their changes in a new store in the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.plans import feed as feed_plan
from furlong.plans import meetings as meeting_plan
from furlong.plans import pages as page_plan
from furlong.plans import races as race_plan
from furlong.plans import runners as runner_plan
from furlong.session import fresh_folder, ship_package
from furlong.sources.calendar import DEFAULT_END, DEFAULT_START
from furlong.sources.pages import parse_used_pages
from furlong.sources.store import TableStore
from furlong.sources.tables import read_table, stream_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def new_store(spark: SparkSession, root: str, label: str, *tables: str) -> TableStore:
    """A fresh store over the stored tables under ``root``, which are read in place."""
    return TableStore(spark, fresh_folder(spark, label), {t: _t(spark, root, t) for t in tables})


def _parsed(spark: SparkSession, root: str, kinds=None) -> DataFrame:
    ship_package(spark)
    return parse_used_pages(_t(spark, root, "race_pages"), kinds)


# ---------------------------------------------------------------- feed


def classify_feed_payloads(spark, root):
    """Each payload's verdict (ok or why it cannot load), group names and meeting count."""
    return feed_plan.classify_feed_payloads(_t(spark, root, "feed_payloads"))


def flatten_feed_meetings(spark, root):
    """Raw meeting rows from the first Australia group of every accepted payload."""
    return feed_plan.flatten_feed_meetings(_t(spark, root, "feed_payloads"))


def flatten_feed_races(spark, root):
    """Raw race rows from every meeting's events in accepted payloads, with the meeting id."""
    return feed_plan.flatten_feed_races(_t(spark, root, "feed_payloads"))


def ingest_feed(spark, root):
    """Loads the landed feed over the stored tables; returns meetings after the load."""
    store = new_store(spark, root, "ingest_feed", "meetings", "races")
    return feed_plan.ingest_feed(spark, _t(spark, root, "feed_payloads"), store)["meetings"]


def ingest_feed_races(spark, root):
    """Loads the landed feed over the stored tables; returns races after the load."""
    store = new_store(spark, root, "ingest_feed", "meetings", "races")
    return feed_plan.ingest_feed(spark, _t(spark, root, "feed_payloads"), store)["races"]


def feed_rejects(spark, root):
    """The rejects of one feed load, as recorded in the store's rejects table."""
    store = new_store(spark, root, "feed_rejects", "meetings", "races")
    rejects = feed_plan.ingest_feed(spark, _t(spark, root, "feed_payloads"), store)["rejects"]
    return rejects.where(F.col("stage") == "feed").select(
        "load_seq", "feed_date", "reason", "item_ordinal",
        F.col("detail").alias("groups_seen"))


def resume_feed_backfill(spark, root, start=DEFAULT_START, end=DEFAULT_END):
    """Days of the backfill range still lacking an accepted payload, with attempts so far."""
    return feed_plan.resume_feed_backfill(spark, _t(spark, root, "feed_payloads"), start, end)


def feed_group_names(spark, root):
    """Group names as written in the payloads, with how often each occurs."""
    return feed_plan.feed_group_names(_t(spark, root, "feed_payloads"))


def feed_duplicate_meetings(spark, root):
    """Meeting ids flattened more than once, and which copy a first-wins load keeps."""
    return feed_plan.feed_duplicate_meetings(_t(spark, root, "feed_payloads"))


def outdated_meetings(spark, root):
    """Stored meetings that the feed has since corrected, and the columns that differ."""
    return feed_plan.outdated_meetings(_t(spark, root, "feed_payloads"), _t(spark, root, "meetings"))


# ---------------------------------------------------------------- pages


def race_page_keys(spark, root, start=DEFAULT_START, end=DEFAULT_END, base="",
                   section=""):
    """The three page addresses to fetch for each race run on the given days."""
    return page_plan.race_page_keys(_t(spark, root, "races"), _t(spark, root, "meetings"),
                                    start, end, base, section)


def resume_page_backfill(spark, root, start=DEFAULT_START, end=DEFAULT_END, base="", section=""):
    """Race pages of the given days that still have to be fetched, with their addresses."""
    keys = race_page_keys(spark, root, start, end, base, section)
    return page_plan.pages_to_fetch(keys, _t(spark, root, "race_pages"))


def complete_page_sets(spark, root):
    """Whether each race's latest results, overview and form pages all arrived intact."""
    return page_plan.complete_page_sets(_t(spark, root, "race_pages"))


def page_rejects(spark, root):
    """Races that a page load skips because a page is missing or failed, recorded as rejects."""
    rejects = page_plan.page_rejects(_t(spark, root, "race_pages"))
    store = new_store(spark, root, "page_rejects")
    store.insert_if_absent("rejects", page_plan.page_rejects_as_log(rejects), ["reject_id"])
    return rejects


def extract_race_details(spark, root):
    """Race-level results (prizes, times, rail) from every usable results page."""
    return page_plan.race_details_from(_parsed(spark, root, ["results"])).drop("load_seq")


def extract_results(spark, root):
    """One raw row per runner result block of every usable results page."""
    return page_plan.results_from(_parsed(spark, root, ["results"])).drop("load_seq")


def extract_overview(spark, root):
    """One row per unscratched runner of every usable overview page."""
    return page_plan.overview_from(_parsed(spark, root, ["overview"]))


def extract_form(spark, root):
    """One row per unscratched runner of every usable form page, grid and sire spans pivoted."""
    return page_plan.form_from(_parsed(spark, root, ["form"]))


def carry_forward_sire_stats(spark, root):
    """Form rows with missing sire statistics and flucs taken from the previous runner."""
    return page_plan.carry_forward_sire_stats(_parsed(spark, root, ["form"]))


def _runner_sources(spark, root):
    """Results, overview and form rows; each page is parsed once, for its own kind."""
    return (page_plan.results_from(_parsed(spark, root, ["results"])),
            page_plan.overview_from(_parsed(spark, root, ["overview"])),
            page_plan.form_from(_parsed(spark, root, ["form"])))


def merge_runner_sources(spark, root):
    """The 59-column raw runner batch: results enriched by same-named overview and form rows."""
    results, overview, form = _runner_sources(spark, root)
    complete = page_plan.complete_page_sets(_t(spark, root, "race_pages"))
    race_meetings = _t(spark, root, "races").select("race_id", "meeting_id")
    return page_plan.merge_runner_sources(
        page_plan.of_complete_races(results, complete), overview, form,
        race_meetings).drop("load_seq", "ordinal")


def unmatched_runner_names(spark, root):
    """Result runners of complete races that no overview or form row enriches."""
    return page_plan.unmatched_runner_names(
        *_runner_sources(spark, root), page_plan.complete_page_sets(_t(spark, root, "race_pages")))


def load_race_details(spark, root):
    """race_details after loading the details of complete page sets, stored rows first."""
    store = new_store(spark, root, "load_race_details", "race_details")
    pages = _t(spark, root, "race_pages")
    details = page_plan.race_details_from(_parsed(spark, root, ["results"]))
    complete = page_plan.complete_page_sets(pages)
    store.insert_if_absent("race_details", page_plan.of_complete_races(details, complete), ["load_seq"])
    return store.read("race_details")


def ingest_race_pages(spark, root):
    """Loads the landed pages and returns the stored runner table after the load."""
    store = new_store(spark, root, "ingest_race_pages", "race_details", "horse_results")
    race_meetings = _t(spark, root, "races").select("race_id", "meeting_id")
    out = page_plan.ingest_race_pages(spark, _t(spark, root, "race_pages"), store, race_meetings)
    return out["horse_results"]


def page_fetch_summary(spark, root):
    """Landed pages by kind and status, with races and used copies, to watch the loader."""
    return page_plan.page_fetch_summary(_t(spark, root, "race_pages"))


def page_refetch_audit(spark, root):
    """Pages landed more than once and whether the latest copy differs from the first."""
    return page_plan.page_refetch_audit(_t(spark, root, "race_pages"))


# ---------------------------------------------------------------- meetings and cross-table


def transform_meetings(spark, root):
    """The clean 15-column meeting table."""
    return meeting_plan.transform_meetings(_t(spark, root, "meetings"))


def meeting_prize_by_state(spark, root):
    """Meeting prize money per state and year."""
    return meeting_plan.meeting_prize_by_state(_t(spark, root, "meetings"))


def meeting_load_summary(spark, root):
    """Races, result races, runners and share of runner rows per meeting."""
    return meeting_plan.meeting_load_summary(_t(spark, root, "races"),
                                             _t(spark, root, "horse_results"))


def daily_load_coverage(spark, root, start=DEFAULT_START, end=DEFAULT_END):
    """Per day: stored meetings, races and runners, and whether the feed was accepted."""
    return meeting_plan.daily_load_coverage(
        spark, _t(spark, root, "meetings"), _t(spark, root, "races"),
        _t(spark, root, "horse_results"), _t(spark, root, "feed_payloads"), start, end)


def orphan_rows(spark, root):
    """Stored rows whose parent row is missing."""
    return meeting_plan.orphan_rows(*[_t(spark, root, n) for n in
                                      ("meetings", "races", "race_details", "horse_results")])


def missing_value_profile(spark, root):
    """NULL, empty and blank counts per column of the four stored tables."""
    return meeting_plan.missing_value_profile(
        {n: _t(spark, root, n) for n in ("meetings", "races", "race_details", "horse_results")})


def runner_feature_table(spark, root):
    """Clean runners joined with their clean race and meeting."""
    from furlong.plans.features import runner_feature_table as build
    return build(_runners(spark, root), _t(spark, root, "races"),
                 _t(spark, root, "race_details"), _t(spark, root, "meetings"))


# ---------------------------------------------------------------- races


def transform_races(spark, root):
    """The clean 27-column race table with parsed prizes, times and event-class tokens."""
    return race_plan.transform_races(_t(spark, root, "races"), _t(spark, root, "race_details"))


def races_with_details(spark, root):
    """Every race with its stored details (NULLs when it has none)."""
    return race_plan.races_with_details(_t(spark, root, "races"), _t(spark, root, "race_details"))


def race_prize_amounts(spark, root):
    """The four prize texts of each race's details as numbers."""
    return race_plan.race_prize_amounts(_t(spark, root, "race_details"))


def race_winning_time(spark, root):
    """Each race's winning time in seconds."""
    return race_plan.race_winning_time(_t(spark, root, "race_details"))


def race_sectional_time(spark, root):
    """Each race's sectional time in seconds and the distance it covers."""
    return race_plan.race_sectional_time(_t(spark, root, "race_details"))


def race_age_restriction(spark, root):
    """Each race's age-restriction token."""
    return race_plan.race_token(_t(spark, root, "races"), "age_restriction")


def race_sex_restriction(spark, root):
    """Each race's sex-restriction token."""
    return race_plan.race_token(_t(spark, root, "races"), "sex_restriction")


def race_type_token(spark, root):
    """Each race's weighting or format token."""
    return race_plan.race_token(_t(spark, root, "races"), "race_type")


def race_class_token(spark, root):
    """Each race's grade or class token."""
    return race_plan.race_token(_t(spark, root, "races"), "race_class")


def race_class_summary(spark, root):
    """Races per class and type token with their mean winning time."""
    return race_plan.race_class_summary(_t(spark, root, "races"), _t(spark, root, "race_details"))


def event_class_token_counts(spark, root):
    """How often each token of each event-class dimension occurs."""
    return race_plan.event_class_token_counts(_t(spark, root, "races"))


def unclassified_event_classes(spark, root):
    """Event-class texts no vocabulary matches, to review the vocabularies."""
    return race_plan.unclassified_event_classes(_t(spark, root, "races"))


def winning_time_by_distance(spark, root):
    """Mean and best winning time per distance and track condition."""
    return race_plan.winning_time_by_distance(_t(spark, root, "races"),
                                              _t(spark, root, "race_details"))


# ---------------------------------------------------------------- runners


def _runners(spark, root):
    return _t(spark, root, "horse_results")


def transform_horse_results(spark, root):
    """The clean 151-column runner feature table."""
    return runner_plan.transform_horse_results(_runners(spark, root))


def runner_finish_position(spark, root):
    """Each runner's finishing position as a number."""
    return runner_plan.runner_finish_position(_runners(spark, root))


def runner_number_and_emergency(spark, root):
    """Each runner's saddle-cloth number and emergency flag."""
    return runner_plan.runner_number_and_emergency(_runners(spark, root))


def runner_barrier_age(spark, root):
    """Each runner's barrier draw and age as numbers."""
    return runner_plan.runner_barrier_age(_runners(spark, root))


def runner_weights(spark, root):
    """Each runner's carried and claim-adjusted weight in kilograms."""
    return runner_plan.runner_weights(_runners(spark, root))


def runner_in_run_positions(spark, root):
    """Each runner's positions at the 400 m and 800 m marks."""
    return runner_plan.runner_in_run_positions(_runners(spark, root))


def runner_margin_lengths(spark, root):
    """Each runner's beaten margin in lengths, winners at zero."""
    return runner_plan.runner_margin_lengths(_runners(spark, root))


def runner_starting_price(spark, root):
    """Each runner's starting price as a number."""
    return runner_plan.runner_starting_price(_runners(spark, root))


def runner_form_flags(spark, root):
    """Each runner's gear and form letters as ten 0/1 flags."""
    return runner_plan.runner_form_flags(_runners(spark, root))


def runner_rating_and_odds(spark, root):
    """Each runner's rating and best winning odds as numbers."""
    return runner_plan.runner_rating_and_odds(_runners(spark, root))


def runner_money(spark, root):
    """Each runner's prize money and average earnings in dollars."""
    return runner_plan.runner_money(_runners(spark, root))


def runner_percentages(spark, root):
    """Each runner's win, place, trainer-jockey and ROI percentages as fractions."""
    return runner_plan.runner_percentages(_runners(spark, root))


def runner_last10_features(spark, root):
    """Each runner's last-starts summary features."""
    return runner_plan.runner_last10_features(_runners(spark, root))


def runner_clean_text(spark, root):
    """Each runner's name and people fields, blanks to NULL and lower case."""
    return runner_plan.runner_clean_text(_runners(spark, root))


def runner_career_records(spark, root):
    """Each runner's 25 record texts as counts, one row per record."""
    return runner_plan.runner_career_records(_runners(spark, root))


def horse_career_summary(spark, root):
    """Starts, wins, places, best finish and mean starting price per horse."""
    return runner_plan.horse_career_summary(_runners(spark, root))


def people_strike_rates(spark, root):
    """Win and place rates of every trainer and jockey."""
    return runner_plan.people_strike_rates(_runners(spark, root))


def race_field_sizes(spark, root):
    """Runners, emergencies, finishers and winners of every race."""
    return runner_plan.race_field_sizes(_t(spark, root, "races"), _runners(spark, root))


def stored_runner_key_audit(spark, root):
    """Stored runner keys that collide once running numbers are parsed."""
    return runner_plan.stored_runner_key_audit(_runners(spark, root))


def win_percent_counts(spark, root):
    """Distribution of runners' parsed win percentage."""
    return runner_plan.win_percent_counts(_runners(spark, root))


# ---------------------------------------------------------------- form-study reports


def trainer_jockey_combinations(spark, root):
    """Rides, wins and places of every trainer and jockey pair."""
    from furlong.plans.reports import trainer_jockey_combinations as build
    return build(_runners(spark, root))


def barrier_win_rates(spark, root):
    """Win rate per barrier draw and race distance."""
    from furlong.plans.reports import barrier_win_rates as build
    return build(_runners(spark, root), _t(spark, root, "races"))


def favourite_results(spark, root):
    """How often the starting-price favourite wins and places, per race class."""
    from furlong.plans.reports import favourite_results as build
    return build(_runners(spark, root), _t(spark, root, "races"))


# ---------------------------------------------------------------- form, ratings and chances


def runner_prior_form(spark, root):
    """Every stored runner with its horse's form before that day."""
    from furlong.plans.form import runner_prior_form as build
    return build(_runners(spark, root), _t(spark, root, "meetings"))


def horse_strength_ratings(spark, root):
    """Every horse's strength by whom it beat and who beat it."""
    from furlong.plans.ratings import horse_strength_ratings as build
    return build(_runners(spark, root))


def predict_race_winners(spark, root, split="2023-01-01"):
    """The chance of winning of every runner from ``split`` on, by a model of earlier races, which is kept."""
    from furlong.plans.winners import predict_race_winners as build
    model = f"{fresh_folder(spark, 'winner-model')}/weights"
    return build(spark, _runners(spark, root), _t(spark, root, "meetings"), model, split)


# ---------------------------------------------------------------- incremental


def incremental_runner_transform(spark, root):
    """The clean runner table after a page load, with only the changed runners cleaned again.

    The stored runners are cleaned once. The page load then adds and replaces
    runner rows, and the incremental run cleans just those and merges them in.
    """
    from furlong.streaming.runners import FEATURES, KEY, clean_runners, start_runner_cleaning

    store = new_store(spark, root, "incremental_runner_transform", "race_details", "horse_results")
    clean = f"{store.root}/clean"
    clean_runners(_t(spark, root, "horse_results")).write.parquet(clean)
    store.add_table(FEATURES, spark.read.parquet(clean), KEY)
    race_meetings = _t(spark, root, "races").select("race_id", "meeting_id")
    page_plan.ingest_race_pages(spark, _t(spark, root, "race_pages"), store, race_meetings)
    start_runner_cleaning(spark, store, f"{store.root}/progress").awaitTermination()
    return store.read(FEATURES)


def stream_feed_ingest(spark, root):
    """Loads the landed feed as a stream; returns meetings after the load."""
    from furlong.streaming.feed import start_feed_ingest

    store = new_store(spark, root, "stream_feed_ingest", "meetings", "races")
    start_feed_ingest(spark, stream_path(root, "feed_payloads"), store,
                      f"{store.root}/progress").awaitTermination()
    return store.read("meetings")


def stream_race_pages_ingest(spark, root):
    """Loads the landed pages as a stream; returns the stored runners after the load."""
    from furlong.streaming.pages import start_page_ingest

    store = new_store(spark, root, "stream_race_pages_ingest", "race_details", "horse_results")
    race_meetings = _t(spark, root, "races").select("race_id", "meeting_id")
    start_page_ingest(spark, stream_path(root, "race_pages"), store, f"{store.root}/progress",
                      race_meetings=race_meetings).awaitTermination()
    return store.read("horse_results")

