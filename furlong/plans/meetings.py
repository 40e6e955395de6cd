"""Meeting cleaning and the reports that span the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators.clean import (blank_to_null, lowercase_columns, replace_sentinels,
                                     trim_columns)
from furlong.operators.profile import missing_values
from furlong.sources.calendar import DEFAULT_END, DEFAULT_START, date_spine, iso_date
from furlong.sources.feed import OK, classify_feed

MEETING_LOWER = ["name", "time_group", "address", "state", "country", "rail_position",
                 "track_comments", "meeting_type", "meeting_category"]


def transform_meetings(meetings: DataFrame) -> DataFrame:
    """The clean 15-column meeting table.

    Blanks become NULL; the address is trimmed (Unicode white space too), so
    ' ' ends as ''; a track comment of exactly 'N/A' becomes 'no comments';
    then the descriptive text columns are lower-cased. Ids, slug, dates and
    numbers are kept as stored.
    """
    df = blank_to_null(meetings)
    df = trim_columns(df, ["address"])
    df = replace_sentinels(df, {"track_comments": ("N/A", "no comments")})
    return lowercase_columns(df, MEETING_LOWER)


def meeting_prize_by_state(meetings: DataFrame) -> DataFrame:
    """Meetings, total and mean prize money per clean state and year of the meeting date."""
    clean = transform_meetings(meetings)
    return clean.select(
        "state", F.year(iso_date("date_utc")).alias("year"), "meeting_total_prize",
    ).groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_meetings"),
        F.sum("meeting_total_prize").alias("total_prize"),
        F.avg("meeting_total_prize").alias("mean_prize"),
    )


def meeting_load_summary(races: DataFrame, runners: DataFrame) -> DataFrame:
    """Races, result races, runners and share of all runner rows per meeting.

    Runner rows are first reduced to one row per (meeting, race), so a meeting
    holding a large share of the rows is split by race before it is grouped.
    The grand total is a scalar subquery, computed once and broadcast.
    """
    runners = runners.where(F.col("meeting_id").isNotNull())
    per_race = runners.groupBy("meeting_id", "race_id").agg(F.count(F.lit(1)).alias("n"))
    per_meeting = per_race.groupBy("meeting_id").agg(
        F.count("race_id").alias("n_result_races"), F.sum("n").alias("n_runners"))
    race_counts = (races.where(F.col("meeting_id").isNotNull())
                   .groupBy("meeting_id").agg(F.count(F.lit(1)).alias("n_races")))
    total = runners.select(F.count(F.lit(1))).scalar()
    joined = race_counts.join(per_meeting, "meeting_id", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "meeting_id",
        F.coalesce("n_races", zero).alias("n_races"),
        F.coalesce("n_result_races", zero).alias("n_result_races"),
        F.coalesce("n_runners", zero).alias("n_runners"),
        F.try_divide(F.coalesce("n_runners", zero), total).alias("share"),
    )


def daily_load_coverage(spark: SparkSession, meetings: DataFrame, races: DataFrame,
                        runners: DataFrame, feed: DataFrame,
                        start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per calendar day: stored meetings, races and runners, and whether the feed was accepted.

    Counts are rolled up runner -> race -> meeting -> day, each step an
    aggregate combined map-side, so the widest table is reduced before any
    join and a hot meeting never lands in one task with its raw rows.
    """
    days = date_spine(spark, start, end, "day")
    m = meetings.select("meeting_id", iso_date("date_utc").alias("day")).where(
        F.col("day").isNotNull())
    meetings_per_day = m.groupBy("day").agg(F.count(F.lit(1)).alias("n_meetings"))
    meeting_days = m.distinct()
    race_days = races.select("race_id", "meeting_id").join(meeting_days, "meeting_id")
    races_per_day = race_days.groupBy("day").agg(F.count(F.lit(1)).alias("n_races"))
    runners_per_race = runners.groupBy("race_id").agg(F.count(F.lit(1)).alias("r"))
    runners_per_day = (race_days.select("day", "race_id").distinct()
                       .join(runners_per_race, "race_id")
                       .groupBy("day").agg(F.sum("r").alias("n_runners")))
    per_day = meetings_per_day.join(races_per_day, "day", "left").join(
        runners_per_day, "day", "left")
    ok_days = (classify_feed(feed).where(F.col("status") == OK)
               .select(F.col("feed_date").alias("day")).distinct()
               .withColumn("feed_ok", F.lit(True)))
    zero = F.lit(0).cast("bigint")
    return days.join(per_day, "day", "left").join(ok_days, "day", "left").select(
        "day",
        F.coalesce("n_meetings", zero).alias("n_meetings"),
        F.coalesce(F.col("n_races").cast("bigint"), zero).alias("n_races"),
        F.coalesce(F.col("n_runners").cast("bigint"), zero).alias("n_runners"),
        F.coalesce("feed_ok", F.lit(False)).alias("feed_ok"),
    )


def orphan_rows(meetings: DataFrame, races: DataFrame, details: DataFrame,
                runners: DataFrame) -> DataFrame:
    """Child rows whose reference finds no parent (a NULL reference counts as missing)."""
    race_ids = races.select("race_id")
    orphan_races = races.join(meetings.select("meeting_id"), "meeting_id", "left_anti").select(
        F.lit("races").alias("child"), F.lit("meetings").alias("parent"),
        F.col("race_id").alias("child_key"), F.lit(None).cast("string").alias("running_number"),
        F.col("meeting_id").alias("ref"))
    orphan_details = details.join(race_ids, "race_id", "left_anti").select(
        F.lit("race_details").alias("child"), F.lit("races").alias("parent"),
        F.col("race_id").alias("child_key"), F.lit(None).cast("string").alias("running_number"),
        F.col("race_id").alias("ref"))
    orphan_runners = runners.join(race_ids, "race_id", "left_anti").select(
        F.lit("horse_results").alias("child"), F.lit("races").alias("parent"),
        F.col("race_id").alias("child_key"), "running_number", F.col("race_id").alias("ref"))
    return orphan_races.unionByName(orphan_details).unionByName(orphan_runners)


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return missing_values(tables)
