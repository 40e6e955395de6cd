"""Loading the meetings feed into the stored meetings and races tables.

One decode of the landed payloads feeds everything: the verdicts, the
flattened meetings and races, and the rejects. New meetings and races are
appended first-wins (lowest load_seq, then position in the payload), so the
load is idempotent: running the same batch, or any part of it, again adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from furlong.operators.keyed import first_per_key, last_per_key
from furlong.operators.rejects import as_rejects
from furlong.schemas import MEETINGS
from furlong.session import work_root
from furlong.sources.calendar import DEFAULT_END, DEFAULT_START, date_spine
from furlong.sources.feed import (DEFAULT_GROUP, GROUP_MISSING, MEETING_COLUMNS, OK,
                                  RACE_COLUMNS, classify_feed, feed_groups, flatten_meetings,
                                  flatten_races)
from furlong.sources.store import TableStore

MEETING_ORDER = ["load_seq", "meeting_ordinal"]
RACE_ORDER = ["load_seq", "meeting_ordinal", "event_ordinal"]


def classify_feed_payloads(feed: DataFrame) -> DataFrame:
    return classify_feed(feed).select("load_seq", "feed_date", "status", "groups_seen",
                                      "n_meetings")


def flatten_feed_meetings(feed: DataFrame) -> DataFrame:
    return flatten_meetings(classify_feed(feed)).drop("events")


def flatten_feed_races(feed: DataFrame) -> DataFrame:
    return flatten_races(flatten_meetings(classify_feed(feed))).drop("feed_date")


def feed_rejects(classified: DataFrame) -> DataFrame:
    """Rejected payloads, meetings without an id and events without an id.

    Columns: load_seq, feed_date, reason, item_ordinal, groups_seen. A
    meeting's item_ordinal is its position; an event's is
    ``meeting_ordinal * 1000 + event_ordinal``.
    """
    payloads = classified.where(F.col("status") != OK).select(
        "load_seq", "feed_date", F.col("status").alias("reason"),
        F.lit(None).cast("int").alias("item_ordinal"),
        F.when(F.col("status") == GROUP_MISSING, F.col("groups_seen")).alias("groups_seen"))
    meetings = flatten_meetings(classified)
    no_meeting_id = meetings.where(F.col("meeting_id").isNull()).select(
        "load_seq", "feed_date", F.lit("null_meeting_id").alias("reason"),
        F.col("meeting_ordinal").alias("item_ordinal"),
        F.lit(None).cast("array<string>").alias("groups_seen"))
    no_race_id = flatten_races(meetings).where(F.col("race_id").isNull()).select(
        "load_seq", "feed_date", F.lit("null_race_id").alias("reason"),
        (F.col("meeting_ordinal") * 1000 + F.col("event_ordinal")).alias("item_ordinal"),
        F.lit(None).cast("array<string>").alias("groups_seen"))
    return payloads.unionByName(no_meeting_id).unionByName(no_race_id)


def ingest_feed(spark: SparkSession, feed: DataFrame, store: TableStore,
                group: str = DEFAULT_GROUP) -> dict[str, DataFrame]:
    """Loads a batch of landed payloads into ``store``.

    Appends new meetings and races (first row wins, stored rows are never
    changed) and records rejected payloads and id-less items in ``rejects``.
    The decoded batch is checkpointed to the shared checkpoint folder, so the
    three writes reuse one decode and a lost executor does not re-read the
    landing table.
    """
    work_root(spark)
    classified = classify_feed(feed, group).checkpoint()
    meetings = flatten_meetings(classified)
    races = flatten_races(meetings)

    store.insert_if_absent("meetings", meetings, MEETING_ORDER)
    store.insert_if_absent("races", races, RACE_ORDER)
    rejects = feed_rejects(classified)
    shaped = as_rejects(
        rejects, "feed", load_seq=F.col("load_seq"), feed_date=F.col("feed_date"),
        reason=F.col("reason"), item_ordinal=F.col("item_ordinal"),
        detail=F.col("groups_seen"))
    store.insert_if_absent("rejects", shaped, ["reject_id"])
    return {"meetings": store.read("meetings"), "races": store.read("races"),
            "rejects": store.read("rejects")}


# ---------------------------------------------------------------- reports


def resume_feed_backfill(spark: SparkSession, feed: DataFrame, start=DEFAULT_START,
                         end=DEFAULT_END) -> DataFrame:
    """Days in [start, end] with no accepted payload, with how many payloads landed."""
    days = date_spine(spark, start, end, "day")
    verdicts = classify_feed(feed).select(F.col("feed_date").alias("day"), "status")
    per_day = verdicts.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == OK).alias("any_ok"))
    return days.join(per_day, "day", "left").where(
        ~F.coalesce(F.col("any_ok"), F.lit(False))).select(
        "day", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"))


def feed_group_names(feed: DataFrame) -> DataFrame:
    """Every group name as written, with its elements, payloads and meetings."""
    return feed_groups(feed).groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count_distinct("load_seq").alias("n_payloads"),
        F.sum("n_meetings").cast("bigint").alias("n_meetings"))


def feed_duplicate_meetings(feed: DataFrame) -> DataFrame:
    """Meeting ids flattened more than once, with the copy a first-wins load keeps."""
    meetings = flatten_feed_meetings(feed).where(F.col("meeting_id").isNotNull())
    others = [c for c in MEETING_COLUMNS if c != "meeting_id"]
    first = F.min_by(F.struct("load_seq", "feed_date"),
                     F.struct(*[F.col(c) for c in MEETING_ORDER]))
    stats = meetings.groupBy("meeting_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("feed_date").alias("n_dates"),
        first.alias("first"),
        F.count_distinct(F.struct(*others)).alias("n_variants"))
    return stats.where(F.col("n_rows") >= 2).select(
        "meeting_id", "n_rows", "n_dates",
        F.col("first.load_seq").alias("first_load_seq"),
        F.col("first.feed_date").alias("first_feed_date"), "n_variants")


def outdated_meetings(feed: DataFrame, meetings: DataFrame) -> DataFrame:
    """Stored meetings that differ from their latest copy in the feed, with the names of the columns that do.

    The first-wins load keeps what it stored first, so corrections of the feed show only
    here. NULL and ``''`` are the same; other text is compared exactly.
    """
    latest = last_per_key(flatten_feed_meetings(feed).where(F.col("meeting_id").isNotNull()), ["meeting_id"], MEETING_ORDER)
    new = latest.select("meeting_id", "load_seq", "feed_date", F.struct(*MEETING_COLUMNS).alias("new"))

    def value(row: str, column: str) -> Column:
        c = F.col(f"{row}.{column}")
        return F.nullif(c, F.lit("")) if isinstance(MEETINGS[column].dataType, StringType) else c

    old = meetings.select("meeting_id", F.struct(*MEETING_COLUMNS).alias("old"))
    differing = F.array_compact(F.array(*[
        F.when(~value("old", c).eqNullSafe(value("new", c)), F.lit(c)) for c in sorted(MEETING_COLUMNS) if c != "meeting_id"]))
    return (old.join(new, "meeting_id").withColumn("changed", differing).where(F.size("changed") > 0)
            .select("meeting_id", "load_seq", "feed_date", "changed"))


__all__ = ["first_per_key", "ingest_feed", "feed_rejects"]
