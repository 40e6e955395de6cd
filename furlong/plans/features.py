"""The wide analysis table: clean runners with their clean race and meeting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.plans.meetings import transform_meetings
from furlong.plans.races import transform_races
from furlong.plans.runners import transform_horse_results


def runner_feature_table(runners: DataFrame, races: DataFrame, details: DataFrame,
                         meetings: DataFrame) -> DataFrame:
    """Every clean runner row with its clean race's and meeting's columns.

    Meetings are joined to races first (a few races per meeting), and the
    result to runners on race_id. Joining runners on meeting_id directly would
    put a meeting holding a large share of the runner rows into one task;
    race_id has at most a few dozen runners. Race and meeting columns whose
    names clash with runner columns get a ``race_`` or ``meeting_`` prefix.
    Runners whose race is not stored get the meeting that their own rows name;
    what isn't stored at all stays NULL.
    """
    run = transform_horse_results(runners)
    race = transform_races(races, details)
    meet = transform_meetings(meetings)
    taken = set(run.columns)
    race_cols = [F.col(c).alias(c if c not in taken else f"race_{c}")
                 for c in race.columns if c not in ("race_id", "meeting_id")]
    taken |= {c if c not in taken else f"race_{c}" for c in race.columns}
    meet_cols = [F.col(c).alias(c if c not in taken else f"meeting_{c}")
                 for c in meet.columns if c != "meeting_id"]
    meet_side = meet.select(F.col("meeting_id").alias("_race_meeting_id"), *meet_cols)
    race_side = race.select(
        "race_id", F.col("meeting_id").alias("_race_meeting_id"), *race_cols).join(
        meet_side, "_race_meeting_id", "left")
    # one row per race that only runners know, so that no meeting gathers its runners in one task
    unstored = (run.groupBy("race_id").agg(F.min("meeting_id").alias("_race_meeting_id"))
                .join(race, "race_id", "left_anti").join(meet_side, "_race_meeting_id"))
    sides = race_side.unionByName(unstored, allowMissingColumns=True).drop("_race_meeting_id")
    return run.join(sides, "race_id", "left")
