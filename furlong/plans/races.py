"""Race cleaning (races joined to their results details) and race-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import events
from furlong.functions.races import (prize_amount, sectional_distance, sectional_seconds,
                                     winning_seconds)
from furlong.operators.clean import blank_to_null, lowercase_columns, replace_sentinels
from furlong.operators.profile import value_counts
from furlong.schemas import RACE_DETAILS, RACES

DETAIL_COLUMNS = [c for c in RACE_DETAILS.fieldNames() if c != "race_id"]
PRIZE_COLUMNS = ["total_prize", "first_prize", "second_prize", "third_prize"]
RACE_LOWER = ["name", "group_type", "track_type", "track_rail_info"]
TOKEN_COLUMNS = list(events.DIMENSIONS)


def races_with_details(races: DataFrame, details: DataFrame) -> DataFrame:
    """Every race with its details row (NULLs when it has none); 23 columns.

    Both sides are keyed by race_id, so the join has no hot key; Spark picks a
    broadcast when the details side is small and a sort-merge join otherwise.
    """
    return races.join(details.select("race_id", *DETAIL_COLUMNS), "race_id", "left").select(
        *RACES.fieldNames(), *DETAIL_COLUMNS)


def transform_races(races: DataFrame, details: DataFrame) -> DataFrame:
    """The 27-column clean race table.

    Blanks become NULL; names, group and track types and rail text are
    lower-cased; an 'N/A' track condition becomes NULL; the surface (a copy
    of the track type) is dropped; prizes become doubles, times seconds; the
    sectional distance and the four event-class tokens are added.
    """
    df = blank_to_null(races_with_details(races, details))
    df = lowercase_columns(df, RACE_LOWER)
    df = replace_sentinels(df, {"track_condition_overall": ("N/A", None)})
    keep = [c for c in RACES.fieldNames() if c != "track_condition_surface"]
    return df.select(
        *keep,
        *[prize_amount(c).alias(c) for c in PRIZE_COLUMNS],
        winning_seconds("winning_time").alias("winning_time"),
        sectional_seconds("sectional_time").alias("sectional_time"),
        "track_rail_info",
        sectional_distance("sectional_time").alias("sectional_distance"),
        *[events.token("event_class", p).alias(n) for n, p in events.DIMENSIONS.items()],
    )


# ---------------------------------------------------------------- per-feature views


def race_prize_amounts(details: DataFrame) -> DataFrame:
    return details.select("race_id", *[prize_amount(c).alias(c) for c in PRIZE_COLUMNS])


def race_winning_time(details: DataFrame) -> DataFrame:
    return details.select("race_id", winning_seconds().alias("winning_seconds"))


def race_sectional_time(details: DataFrame) -> DataFrame:
    return details.select("race_id", sectional_seconds().alias("sectional_seconds"),
                          sectional_distance().alias("sectional_distance"))


def race_token(races: DataFrame, dimension: str) -> DataFrame:
    """race_id, event_class and one event-class token (``DIMENSIONS`` key)."""
    return races.select("race_id", "event_class",
                        events.token("event_class", events.DIMENSIONS[dimension]).alias(dimension))


# ---------------------------------------------------------------- reports


def race_class_summary(races: DataFrame, details: DataFrame) -> DataFrame:
    """Races per (class, type) token pair with their mean winning time in seconds."""
    timed = races.select("race_id", events.race_class().alias("race_class"),
                         events.race_type().alias("race_type")).join(
        details.select("race_id", winning_seconds().alias("s")), "race_id", "left")
    return timed.groupBy("race_class", "race_type").agg(
        F.count(F.lit(1)).alias("n_races"),
        F.count("s").alias("n_timed"),
        F.avg("s").alias("mean_winning_seconds"),
    )


def event_class_token_counts(races: DataFrame) -> DataFrame:
    """How many races carry each token of each dimension ('OPEN' included)."""
    tokens = races.select(*[events.token("event_class", p).alias(n)
                            for n, p in events.DIMENSIONS.items()])
    return value_counts(tokens, TOKEN_COLUMNS, "dimension", "token", "n")


def unclassified_event_classes(races: DataFrame) -> DataFrame:
    """Non-empty event classes that no vocabulary matches, with how many races hold them."""
    ec = F.col("event_class")
    return (races.where(ec.isNotNull() & (ec != "") & ~events.has_any_token(ec))
            .groupBy("event_class").agg(F.count(F.lit(1)).alias("n")))


def winning_time_by_distance(races: DataFrame, details: DataFrame) -> DataFrame:
    """Mean and best winning time per distance and lower-cased track condition."""
    cond = F.lower(F.col("track_condition_overall"))
    timed = races.select("race_id", "distance",
                         F.when(~cond.isin("", "n/a"), cond).alias("condition")).join(
        details.select("race_id", winning_seconds().alias("s")), "race_id", "inner"
    ).where(F.col("s").isNotNull())
    return timed.groupBy("distance", "condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("s").alias("mean_seconds"),
        F.min("s").alias("min_seconds"),
    )
