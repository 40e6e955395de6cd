"""Form-study reports over the stored runner and race tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import events
from furlong.functions import runners as R


def trainer_jockey_combinations(runners: DataFrame) -> DataFrame:
    """Rides, wins and places of every (trainer, jockey) pair, names in any case.

    Pairs with a NULL or '' trainer or jockey are left out. Counted with one
    aggregation, combined map-side.
    """
    fin = R.finish()
    pairs = runners.select(F.lower("trainer").alias("trainer"), F.lower("jockey").alias("jockey"),
                           fin.alias("fin"))
    kept = pairs.where(F.col("trainer").isNotNull() & (F.col("trainer") != "")
                       & F.col("jockey").isNotNull() & (F.col("jockey") != ""))
    counted = kept.groupBy("trainer", "jockey").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("fin") == 1).alias("wins"),
        F.count_if(F.col("fin").between(1, 3)).alias("places"))
    return counted.select("*", (F.col("wins") / F.col("rides")).alias("win_rate"))


def barrier_win_rates(runners: DataFrame, races: DataFrame) -> DataFrame:
    """Runs and wins per barrier draw and race distance (from the race's stored row).

    Runners are first counted per (race_id, barrier), so the join to races
    carries a few rows per race; runners without a parsed barrier are left
    out, and races without a stored row get a NULL distance (a race_id stored
    twice counts its least distance).
    """
    fin = R.finish()
    per_race = (runners.select("race_id", R.barrier_number().alias("barrier"), fin.alias("fin"))
                .where(F.col("barrier").isNotNull())
                .groupBy("race_id", "barrier").agg(
                    F.count(F.lit(1)).alias("runs"),
                    F.count_if(F.col("fin") == 1).alias("wins")))
    distance = races.groupBy("race_id").agg(F.min("distance").alias("distance"))
    joined = per_race.join(distance, "race_id", "left")
    counted = joined.groupBy("barrier", "distance").agg(
        F.sum("runs").alias("runs"), F.sum("wins").alias("wins"))
    return counted.select("barrier", "distance", "runs", "wins",
                          (F.col("wins") / F.col("runs")).alias("win_rate"))


def favourite_results(runners: DataFrame, races: DataFrame) -> DataFrame:
    """How often the starting-price favourite wins and places, per race class.

    The favourite of a race is every runner with its least parsed starting
    price (joint favourites all count). Races with no priced runner have no
    favourite and are left out. A window per race holds at most one field of
    runners, so no partition grows with the data. Races with no stored row
    count under 'OPEN', the token that also means "no class stated".
    """
    fin = R.finish()
    priced = runners.select("race_id", R.starting_price().alias("sp"), fin.alias("fin")).where(
        F.col("sp").isNotNull())
    w = Window.partitionBy("race_id")
    favourites = priced.select("*", F.min("sp").over(w).alias("best")).where(
        F.col("sp") == F.col("best"))
    per_race = favourites.groupBy("race_id").agg(
        F.max(F.col("fin") == 1).alias("won"),
        F.max(F.col("fin").between(1, 3)).alias("placed"))
    classes = races.select("race_id", events.race_class().alias("race_class")).groupBy(
        "race_id").agg(F.min("race_class").alias("race_class"))
    joined = per_race.join(classes, "race_id", "left").select(
        F.coalesce("race_class", F.lit("OPEN")).alias("race_class"), "won", "placed")
    counted = joined.groupBy("race_class").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.coalesce("won", F.lit(False))).alias("favourite_wins"),
        F.count_if(F.coalesce("placed", F.lit(False))).alias("favourite_places"))
    return counted.select("*", (F.col("favourite_wins") / F.col("races")).alias("win_rate"))
