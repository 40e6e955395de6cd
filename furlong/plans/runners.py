"""Runner cleaning (the 151-column feature table) and runner-level reports.

The feature table is one projection of the stored runner table: no shuffle
and no Python, so it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import runners as R
from furlong.functions.text import blank_to_null as blank
from furlong.operators.clean import blank_to_null
from furlong.schemas import RECORD_COLUMNS

RUNNER_LOWER = ["name", "sex", "trainer", "jockey", "sire", "dam"]
PASS_THROUGH = ["weight", "flucs", "sire_all", "sire_dry", "sire_wet", "sire_starts",
                "last_race", "last_win", "form_letters"]
RECORD_FEATURES = [f"{c}_{p}" for c in RECORD_COLUMNS for p in R.RECORD_PARTS]


def transform_horse_results(runners: DataFrame, keep: tuple[str, ...] = (),
                            compat: bool = False) -> DataFrame:
    """The 151-column clean runner table (plus the ``keep`` columns, passed through as is).

    Kept and typed: ids, finish, saddle number, name and people (lower case),
    barrier, age, weight text, pedigree, margin in lengths, starting price,
    sire statistics and flucs, form letters, rating, last race, best win odds,
    prize money, average earnings, last win and four fractions. Added: the
    emergency flag, both weights, in-run positions, ten form flags, 100 record
    counts and five last-starts features. Dropped: raw positions, the 25
    record texts and the last-starts text.

    With ``compat`` a runner without a running number is flagged as an
    emergency runner (a legacy behaviour kept for comparisons).
    """
    if keep:
        runners = runners.withColumn("_keep", F.struct(*keep)).drop(*keep)
    df = blank_to_null(runners)
    # Values used by several features are parsed once here; Catalyst keeps this
    # projection apart from the next because each is used more than once.
    kept = R.last10_symbols("last_10")
    parsed = df.select(
        *df.columns,
        R.finish("finish_position").alias("_finish"),
        kept.alias("_kept"),
        R.last10_runs(kept).alias("_runs"),
        *[R.record_counts(c).alias(f"_rec_{c}") for c in RECORD_COLUMNS],
    )
    low = {c: F.lower(c).alias(c) for c in RUNNER_LOWER}
    clean = parsed.select(
        "meeting_id", "race_id",
        F.col("_finish").alias("finish_position"),
        R.saddle_number("running_number").alias("running_number"),
        low["name"],
        R.barrier_number("barrier").alias("barrier"),
        R.age_years("age").alias("age"),
        low["sex"], low["trainer"], low["jockey"],
        "weight",
        low["sire"], low["dam"],
        R.margin_lengths("margin", parsed_finish=F.col("_finish")).alias("margin"),
        R.starting_price("sp").alias("sp"),
        "flucs", "sire_all", "sire_dry", "sire_wet", "sire_starts", "form_letters",
        R.rating_value("rating").alias("rating"),
        "last_race",
        R.best_win_odds("best_win").alias("best_win"),
        R.money("prize").alias("prize"),
        R.money("avg_earn").alias("avg_earn"),
        "last_win",
        *[R.fraction(c).alias(c) for c in ["win_percent", "place_percent", "tj_win_percent"]],
        R.fraction("roi").alias("roi"),
        (F.coalesce(F.col("running_number").endswith("e"), F.lit(True)) if compat
         else R.is_emergency("running_number")).alias("is_emergency_runner"),
        R.original_weight("weight").alias("original_weight"),
        R.adjusted_weight("weight").alias("adjusted_weight"),
        R.position_at("position_400m").alias("pos_400"),
        R.position_at("position_800m").alias("pos_800"),
        *R.form_flag_columns("form_letters"),
        *[R.record_part_of(F.col(f"_rec_{c}"), p).alias(f"{c}_{p}")
          for c in RECORD_COLUMNS for p in R.RECORD_PARTS],
        *R.last10_features_of(F.col("_kept"), F.col("_runs")),
        *([F.col("_keep")] if keep else []),
    )
    return clean.select(*[c for c in clean.columns if c != "_keep"],
                        *[F.col(f"_keep.{k}").alias(k) for k in keep]) if keep else clean


# ---------------------------------------------------------------- per-feature views
# Each is keyed by race_id and the raw running_number, as stored.

KEY = ["race_id", "running_number"]


def runner_finish_position(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.finish().alias("finish"))


def runner_number_and_emergency(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.saddle_number().alias("number"),
                          R.is_emergency().alias("is_emergency_runner"))


def runner_barrier_age(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.barrier_number().alias("barrier_number"),
                          R.age_years().alias("age_years"))


def runner_weights(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.original_weight().alias("original_weight"),
                          R.adjusted_weight().alias("adjusted_weight"))


def runner_in_run_positions(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.position_at("position_400m").alias("pos_400"),
                          R.position_at("position_800m").alias("pos_800"))


def runner_margin_lengths(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.margin_lengths().alias("margin_lengths"))


def runner_starting_price(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.starting_price().alias("starting_price"))


def runner_form_flags(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, *R.form_flag_columns())


def runner_rating_and_odds(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.rating_value().alias("rating_value"),
                          R.best_win_odds().alias("best_win_odds"))


def runner_money(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, R.money("prize").alias("prize"),
                          R.money("avg_earn").alias("avg_earn"))


def runner_percentages(runners: DataFrame) -> DataFrame:
    return runners.select(*KEY, *[R.fraction(c).alias(c) for c in R.PERCENT_COLUMNS])


def runner_last10_features(runners: DataFrame) -> DataFrame:
    kept = R.last10_symbols("last_10")
    parsed = runners.select(*KEY, kept.alias("_kept"), R.last10_runs(kept).alias("_runs"))
    return parsed.select(*KEY, *R.last10_features_of(F.col("_kept"), F.col("_runs")))


def runner_clean_text(runners: DataFrame) -> DataFrame:
    return runners.select(
        *KEY,
        *[F.lower(blank(c)).alias(c) for c in RUNNER_LOWER],
        *[blank(c).alias(c) for c in PASS_THROUGH],
    )


def runner_career_records(runners: DataFrame) -> DataFrame:
    """One row per runner and record column, with its four counts.

    Each record is parsed once into an array of four counts, the 25 arrays
    are unpivoted, and the counts are read from the array: no shuffle, one
    pattern check per record.
    """
    parsed = runners.select(*KEY, *[R.record_counts(c).alias(c) for c in RECORD_COLUMNS])
    long = parsed.unpivot(KEY, RECORD_COLUMNS, "record", "counts")
    return long.select(*KEY, "record", *[R.record_part_of(F.col("counts"), p).alias(p)
                                         for p in R.RECORD_PARTS])


# ---------------------------------------------------------------- reports


def horse_career_summary(runners: DataFrame) -> DataFrame:
    """Starts, wins, places, best finish and mean starting price per horse (name, any case)."""
    horse = F.lower(F.col("name"))
    fin = R.finish()
    return (runners.where(F.col("name").isNotNull() & (F.col("name") != ""))
            .select(horse.alias("horse"), fin.alias("fin"), R.starting_price().alias("sp"))
            .groupBy("horse").agg(
                F.count(F.lit(1)).alias("starts"),
                F.count_if(F.col("fin") == 1).alias("wins"),
                F.count_if(F.col("fin").between(1, 3)).alias("places"),
                F.min("fin").alias("best_finish"),
                F.avg("sp").alias("mean_sp")))


def people_strike_rates(runners: DataFrame) -> DataFrame:
    """Rides, wins, places and their rates per trainer and per jockey (any case)."""
    fin = R.finish()
    people = runners.select(
        fin.alias("fin"),
        F.array(
            F.struct(F.lit("trainer").alias("role"), F.lower("trainer").alias("person")),
            F.struct(F.lit("jockey").alias("role"), F.lower("jockey").alias("person")),
        ).alias("roles"),
    ).select("fin", F.explode("roles").alias("r")).select("fin", "r.role", "r.person")
    counted = (people.where(F.col("person").isNotNull() & (F.col("person") != ""))
               .groupBy("role", "person").agg(
                   F.count(F.lit(1)).alias("rides"),
                   F.count_if(F.col("fin") == 1).alias("wins"),
                   F.count_if(F.col("fin").between(1, 3)).alias("places")))
    return counted.select("*", (F.col("wins") / F.col("rides")).alias("win_rate"),
                          (F.col("places") / F.col("rides")).alias("place_rate"))


def race_field_sizes(races: DataFrame, runners: DataFrame) -> DataFrame:
    """Runners, emergencies, finishers and winners of every race (0 when none stored).

    Runners are counted per race first (combined map-side, so the big side
    shrinks to one row per race before the join).
    """
    fin = R.finish()
    per_race = runners.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n_runners"),
        F.count_if(R.is_emergency()).alias("n_emergency"),
        F.count(fin).alias("n_finishers"),
        F.count_if(fin == 1).alias("winner_count"),
    )
    counts = ["n_runners", "n_emergency", "n_finishers", "winner_count"]
    return races.select("race_id").join(per_race, "race_id", "left").select(
        "race_id", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts])


def stored_runner_key_audit(runners: DataFrame) -> DataFrame:
    """(race_id, parsed number) pairs held by two or more stored rows, with their raw texts."""
    keyed = runners.select("race_id", R.saddle_number().alias("number"), "running_number")
    return (keyed.groupBy("race_id", "number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("running_number")).alias("raw_values"))
        .where(F.col("n_rows") >= 2))


def win_percent_counts(runners: DataFrame) -> DataFrame:
    """How many runners have each parsed win percentage (NULLs not counted)."""
    wp = runners.select(R.fraction("win_percent").alias("win_percent"))
    return (wp.where(F.col("win_percent").isNotNull())
            .groupBy("win_percent").agg(F.count(F.lit(1)).alias("n")))
