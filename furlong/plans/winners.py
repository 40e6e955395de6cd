"""Chances of winning, by a model trained on earlier races and kept as a table of weights."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import runners as R
from furlong.functions.text import blank_to_null as blank
from furlong.plans.form import form_before, with_run_date
from furlong.session import work_root
from furlong.sources.calendar import as_date

DEFAULT_SPLIT = dt.date(2023, 1, 1)
RACE = ["race_id", "run_date"]
#: How much of the fitted weights may be used; the last training days decide. At 0 all chances are equal.
SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]


def _rate(hits: Column, tries: Column, usual: float) -> Column:
    """A rate that starts from the usual one and counts ten tries for it."""
    return (F.coalesce(hits, F.lit(0)) + 10 * usual) / (F.coalesce(tries, F.lit(0)) + 10)


def race_features(runners: DataFrame, meetings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Every dated runner with features known before its race, each less the mean of its race.

    They come from the runs of its horse, jockey and trainer before that day and from what its
    form page said. Nothing that the race itself or a later one decides is read.
    """
    people = ["horse", "jockey", "trainer"]
    known = {"rating": R.rating_value("rating"), "win_percent": R.fraction("win_percent"),
             "place_percent": R.fraction("place_percent"), "tj_win_percent": R.fraction("tj_win_percent"),
             "best_win_chance": F.when(R.best_win_odds("best_win") > 0, 1 / R.best_win_odds("best_win")),
             "barrier": R.barrier_number("barrier"), "age": R.age_years("age"), "weight": R.adjusted_weight("weight")}
    runs = with_run_date(runners.select(
        "meeting_id", "race_id", "running_number", R.finish().alias("finish"), F.lower(blank("name")).alias("horse"),
        *[F.lower(blank(c)).alias(c) for c in people[1:]], *[v.alias(f"known_{c}") for c, v in known.items()]),
        meetings).where(F.col("run_date").isNotNull())
    features = {f"known_{c}": F.col(f"known_{c}") for c in known}
    rows = runs
    for who in people:
        form = form_before(runs, who).select(who, "run_date", F.struct(
            "prior_starts", "prior_wins", "prior_places", "mean_finish").alias(f"{who}_form"))
        rows = rows.join(form, [who, "run_date"], "left")
        past = F.col(f"{who}_form")
        features |= {f"{who}_wins": _rate(past["prior_wins"], past["prior_starts"], 0.1),
                     f"{who}_places": _rate(past["prior_places"], past["prior_starts"], 0.3),
                     f"{who}_mean_finish": past["mean_finish"]}
    race = Window.partitionBy(*RACE)
    named = rows.select(*RACE, "running_number", "finish", *[v.cast("double").alias(c) for c, v in features.items()])
    return named.select(*RACE, "running_number", "finish", *[
        F.coalesce(F.col(c) - F.avg(c).over(race), F.lit(0.0)).alias(c) for c in features]), list(features)


def win_chances(rows: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds ``win_probability``, which adds up to 1 over each race."""
    score = sum((F.col(c) * w for c, w in weights.items()), F.lit(0.0))
    race = Window.partitionBy(*RACE)
    lifted = rows.withColumn("score", score).withColumn("score", F.exp(F.col("score") - F.max("score").over(race)))
    return lifted.withColumn("win_probability", F.col("score") / F.sum("score").over(race)).drop("score")


def _fit(rows: DataFrame, names: list[str]) -> dict[str, float]:
    rows = rows.select(*names, (F.col("finish") == 1).cast("double").alias("won")).where("won IS NOT NULL")
    if rows.where("won = 1").isEmpty():
        return dict.fromkeys(names, 0.0)
    model = LogisticRegression(labelCol="won", regParam=0.001, maxIter=50).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    return dict(zip(names, map(float, model.coefficients), strict=True))


def _scaled(weights: dict[str, float], share: float) -> dict[str, float]:
    return {c: share * w for c, w in weights.items()}


def train_winner_model(spark: SparkSession, races: DataFrame, names: list[str], path: str) -> None:
    """Fits the model on ``races`` (from ``race_features``) and writes its weights to a new table at ``path``.

    The earlier four fifths of the days are fitted first, and the rest shows how much of the weights to
    trust, so that a model that has learnt nothing gives equal chances. The final fit uses all days.
    """
    days = races.agg(F.percentile_approx(F.unix_date("run_date"), 0.8).alias("cut")).first()
    early = F.unix_date("run_date") < F.lit(days["cut"])
    weights = _fit(races.where(early), names)
    judged = races.where(~early)
    for n, share in enumerate(SHARES):
        judged = win_chances(judged, _scaled(weights, share)).withColumnRenamed("win_probability", f"chance_{n}")
    losses = judged.where("finish = 1").agg(*[F.avg(-F.log(f"chance_{n}")) for n in range(len(SHARES))]).first()
    known = [(loss, share) for loss, share in zip(losses, SHARES, strict=True) if loss is not None]
    final = _scaled(_fit(races, names), min(known, default=(0.0, 0.0))[1])
    spark.createDataFrame(list(final.items()), "feature string, weight double").coalesce(1).write.parquet(path)


def predict_race_winners(spark: SparkSession, runners: DataFrame, meetings: DataFrame, model_path: str,
                         split: dt.date | str = DEFAULT_SPLIT) -> DataFrame:
    """Trains on races before ``split``, keeps the model at ``model_path`` and judges the runners from then on.

    A race is the runners with the same race_id and date. Undated runners are left out.
    """
    work_root(spark)
    features, names = race_features(runners, meetings)
    features = features.checkpoint()
    later = F.col("run_date") >= F.lit(as_date(split))
    train_winner_model(spark, features.where(~later), names, model_path)
    weights = {r.feature: r.weight for r in spark.read.parquet(model_path).collect()}  # one row per feature
    return win_chances(features.where(later), weights).select(
        "race_id", "running_number", "run_date", "finish", "win_probability")
