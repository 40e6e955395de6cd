"""Strength ratings of horses from who beat whom (a Bradley-Terry model with a prior).

Each race compares its runners in pairs, and a horse rated a beats one rated b with
chance a / (a + b). The logarithms of the ratings are found by Newton steps for
every horse on its own, sped up by Anderson's method: the next step combines the
last few so that what is left of the gradient becomes smallest. Ratings stay in
tables throughout; the driver only sees a few sums per round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import runners as R
from furlong.session import work_root

#: Steps remembered.
MEMORY = 4
#: No strength is farther from the exact one than the largest gradient, because every
#: row of the inverted second derivative adds up to 1 at most.
PRECISION = 5e-4
ROUNDS = 200


def _compare(runs: DataFrame, strengths: DataFrame) -> DataFrame:
    """Per horse, the comparisons of all its races under the given strengths: won, lost, gradient and curvature.

    A race's pairs are rows of their own, which Spark adds up in compiled code and before the shuffle.
    """
    fields = (runs.join(strengths.select("horse", "strength"), "horse").groupBy("race_id")
              .agg(F.collect_list(F.struct("horse", "finish", "strength")).alias("field")))
    pairs = fields.select("field", F.explode("field").alias("own")).select("own", F.explode("field").alias("other"))
    won = (F.col("own.finish") < F.col("other.finish")).cast("long")
    sign = 2 * won - 1
    surprise = 1 / (1 + F.exp(sign * (F.col("own.strength") - F.col("other.strength"))))
    return (pairs.where("own.finish != other.finish and own.horse != other.horse")
            .select("own.horse", won.alias("won"), sign.alias("sign"), surprise.alias("surprise"))
            .groupBy("horse").agg(F.sum("won").alias("won"), F.sum(1 - F.col("won")).alias("lost"),
                                  F.sum(-F.col("sign") * F.col("surprise")).alias("gradient"),
                                  F.sum(F.col("surprise") * (1 - F.col("surprise"))).alias("curvature")))


def _combination(history: int, sums) -> np.ndarray:
    """How much of each remembered change of step to take out, by least squares."""
    if not history:
        return np.empty(0)
    products = np.array([[sums[f"p{min(i, j)}{max(i, j)}"] for j in range(history)] for i in range(history)])
    return np.linalg.lstsq(products, np.array([sums[f"q{i}"] for i in range(history)]), rcond=None)[0]


def horse_strength_ratings(runners: DataFrame) -> DataFrame:
    """``horse, n_won, n_lost, rating`` of every horse that can be compared with another.

    Two rows of a race are one comparison if horses (names in any case) and finishing
    positions differ. Rows without a name or position are left out. The logarithms of
    the ratings maximise the likelihood of all comparisons times a standard normal
    prior each. A race's field is some dozens of runners.
    """
    work_root(runners.sparkSession)
    runs = runners.select("race_id", F.lower("name").alias("horse"), R.finish().alias("finish")).where(
        (F.col("horse") != "") & F.col("finish").isNotNull() & F.col("race_id").isNotNull()).checkpoint()
    blank = F.lit(0.0)
    now = runs.select("horse").distinct().select("horse", blank.alias("strength"))
    history = 0
    for _ in range(ROUNDS):
        slope = F.col("strength") + F.col("gradient")
        found = (now.join(_compare(runs, now), "horse").where("won + lost > 0")
                 .withColumn("bend", 1 + F.col("curvature")).withColumn("slope", slope)
                 .withColumn("step", -F.col("slope") / F.col("bend")))
        if "last_step" in now.columns:
            history = min(history + 1, MEMORY)
            for c, last in (("steps", "last_step"), ("moves", "last_strength")):
                new = F.array(F.col("step" if c == "steps" else "strength") - F.col(last))
                found = found.withColumn(c, F.slice(F.concat(new, c), 1, MEMORY))
        else:
            found = found.withColumns({c: F.array().cast("array<double>") for c in ("steps", "moves")})
        found = found.select("horse", "won", "lost", "strength", "slope", "bend", "step", "steps", "moves").checkpoint()
        past = [F.get("steps", F.lit(i)) for i in range(history)]
        sums = found.agg(F.max(F.abs("slope")).alias("worst"),
                         *[F.sum(F.col("bend") * a * b).alias(f"p{i}{j}") for i, a in enumerate(past)
                           for j, b in enumerate(past) if i <= j],
                         *[F.sum(F.col("bend") * a * F.col("step")).alias(f"q{i}") for i, a in enumerate(past)]).first()
        if sums["worst"] is None or sums["worst"] <= PRECISION:
            break
        following = F.col("strength") + F.col("step")
        for i, share in enumerate(_combination(history, sums)):
            following -= float(share) * (F.get("moves", F.lit(i)) + past[i])
        now = found.select("horse", following.alias("strength"), F.col("strength").alias("last_strength"),
                           F.col("step").alias("last_step"), "steps", "moves")
    else:
        raise RuntimeError(f"ratings did not settle in {ROUNDS} rounds")
    return found.select("horse", F.col("won").alias("n_won"), F.col("lost").alias("n_lost"), F.exp("strength").alias("rating"))
