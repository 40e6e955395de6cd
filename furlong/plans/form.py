"""What was known about a runner before its race, from earlier stored runs only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import runners as R
from furlong.functions.text import blank_to_null as blank
from furlong.sources.calendar import iso_date


def with_run_date(runners: DataFrame, meetings: DataFrame) -> DataFrame:
    """Adds ``run_date``, the date of the runner's meeting; NULL if it is missing or unreadable.

    Should a meeting be stored twice, the earliest date counts.
    """
    dates = meetings.groupBy("meeting_id").agg(F.min(iso_date("date_utc")).alias("run_date"))
    return runners.join(dates, "meeting_id", "left")


def form_before(runs: DataFrame, who: str) -> DataFrame:
    """For each day on which ``who`` ran (columns ``who``, run_date and finish), its form up to the day before.

    Runs are first added up per day, so a later result never reaches an earlier row, runs
    of one day don't see each other, and a busy name is ordered by its days, not its runs.
    """
    days = runs.where(F.col(who).isNotNull() & F.col("run_date").isNotNull()).groupBy(who, "run_date").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("finish") == 1).alias("wins"),
        F.count_if(F.col("finish").between(1, 3)).alias("places"), F.min("finish").alias("best"),
        F.sum("finish").alias("finishes"), F.count("finish").alias("finished"))
    in_order = Window.partitionBy(who).orderBy("run_date")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        who, "run_date",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("bigint").alias(f"prior_{c}") for c in ("starts", "wins", "places")],
        F.lag("run_date").over(in_order).alias("last_run_date"), F.lag("best").over(in_order).alias("last_finish"),
        (F.sum("finishes").over(before) / F.sum("finished").over(before)).alias("mean_finish"))


def runner_prior_form(runners: DataFrame, meetings: DataFrame) -> DataFrame:
    """Every stored runner with its horse's starts, wins and places before that day, and its last run.

    Horses go by name in any case. Without earlier runs the counts are 0; without a name or
    a readable date everything is NULL.
    """
    runs = with_run_date(runners.select(
        "meeting_id", "race_id", "running_number", F.lower(blank("name")).alias("horse"), R.finish().alias("finish")), meetings)
    return runs.join(form_before(runs, "horse"), ["horse", "run_date"], "left").select(
        "race_id", "running_number", "horse", "run_date", "prior_starts", "prior_wins", "prior_places", "last_run_date",
        F.date_diff("run_date", "last_run_date").alias("days_since_last_run"), "last_finish")
