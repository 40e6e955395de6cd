"""The calendar that drives backfills and coverage reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2025, 6, 30)


def as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def date_spine(spark: SparkSession, start: dt.date | str = DEFAULT_START,
               end: dt.date | str = DEFAULT_END, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end.

    The days are generated on the executors from a range of day offsets, so a
    long span is spread over partitions rather than built on the driver.
    """
    start, end = as_date(start), as_date(end)
    n_days = (end - start).days + 1
    if n_days <= 0:
        return spark.range(0).select(F.lit(start).alias(name)).where(F.lit(False))
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def iso_date(c) -> F.Column:
    """A 'yyyy-mm-dd' text read as a date; unreadable text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(col, "yyyy-MM-dd"))
