"""The rejects table: items a load skipped, with the reason, so the rest proceeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.schemas import REJECTS


def as_rejects(df: DataFrame, stage: str, *, load_seq: Column | None = None,
               feed_date: Column | None = None, race_id: Column | None = None,
               reason: Column, item_ordinal: Column | None = None,
               detail: Column | None = None) -> DataFrame:
    """Shapes rows of ``df`` as rejects of one stage ('feed' or 'pages')."""
    def typed(c, name):
        return (c if c is not None else F.lit(None)).cast(REJECTS[name].dataType).alias(name)

    cols = [
        F.lit(stage).alias("stage"),
        typed(load_seq, "load_seq"), typed(feed_date, "feed_date"), typed(race_id, "race_id"),
        reason.cast("string").alias("reason"), typed(item_ordinal, "item_ordinal"),
        typed(detail, "detail"),
    ]
    shaped = df.select(*cols)
    reject_id = F.concat_ws(
        "|", "stage", F.coalesce(F.col("load_seq").cast("string"), F.lit("")),
        F.coalesce("race_id", F.lit("")), "reason",
        F.coalesce(F.col("item_ordinal").cast("string"), F.lit("")),
        F.coalesce(F.array_join("detail", ","), F.lit("")))
    return shaped.select(reject_id.alias("reject_id"), *shaped.columns)
