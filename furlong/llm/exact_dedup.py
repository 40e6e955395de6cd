"""Exact duplicates: which documents hold the same text, and which one of them stays.

Copies are combined in three steps, and each step groups by the whole text, so
that two texts count as equal only if they are identical:

1. every task combines the copies it reads itself (the partial aggregate);
2. the tasks' results meet by digest, salt and text, so that a text that makes
   up a large share of the corpus is still spread over several tasks;
3. the winners of the salts, a handful of rows per text, meet by digest and text.

Documents then look up their group by digest. Should two different texts ever
share a digest, the lookup compares texts for the digests concerned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.session import work_root

#: Over how many tasks the copies of one text are spread before they are combined.
SALTS = 16


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))


def _groups_with_text(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    salted = _texts(docs, digest).withColumn("salt", F.spark_partition_id() % SALTS)
    winners = (salted.groupBy("digest", "salt", "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows")))
    return (winners.groupBy("digest", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("rows").alias("group_size")))


def text_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` (its largest doc_id) and ``group_size``."""
    work_root(docs.sparkSession)
    return _groups_with_text(docs, digest).drop("text").checkpoint()


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs``, the document that stays of all those with the same text.

    Returns ``doc_id, keep_id, group_size, kept, digest``. Of equal texts the
    largest doc_id stays. A null text is an empty text. Null doc_ids lose to all
    others; rows that repeat both the id and the text of the one that stays are
    that document and are marked as kept too. Only doc_id and text are read.
    """
    groups = text_groups(docs, digest)
    rows = _texts(docs, digest)
    shared = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        found = rows.drop("text").join(groups, "digest")
    else:
        alike = _groups_with_text(docs, digest).join(shared, "digest", "left_semi")
        found = (rows.drop("text").join(groups.join(shared, "digest", "left_anti"), "digest")
                 .unionByName(rows.join(alike, ["digest", "text"]).drop("text")))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for every distinct text, the one with the largest doc_id, all columns kept."""
    # structs that hold a null are equal, and so the join and the last step share one shuffle
    groups = text_groups(docs).select(F.struct(F.col("keep_id").alias("doc_id")).alias("id"), "digest")
    rows = docs.select(F.struct("*").alias("document"), F.struct("doc_id").alias("id"),
                       sha256(F.coalesce(F.col("text"), F.lit(""))).alias("digest"))
    return rows.join(groups, ["id", "digest"]).dropDuplicates(["id", "digest"]).select("document.*")
