"""Continuous page loading with the same final tables as the batch page load.

A race's three pages (and re-fetches of them) may land in different
micro-batches, so a race cannot be judged from one micro-batch alone. The
stream therefore keeps, as its state, the records of the latest copy of each
page of every race. Each landed page is read once. A micro-batch gets the page
sets of just the races it touches, and what they now say replaces what the
stream said about those races before; rows that other loads stored stay. The
tables do not depend on batch boundaries, restarts or replays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furlong import schemas
from furlong.operators.keyed import first_per_key
from furlong.plans.pages import page_rejects_as_log, page_set_outputs
from furlong.session import ship_package, work_root
from furlong.sources.pages import PAGE_KINDS, parse_landed_pages
from furlong.sources.store import TableStore

SOURCE = "page stream"


def page_sets(pages: DataFrame) -> DataFrame:
    """One row per race: the latest copy of its page of each kind, or NULL where none landed."""
    page = F.struct(*[c for c in pages.columns if c not in ("race_id", "kind")])
    return pages.groupBy("race_id").agg(*[
        F.max_by(page, F.when(F.col("kind") == kind, F.col("load_seq"))).alias(kind) for kind in PAGE_KINDS])


def load_page_sets(spark: SparkSession, sets: DataFrame, store: TableStore,
                   race_meetings: DataFrame | None = None) -> None:
    """Makes ``sets`` all that the stream says about their races."""
    work_root(spark)
    sets = sets.checkpoint()
    pages = reduce(DataFrame.unionByName, [
        sets.where(F.col(kind).isNotNull()).select("race_id", F.lit(kind).alias("kind"), f"{kind}.*") for kind in PAGE_KINDS])
    out = page_set_outputs(spark, pages, race_meetings, parsed=pages.where("status = 200"))
    races = sets.select("race_id")
    details = first_per_key(out["details"], ["race_id"], ["load_seq"])
    store.restate("race_details", races, details, SOURCE)
    store.restate("horse_results", races, out["runners"], SOURCE)
    store.restate("rejects", races, page_rejects_as_log(out["rejects"]), SOURCE)


def start_page_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                      *, race_meetings: DataFrame | None = None, available_now: bool = True,
                      processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts loading landed page files into ``store``; returns the running query.

    ``checkpoint`` also holds the state, three pages' records per race. Sessions from
    ``build_session`` keep it on disk (RocksDB) rather than in the executors' memory.
    """
    ship_package(spark)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_page_sets(spark, batch, store, race_meetings)

    reader = spark.readStream.schema(schemas.RACE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (page_sets(parse_landed_pages(reader.parquet(landing))).writeStream.outputMode("update")
              .foreachBatch(load).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
