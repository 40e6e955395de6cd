"""Continuous feed loading: landed payload files in, stored meetings and races out.

Payload files landing in a folder are read with Structured Streaming's file
source; each micro-batch goes through the same first-wins load as the batch
job (:func:`furlong.plans.feed.ingest_feed`). Progress lives in the query's
checkpoint, so a restart resumes after the last committed micro-batch, and a
micro-batch replayed after a failure adds nothing twice: every append is an
insert-if-absent on the table's key (rejects on their ``reject_id``).

Files must land in ``load_seq`` order (each file's rows after the previous
file's), which is how the feed loader writes them; within a micro-batch the
order comes from ``load_seq`` itself, so batch boundaries do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furlong.plans.feed import ingest_feed
from furlong.schemas import FEED_PAYLOADS
from furlong.sources.feed import DEFAULT_GROUP
from furlong.sources.store import TableStore


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The landed payload files under ``landing`` as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_feed_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                      *, available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None,
                      group: str = DEFAULT_GROUP) -> StreamingQuery:
    """Starts loading landed payload files into ``store``; returns the running query.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps polling every ``processing_time``.
    """
    for table in ("meetings", "races", "rejects"):
        store.create(table)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_feed(spark, batch, store, group)

    writer = (feed_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(load).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
