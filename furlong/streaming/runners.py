"""Incremental runner cleaning: only rows added, replaced or withdrawn since the last run.

Every load adds its runner rows to the changes of ``horse_results`` (see
:class:`furlong.sources.store.TableStore`). This job reads those files as a
stream: the checkpoint records which were cleaned, so each run (or a restart
after a stop) cleans only the new ones and adds them to the changes of
``runner_features``, under the same numbers. Both tables thus merge alike.

``runner_features`` holds the 151 clean columns plus ``source_running_number``,
the raw stored key, because distinct raw numbers such as '7' and ' 7 ' parse
to the same clean number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furlong.plans.runners import transform_horse_results
from furlong.sources.store import CHANGE_FIELDS, TableStore

KEY = ["race_id", "source_running_number"]
FEATURES = "runner_features"


def clean_runners(runners: DataFrame, *keep: str) -> DataFrame:
    """Clean rows with their raw running number and the columns ``keep``."""
    keyed = runners.withColumn("source_running_number", F.col("running_number"))
    return transform_horse_results(keyed, keep=("source_running_number", *keep))


def start_runner_cleaning(spark: SparkSession, store: TableStore, checkpoint: str, *,
                          available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Starts cleaning the runner changes of ``store``; returns the running query.

    The store must know ``runner_features``: ``store.add_table(FEATURES, clean, KEY)``
    with the clean rows of the given runner table.
    """
    store.create("horse_results")
    store.create(FEATURES)

    def clean(batch: DataFrame, batch_id: int) -> None:
        store.write_changes(FEATURES, clean_runners(batch, *CHANGE_FIELDS.fieldNames()))

    stream = (spark.readStream.schema(store.changes_schema("horse_results"))
              .parquet(store.changes_path("horse_results")))
    writer = stream.writeStream.foreachBatch(clean).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
