"""Streaming loads end with the same tables as the batch loads, whatever the batch split."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from furlong.plans.feed import ingest_feed
from furlong.plans.pages import complete_page_sets, ingest_race_pages
from furlong.session import fresh_folder
from furlong.sources.store import TableStore
from furlong.sources.tables import read_table
from furlong.streaming.feed import start_feed_ingest
from furlong.streaming.pages import start_page_ingest
from furlong.streaming.runners import FEATURES, KEY, clean_runners, start_runner_cleaning


def _land(df, landing, parts):
    """Writes each part as its own file(s), one after another, like arriving files."""
    for p in parts:
        df.where(p).coalesce(1).write.mode("append").parquet(landing)


def test_feed_stream_equals_batch_load(spark, sf001):
    feed = read_table(spark, sf001, "feed_payloads")
    given = {t: read_table(spark, sf001, t) for t in ("meetings", "races")}
    batch_store = TableStore(spark, fresh_folder(spark, "t-feed-batch"), given)
    stream_store = TableStore(spark, fresh_folder(spark, "t-feed-stream"), given)
    ingest_feed(spark, feed, batch_store)

    folder = fresh_folder(spark, "t-feed-landing")
    landing, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    seqs = sorted(r.load_seq for r in feed.select("load_seq").collect())
    cut1, cut2 = seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]
    _land(feed, landing, [F.col("load_seq") <= cut1])
    start_feed_ingest(spark, landing, stream_store, checkpoint).awaitTermination()
    _land(feed, landing, [(F.col("load_seq") > cut1) & (F.col("load_seq") <= cut2),
                          F.col("load_seq") > cut2])
    start_feed_ingest(spark, landing, stream_store, checkpoint,
                      max_files_per_trigger=1).awaitTermination()
    for table in ("meetings", "races", "rejects"):
        assert_same_rows(rows_of_spark(stream_store.read(table)),
                         rows_of_spark(batch_store.read(table)), table)
    # A batch loaded again (as after a failure between write and commit) adds nothing.
    ingest_feed(spark, feed, stream_store)
    assert stream_store.read("meetings").count() == batch_store.read("meetings").count()


def test_page_stream_equals_batch_load(spark, sf001):
    pages = read_table(spark, sf001, "race_pages")
    race_meetings = read_table(spark, sf001, "races").select("race_id", "meeting_id")
    given = {t: read_table(spark, sf001, t) for t in ("race_details", "horse_results")}
    batch_store = TableStore(spark, fresh_folder(spark, "t-pages-batch"), given)
    stream_store = TableStore(spark, fresh_folder(spark, "t-pages-stream"), given)
    ingest_race_pages(spark, pages, batch_store, race_meetings)

    folder = fresh_folder(spark, "t-pages-landing")
    landing, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    # Split by kind, so every race's pages arrive over several micro-batches.
    _land(pages, landing, [F.col("kind") == "results"])
    start_page_ingest(spark, landing, stream_store, checkpoint,
                      race_meetings=race_meetings).awaitTermination()
    _land(pages, landing, [F.col("kind") == "form", F.col("kind") == "overview",
                           ~F.col("kind").isin("results", "form", "overview")])
    start_page_ingest(spark, landing, stream_store, checkpoint, race_meetings=race_meetings,
                      max_files_per_trigger=1).awaitTermination()
    for table in ("race_details", "horse_results"):
        assert_same_rows(rows_of_spark(stream_store.read(table)),
                         rows_of_spark(batch_store.read(table)), table)
    assert_same_rows(rows_of_spark(stream_store.read("rejects").drop("reject_id")),
                     rows_of_spark(batch_store.read("rejects").drop("reject_id")), "rejects")


def _features_match(store, spark):
    expected = clean_runners(store.read("horse_results"))
    assert_same_rows(rows_of_spark(store.read(FEATURES)), rows_of_spark(expected), "features")


def test_incremental_cleaning_follows_loads_and_withdrawals(spark, sf001):
    store = TableStore(spark, fresh_folder(spark, "t-incremental"),
                       {t: read_table(spark, sf001, t) for t in ("race_details", "horse_results")})
    store.add_table(FEATURES, clean_runners(store.given["horse_results"]), KEY)
    checkpoint = f"{store.root}/progress"
    pages = read_table(spark, sf001, "race_pages")
    loaded = pages.where("race_id < '5'")
    ingest_race_pages(spark, loaded, store)
    start_runner_cleaning(spark, store, checkpoint).awaitTermination()
    _features_match(store, spark)

    # The stream loads a whole race, whose results page then fails when fetched again.
    race = complete_page_sets(pages).where("complete").agg(F.max("race_id")).first()[0]
    landing = f"{store.root}/landing"
    own = pages.where(F.col("race_id") == race)
    before = store.read("horse_results").where(F.col("race_id") == race).count()
    rejects = store.read("rejects").count()
    for landed in (own, own.where("kind = 'results'").limit(1).withColumns(
            {"load_seq": F.lit(10**9).cast("long"), "status": F.lit(500).cast(pages.schema["status"].dataType)})):
        _land(landed, landing, [F.lit(True)])
        start_page_ingest(spark, landing, store, f"{store.root}/pages").awaitTermination()
        start_runner_cleaning(spark, store, checkpoint).awaitTermination()
        _features_match(store, spark)
    assert store.read("horse_results").where(F.col("race_id") == race).count() == before
    assert store.read("rejects").count() == rejects + 1
