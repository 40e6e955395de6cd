"""Plan shapes: where the jobs shuffle, where Python runs, and what the scans read."""

from __future__ import annotations

from pyspark.sql import functions as F

from furlong.operators.keyed import first_per_key
from furlong.plans.meetings import transform_meetings
from furlong.plans.pages import complete_page_sets
from furlong.plans.races import race_class_summary
from furlong.plans.runners import transform_horse_results
from furlong.sources.tables import read_table

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "PythonMapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_are_projections_without_python(spark, sf001):
    for df in (transform_meetings(read_table(spark, sf001, "meetings")),
               transform_horse_results(read_table(spark, sf001, "horse_results"))):
        plan = physical(df)
        assert "Exchange" not in plan
        assert not any(n in plan for n in PYTHON_NODES)


def test_first_per_key_combines_before_the_shuffle(spark):
    # One key holds a third of the rows.
    rows = [("hot", i, f"v{i}") for i in range(300)] + [(f"k{i}", i, "x") for i in range(600)]
    df = spark.createDataFrame(rows, "key string, seq int, value string").repartition(6)
    picked = first_per_key(df, ["key"], ["seq"])
    plan = physical(picked)
    exchange = plan.index("Exchange hashpartitioning(key")
    assert "partial_min_by" in plan[exchange:]
    assert picked.where("key = 'hot'").first().value == "v0"
    assert picked.count() == 601


def test_scans_read_only_the_columns_used(spark, sf001):
    plan = physical(race_class_summary(read_table(spark, sf001, "races"),
                                       read_table(spark, sf001, "race_details")))
    assert "ReadSchema: struct<race_id:string,event_class:string>" in plan
    assert "ReadSchema: struct<race_id:string,winning_time:string>" in plan
    pages = physical(complete_page_sets(read_table(spark, sf001, "race_pages")))
    assert "html" not in pages.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf001):
    runners = read_table(spark, sf001, "horse_results")
    plan = physical(runners.where(F.col("race_id") == "x").select("name"))
    assert "PushedFilters: [IsNotNull(race_id), EqualTo(race_id,x)]" in plan


def test_small_batch_upsert_never_shuffles_the_stored_table(spark, sf001):
    from furlong.session import fresh_folder
    from furlong.sources.store import TableStore

    stored = read_table(spark, sf001, "horse_results")
    batch = stored.limit(5)
    store = TableStore(spark, fresh_folder(spark, "t-plan"), {"horse_results": stored})
    store.upsert("horse_results", batch)
    plan = physical(store.read("horse_results"))
    anti = plan.index("BroadcastHashJoin")
    assert "LeftAnti" in plan[anti:anti + 200]
    # The stored scan feeds the anti join directly: no exchange between them.
    stored_side = plan[anti:].split("BroadcastExchange")[0]
    assert "FileScan parquet" in stored_side and "Exchange" not in stored_side
