"""Keyed loads: first-wins, last-wins and the store of changes."""

from __future__ import annotations

from furlong.operators.keyed import first_per_key, last_per_key, new_rows
from furlong.schemas import HORSE_RESULTS, RACE_DETAILS
from furlong.session import fresh_folder
from furlong.sources.store import TableStore


def test_first_and_last_per_key_ignore_partitioning(spark):
    rows = [("k", i, f"v{i}") for i in range(50)] + [("j", 7, "only")]
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, "key string, seq int, value string").repartition(parts)
        first = {r.key: r.value for r in first_per_key(df, ["key"], ["seq"]).collect()}
        last = {r.key: r.value for r in last_per_key(df, ["key"], ["seq"]).collect()}
        assert first == {"k": "v0", "j": "only"}
        assert last == {"k": "v49", "j": "only"}


def test_new_rows_keeps_stored_and_skips_null_keys(spark):
    stored = spark.createDataFrame([("a", "old")], "key string, value string")
    batch = spark.createDataFrame(
        [("a", 1, "new"), ("b", 2, "b2"), ("b", 1, "b1"), (None, 0, "none")],
        "key string, seq int, value string")
    got = sorted(tuple(r) for r in new_rows(stored, batch, ["key"], ["seq"]).collect())
    assert got == [("b", 1, "b1")]


def _runners(spark, *rows):
    """Runner rows of (race_id, running_number, name); all else is empty."""
    blank = dict.fromkeys(HORSE_RESULTS.fieldNames(), "")
    made = [{**blank, "race_id": r, "running_number": n, "name": name} for r, n, name in rows]
    return spark.createDataFrame([tuple(m.values()) for m in made], HORSE_RESULTS)


def _names(store):
    return sorted((r.race_id, r.running_number, r.name) for r in store.read("horse_results").collect())


def test_upsert_replaces_whole_rows_and_writes_only_the_batch(spark):
    given = _runners(spark, ("r", "1", "old"), ("r", "2", "keep"), ("r", "2", "keep too"))
    store = TableStore(spark, fresh_folder(spark, "test-upsert"), {"horse_results": given})
    store.upsert("horse_results", _runners(spark, ("r", "1", "first"), ("r", "", "x")))
    store.upsert("horse_results", _runners(spark, ("r", "1", "second")))
    assert _names(store) == [("r", "", "x"), ("r", "1", "second"), ("r", "2", "keep"), ("r", "2", "keep too")]
    assert store.changes("horse_results").count() == 3


def test_restated_races_bring_back_what_they_had_replaced(spark):
    given = _runners(spark, ("r", "1", "given"))
    store = TableStore(spark, fresh_folder(spark, "test-restate"), {"horse_results": given})
    races = spark.createDataFrame([("r",)], "race_id string")
    store.restate("horse_results", races, _runners(spark, ("r", "1", "a"), ("r", "2", "b")), "stream")
    store.upsert("horse_results", _runners(spark, ("q", "1", "other load")))
    assert _names(store) == [("q", "1", "other load"), ("r", "1", "a"), ("r", "2", "b")]
    store.restate("horse_results", races, _runners(spark, ("r", "2", "c")), "stream")
    assert _names(store) == [("q", "1", "other load"), ("r", "1", "given"), ("r", "2", "c")]


def test_first_rows_of_other_sources_show_again_after_a_withdrawal(spark):
    def details(*rows):
        return spark.createDataFrame([(r, *[text] * 7, 1) for r, text in rows],
                                     ", ".join(f"{c} string" for c in RACE_DETAILS.fieldNames()) + ", load_seq bigint")

    def now():
        return {(r.race_id, r.total_prize) for r in store.read("race_details").collect()}

    store = TableStore(spark, fresh_folder(spark, "test-withdrawn"), {"race_details": details(("g", "given")).drop("load_seq")})
    races = spark.createDataFrame([("r",), ("g",)], "race_id string")
    store.restate("race_details", races, details(("r", "stream"), ("g", "stream")), "stream")
    for _ in range(2):
        store.insert_if_absent("race_details", details(("r", "batch"), ("q", "batch"), ("g", "batch")), ["load_seq"])
    assert now() == {("g", "given"), ("r", "stream"), ("q", "batch")}
    store.restate("race_details", races, details(("r", "stream again")), "stream")
    assert now() == {("g", "given"), ("r", "stream again"), ("q", "batch")}  # it keeps its place
    store.restate("race_details", races, details(), "stream")
    assert now() == {("g", "given"), ("r", "batch"), ("q", "batch")}
    store.restate("race_details", races, details(("r", "late")), "stream")
    assert now() == {("g", "given"), ("r", "batch"), ("q", "batch")}
    assert store.changes("race_details").count() == 6


def test_store_declares_tables_once_and_inserts_only_new_keys(spark):
    stored = spark.createDataFrame([("r1", *["old"] * 7)], RACE_DETAILS)
    store = TableStore(spark, fresh_folder(spark, "test-store-keys"), {"race_details": stored})
    store.create_raw_tables()
    store.create_raw_tables()
    assert {t: store.read(t).count() for t in store.keys} == {
        "meetings": 0, "races": 0, "race_details": 1, "horse_results": 0, "rejects": 0}
    batch = spark.createDataFrame(
        [("r1", *["new"] * 7, 1), ("r2", *["b"] * 7, 2), ("r2", *["a"] * 7, 1)],
        ", ".join(f"{c} string" for c in RACE_DETAILS.fieldNames()) + ", load_seq bigint")
    for _ in range(2):
        store.insert_if_absent("race_details", batch, ["load_seq"])
    got = sorted((r.race_id, r.total_prize) for r in store.read("race_details").collect())
    assert got == [("r1", "old"), ("r2", "a")]
