"""Removal of repeated byte strings and word sequences, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from furlong.llm import fm_index, repeats, run_length_index
from furlong.llm.fm_index import drop_repeated_words
from furlong.llm.run_length_index import drop_repeated_bytes

SCHEMA = "doc_id long, text string, id string, mark string"


def brute(rows, split, join, window):
    """Per distinct row: units removed and what is left."""
    first, out = {}, {}
    order = sorted({(i, t or "") for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    for i, text in order:
        units = split(text)
        for s in range(len(units) - window + 1):
            first.setdefault(tuple(units[s:s + window]), (i, s))
    for i, text in order:
        units = split(text)
        gone = set()
        for s in range(len(units) - window + 1):
            if first[tuple(units[s:s + window])] != (i, s):
                gone.update(range(s, s + window))
        out[i, text] = len(units), len(gone), join([u for n, u in enumerate(units) if n not in gone])
    return out


def corpus(seed):
    """Invented texts that share passages, repeat themselves and hold odd characters."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(6)]
    rows = [(None, None), (1, ""), (2, "a" * 700), (3, "a" * 99), (4, "a" * 100), (5, "ab " * 90), (6, "\0" * 250),
            (7, "x y" * 40 + " \n\t" + "x y" * 40)]
    for i in range(8, 60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 50)))]
        for _ in range(rng.randint(0, 4)):
            parts += [rng.choice(shared), rng.choice(["\n", "  ", ". "]), " ".join(rng.choices(words, k=rng.randint(0, 30)))]
        rows.append((i, " ".join(parts)))
    rows += [(100 + i, shared[0] + " tail " + shared[1]) for i in range(40)]
    return rows + [rows[20], (None, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(spark, seed):
    rows = corpus(seed)
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    expected = brute(rows, lambda t: [*t.encode()], bytes, 100)
    got = drop_repeated_bytes(df, 100).collect()
    assert len(got) == len(rows)
    want = sorted((i is not None, i or 0, *expected[i, t or ""]) for i, t in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_words_match_brute_force(spark, seed):
    rows = corpus(seed)
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    expected = brute(rows, lambda t: t.encode().split(), b" ".join, 20)
    got = drop_repeated_words(df, 20).collect()
    want = sorted((i is not None, i or 0, *expected[i, t or ""]) for i, t in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_words, r.n_removed, r.kept.encode()) for r in got) == want


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_bytes(df).count() == 0 and drop_repeated_words(df).count() == 0


def test_texts_larger_than_a_slice(spark):
    """Several megabytes of invented words, so that batches are worked on in parts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(5000)]
    shared = " ".join(rng.choices(words, k=400))
    rows = [(i, " ".join([*rng.choices(words, k=4000), shared, *rng.choices(words, k=20)])) for i in range(80)]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).coalesce(2)
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_words(df, 20).collect()} == {(i, 400 * (i > 0)) for i in range(80)}
    size = len(shared) + 2  # with the spaces around it
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_bytes(df, 100).collect()} >= {(0, 0)}
    assert all(size <= r.n_removed <= size + 8 for r in drop_repeated_bytes(df, 100).collect() if r.doc_id)


@pytest.mark.parametrize("seed", [1, 2])
def test_windows_of_large_anchors_match_brute_force(spark, seed, monkeypatch):
    """Every anchor is too large for an index, so that all windows meet by their own hash."""
    monkeypatch.setattr(repeats, "INDEX_UNITS", 1)
    test_bytes_match_brute_force(spark, seed)
    test_words_match_brute_force(spark, seed)


@pytest.mark.parametrize("seed", [1, 2])
def test_small_shards_match_brute_force(spark, seed, monkeypatch):
    """Shards hold a few anchors each, some of which go on in the next one."""
    monkeypatch.setattr(repeats, "INDEX_UNITS", 3000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_bytes_match_brute_force(spark, seed)
        test_words_match_brute_force(spark, seed)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_line_between_different_texts_is_spread(spark):
    """Invented texts around one line: the passages of its anchors fill several shards, and few windows meet."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(5000)]
    line = " ".join(rng.choices(words, k=22))
    rows = [(i, " ".join([*rng.choices(words, k=25), line, *rng.choices(words, k=25)])) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    df = repeats.keyed(docs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for units in (repeats.Units(100, run_length_index.PIECE, run_length_index.byte_hashes, run_length_index.cut_bytes,
                                    run_length_index.earlier_strings),
                      repeats.Units(20, fm_index.PIECE, fm_index.word_hashes, fm_index.cut_words, fm_index.earlier_sequences)):
            shards = repeats.in_shards(repeats.repeated_passages(df, units)).withColumn("shard", F.spark_partition_id()).cache()
            sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
            assert max(sizes) < 2 * sum(sizes) / 8
            windows = repeats.compared(shards.drop("shard"), units).filter("check IS NOT NULL")
            assert windows.groupBy("meets").count().agg(F.max("count")).first()[0] < 500
            shards.unpersist()
        assert {(r.doc_id > 0, r.n_removed) for r in drop_repeated_words(docs, 20).collect()} >= {(False, 0), (True, 22)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_different_texts_under_one_id_or_none(spark):
    """Invented texts without an id or with the same one share passages at different places."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(5000)]
    shared = [" ".join(rng.choices(words, k=30)) for _ in range(3)]
    rows = []
    for n in range(40):
        parts = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(3)]
        rows.append((None if n % 2 else 1, " ".join([parts[0], shared[n % 3], parts[1], shared[n % 2], parts[2]])))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    ordered = [r.text for r in repeats.keyed(df).orderBy("id", "mark").collect()]
    expected = brute(list(enumerate(ordered)), lambda t: [*t.encode()], bytes, 100)
    assert sorted(bytes(r.kept) for r in drop_repeated_bytes(df, 100).collect()) == sorted(r[2] for r in expected.values())
    expected = brute(list(enumerate(ordered)), lambda t: t.encode().split(), b" ".join, 20)
    assert sorted(r.kept.encode() for r in drop_repeated_words(df, 20).collect()) == sorted(r[2] for r in expected.values())
