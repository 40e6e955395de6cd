"""Hard negatives against a plain search over all rows, and the order that blocks are written in."""

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from furlong.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, anchor, positives=5, negatives=10, width=6):
    """One tuple per result; every row is compared with every other."""
    usable = [(i, l, [int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (width - len(v))) for i, v, l in rows
              if None not in (i, v, l) and all(x is not None and np.isfinite(x) for x in v)]
    for n, (i, label, v) in enumerate(usable):
        if not anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for m, (j, other, w) in enumerate(usable) if m != n)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            for rank, (s, k, _) in enumerate(fits, 1):
                yield i, j, rank, k, -p, -s


def check(spark, rows, monkeypatch):
    for name, size in (("BLOCK", 16), ("TILE", 7), ("BLOCKS", 3), ("ZONES", 5)):
        monkeypatch.setattr(mining, name, size)
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = mining.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert Counter(map(tuple, got.collect())) == Counter(plain(rows, lambda i: i % 5 == 0))


def test_negatives_match_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6)) + rng.integers(-2, 3, (400, 1))
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[3].tolist(), i % 2) for i in range(60)]  # copies
    rows += [(2000 + i, [float(i % 3), 1.0], 3) for i in range(20)]  # ties, shorter
    rows += [(3000, [0.0] * 6, 1), (3005, [], 1), (3010, None, 1), (3015, [1.0, None], 1), (3020, [float("nan")], 1),
             (3025, [float("inf")], 2), (3030, [1.0], None), (None, [1.0], 1), (5, vectors[5].tolist(), rows[5][2]), (3035, [1.0], 77)]
    check(spark, rows, monkeypatch)


def test_small_tables(spark, monkeypatch):
    check(spark, [], monkeypatch)
    check(spark, [(0, [1.0, 2.0], 1)], monkeypatch)


def test_curve_visits_neighbours_in_turn():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(2 ** bits), repeat=dimensions)))
        order = np.argsort(mining.hilbert_index(cells, bits))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(0)
    anchors, rows = rng.integers(-99, 99, (20, 5)), rng.integers(-99, 99, (3, 30, 5))
    low, high = mining.bounds(anchors, rows.min(1), rows.max(1))
    scores = np.einsum("ad,zrd->azr", anchors, rows)
    assert (low <= scores.min(2)).all() and (high >= scores.max(2)).all()
