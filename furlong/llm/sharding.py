"""Dealing documents into shards with a consistent-hash ring and bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a text belongs to
the first point clockwise of its hash. A shard takes no more rows than its
capacity; what overflows continues clockwise to the next shard with room.
Capacities add up to the number of rows, so shards end at most one row apart,
and only overflowing rows leave the shard that the ring gives them.

Where rows go is decided on counts: the ring is cut into cells, each cell into
parts, and the driver sees one count per part, however large the corpus is.
The parts also spread a text that very many documents share.
"""

from __future__ import annotations

import bisect
import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points per shard, cells of the ring, and parts that a cell's rows are counted in.
VIRTUAL_NODES, CELLS, PARTS = 64, 2048, 32

PLAN_SCHEMA = "cell int, part int, first long, last long, shard int, first_slot long"


class Ring(NamedTuple):
    cells: list[int]
    shards: list[int]

    def clockwise(self, cell: int) -> list[int]:
        """All shards in the order in which a key at ``cell`` tries them."""
        at = bisect.bisect_left(self.cells, cell)
        return list(dict.fromkeys(self.shards[at:] + self.shards[:at]))


def build_ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> Ring:
    def point(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % cells

    points = sorted((point(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    return Ring([c for c, _ in points], [s for _, s in points])


def bounded_plan(counts: dict[tuple[int, int], int], shards: int, ring: Ring) -> list[tuple]:
    """Which ranks of every (cell, part) go to which shard, as rows of PLAN_SCHEMA."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, plan, overflow = [0] * shards, [], []
    order = {cell: ring.clockwise(cell) for cell, _ in counts}

    def take(cell: int, part: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, room[shard] - filled[shard])
        if n:
            plan.append((cell, part, first, first + n, shard, filled[shard]))
            filled[shard] += n
        return first + n

    for cell, part in sorted(counts):
        n = counts[cell, part]
        if (first := take(cell, part, 0, n, order[cell][0])) < n:
            overflow.append((cell, part, first, n))
    for cell, part, first, last in overflow:
        for shard in order[cell][1:]:
            if first < last:
                first = take(cell, part, first, last, shard)
    return plan


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    Equal texts start at the same place of the ring and stay together unless
    their shard is full. ``size`` is the text's UTF-8 bytes plus one; a null text
    counts as empty. ``slot`` numbers a shard's rows without gaps from 0. Rows
    alike in id and text are interchangeable. Only doc_id and text are read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    counted = rows.groupBy("cell", "part").count().collect()  # CELLS * PARTS rows at most
    plan = bounded_plan({(r["cell"], r["part"]): r["count"] for r in counted}, shards,
                        build_ring(shards))
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32", "size")) - 1)
    dealt = F.broadcast(spark.createDataFrame(plan, PLAN_SCHEMA))  # as bounded as the counts
    return (ranked.join(dealt, ["cell", "part"])
            .filter((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Writes ``docs`` to new folders ``shard=N`` under ``path``, which must not exist yet.

    Every row is written. Rows that share a doc_id, a missing one too, go to one shard.
    A column ``shard`` of ``docs`` gives way to the new one.
    """
    # structs that hold a null are equal
    where = assign_shards(docs, shards).groupBy(F.struct("doc_id").alias("id")).agg(F.min("shard").alias("shard"))
    rows = docs.drop("shard").select(F.struct("*").alias("document"), F.struct("doc_id").alias("id"))
    rows.join(where, "id").select("document.*", "shard").write.partitionBy("shard").parquet(path)
