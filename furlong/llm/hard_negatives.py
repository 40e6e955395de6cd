"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Vectors are put in order of label and place on a Hilbert curve, so that neighbours
end up together, and written in blocks to a Parquet table. Each block has a zone
map, the lowest and highest value in every dimension. Interval arithmetic bounds
the score that an anchor can have with any row of a block, and an anchor's blocks
are those whose bounds meet one of its windows of scores. Only these are read.

Anchors are searched for together, some hundreds at a time, and blocks are compared
in groups of fixed size. Scores are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm.batches import hash_sample
from furlong.session import fresh_folder, ship_package, work_root

#: Vectors that the curve's grid is laid out by, at about this number; all vectors are indexed.
SAMPLE_ROWS = 10_000
#: The curve runs through the widest dimensions, each cut into 2 ** BITS parts.
DIMENSIONS, BITS = 10, 6
#: Rows per block, anchors searched for together, blocks compared in one go, and zone maps looked at in one go.
BLOCK, TILE, BLOCKS, ZONES = 1_024, 512, 32, 2_048
LOWEST, HIGHEST = -(2 ** 63), 2 ** 63 - 1


class Grid(NamedTuple):
    dimensions: np.ndarray
    low: np.ndarray
    step: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors[:, self.dimensions] - self.low) / self.step, 0, 2 ** BITS - 1).astype(np.int64)


def lay_grid(sample: np.ndarray) -> Grid:
    spread = sample.std(0) if len(sample) else np.zeros(sample.shape[1])
    widest = np.sort(np.argsort(-spread, kind="stable")[:DIMENSIONS])
    middle, reach = (sample[:, widest].mean(0), 3 * spread[widest]) if len(sample) else (0.0, spread[widest])
    return Grid(widest, middle - reach, np.maximum(2 * reach / 2 ** BITS, 1e-9))


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of every cell (a row of coordinates below 2 ** bits) on the Hilbert curve."""
    at = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in at:
            flip = axis >> bit & 1 == 1
            swap = np.where(flip, 0, (at[0] ^ axis) & low)
            at[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    turn = np.zeros_like(at[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(at[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    at ^= turn
    index = np.zeros_like(at[0])
    for bit in range(bits - 1, -1, -1):
        for axis in at:
            index = index << 1 | axis >> bit & 1
    return index


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number vectors."""
    top = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if top < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score each anchor can have in each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return dot(up, low) + dot(down, high), dot(up, high) + dot(down, low)


def _matrix(data: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(data), np.int32).reshape(-1, width)


def _number() -> Iterator[int]:
    """Numbers that no other task of the stage gives out."""
    n = TaskContext.get().partitionId() << 32
    while True:
        yield n
        n += 1


def _place(usable: DataFrame, width: int, scale: float, grid) -> DataFrame:
    """``label, curve, vector, vec_id, anchor``, with vectors as 32-bit whole numbers."""
    limit = min(isqrt(2 ** 62 // width), 2 ** 31 - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            whole = np.zeros((batch.num_rows, width))
            whole[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
            with np.errstate(over="ignore"):
                whole = np.floor(whole * scale)
            fits = (np.abs(whole) <= limit).all(1)
            whole = whole[fits].astype(np.int32)
            rest = batch.drop_columns(["embedding"]).filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [rest.column("label"), pa.array(hilbert_index(grid.value.cells(whole))),
                 pa.array([v.tobytes() for v in whole], pa.binary()), rest.column("vec_id").cast(pa.int64()),
                 rest.column("anchor")], ["label", "curve", "vector", "vec_id", "anchor"])

    label = usable.schema["label"].dataType.simpleString()
    return usable.select("vec_id", "label", "embedding", "anchor").mapInArrow(
        place, f"label {label}, curve long, vector binary, vec_id long, anchor boolean")


def _write_blocks(placed: DataFrame, width: int, positives: int, copies: int, path: str) -> DataFrame:
    """Blocks of rows with their zone map, and the anchors among them with a score that their positives reach."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _number()
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector").to_pylist(), width)
            ids, anchor = batch.column("vec_id").to_numpy(), batch.column("anchor").to_numpy(zero_copy_only=False)
            codes = batch.column("label").dictionary_encode().indices.to_numpy()
            label_ends = np.flatnonzero(np.diff(codes)) + 1
            alike = (np.diff(codes) == 0) & (vectors[1:] == vectors[:-1]).all(1)
            # no search returns more than the first few of equal vectors, which are in order of their ids
            run = np.maximum.accumulate(np.where(np.r_[True, ~alike], np.arange(len(ids)), 0))
            kept = np.arange(len(ids)) - run < copies
            rows = []
            for part in np.split(np.arange(len(ids)), label_ends):
                for first in range(0, len(part), BLOCK):
                    at = part[first:first + BLOCK]
                    held, asked = at[kept[at]], at[anchor[at]]
                    if not len(held):  # only further copies of the block before
                        held = at[:1]
                    floors = np.full(len(asked), LOWEST)
                    if len(held) > positives and len(asked):
                        floors = -np.partition(-dot(vectors[asked], vectors[held]), positives, 1)[:, positives]
                    zone = vectors[held]
                    rows.append((next(number), batch.column("label")[int(at[0])], ids[held].tobytes(), zone.tobytes(),
                                 zone.min(0).tobytes(), zone.max(0).tobytes(), ids[asked].tobytes(),
                                 vectors[asked].tobytes(), floors.tobytes()))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array([v.as_py() for v in columns[1]], batch.column("label").type),
                 *(pa.array(c, pa.binary()) for c in columns[2:])],
                ["block", "label", "ids", "vectors", "low", "high", "anchor_ids", "anchor_vectors", "floors"])

    order = ["label", "curve", "vector", "vec_id"]
    label = placed.schema["label"].dataType.simpleString()
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, f"block long, label {label}, ids binary, vectors binary, low binary, high binary, "
              "anchor_ids binary, anchor_vectors binary, floors binary")
    blocks.write.parquet(path)
    return placed.sparkSession.read.parquet(path)


def _tiles(blocks: DataFrame, width: int) -> DataFrame:
    """Anchors of neighbouring blocks, some hundreds to a row: ``tile, ids, vectors, squares, floors, labels``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _number()
        for batch in batches:
            ids = [np.frombuffer(i, np.int64) for i in batch.column("anchor_ids").to_pylist()]
            owner = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
            ids = np.concatenate([*ids, np.empty(0, np.int64)])
            vectors = _matrix(batch.column("anchor_vectors").to_pylist(), width)
            floors = np.frombuffer(b"".join(batch.column("floors").to_pylist()), np.int64)
            labels = batch.column("label")
            for first in range(0, len(ids), TILE):
                at = slice(first, first + TILE)
                squares = (vectors[at].astype(np.int64) ** 2).sum(1)
                own = pa.ListArray.from_arrays(pa.array([0, len(ids[at])], pa.int32()), labels.take(pa.array(owner[at])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(number)]), pa.array([ids[at].tolist()], pa.list_(pa.int64())), pa.array([vectors[at].tobytes()]),
                     pa.array([squares.tolist()], pa.list_(pa.int64())), pa.array([floors[at].tolist()], pa.list_(pa.int64())), own],
                    ["tile", "ids", "vectors", "squares", "floors", "labels"])

    label = blocks.schema["label"].dataType.simpleString()
    return blocks.select("label", "anchor_ids", "anchor_vectors", "floors").mapInArrow(
        gather, "tile long, ids array<long>, vectors binary, squares array<long>, floors array<long>, "
                f"labels array<{label}>")


def _columns(windows: pa.Array) -> tuple[np.ndarray, ...]:
    """Place of the anchor in its tile, number, lowest and highest score of every window of a tile."""
    return tuple(windows.field(i).to_numpy() for i in range(4))


def _wanted_blocks(asked: DataFrame, blocks: DataFrame, count: int, width: int, same_label: bool) -> DataFrame:
    """``tile, block``: the blocks whose zone map meets a window of the tile."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                anchors = _matrix([batch.column("vectors")[i].as_py()], width)
                row, _, least, most = _columns(batch.column("windows")[i].values)
                labels, zones = batch.column("labels")[i].values, batch.column("zones")[i].values
                names, low, high = zones.field(1), *(_matrix(zones.field(c).to_pylist(), width) for c in (2, 3))
                found = np.zeros(len(zones), bool)
                for label in names.unique():
                    at = np.flatnonzero(pa.compute.equal(names, label).to_numpy(zero_copy_only=False))
                    mine = pa.compute.equal(labels, label).to_numpy(zero_copy_only=False) == same_label
                    of = np.flatnonzero(mine[row])
                    for first in range(0, len(at), 128):
                        part = at[first:first + 128]
                        down, up = bounds(anchors, low[part], high[part])
                        found[part] = ((up[row[of]] >= least[of, None]) & (down[row[of]] <= most[of, None])).any(0)
                chosen = zones.field(0).filter(pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), batch.column("tile")[i].as_py())), chosen], ["tile", "block"])

    groups = -(-count // ZONES)
    zones = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group"))
             .agg(F.collect_list(F.struct("block", "label", "low", "high")).alias("zones")))
    pairs = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    return (pairs.join(zones, "group").select("tile", "vectors", "labels", "windows", "zones")
            .mapInArrow(choose, "tile long, block long"))


def _search(tiles: DataFrame, windows: DataFrame, blocks: DataFrame, count: int, width: int, same_label: bool,
            first: int) -> DataFrame:
    """``tile, row, window, vec_id, score, rank``: the ``first`` rows of every window, the highest scores first."""
    def compare(tile: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if tile.num_rows and held.num_rows:
            tile = tile.combine_chunks()
            anchors = _matrix(tile["vectors"].to_pylist(), width)
            row, window, least, most = _columns(tile["windows"].chunk(0)[0].values)
            labels = tile["labels"].chunk(0)[0].values
            for label, ids, vectors in zip(held["label"], held["ids"].to_pylist(), held["vectors"].to_pylist(), strict=True):
                mine = pa.compute.equal(labels, label).to_numpy(zero_copy_only=False) == same_label
                of, ids = np.flatnonzero(mine[row]), np.frombuffer(ids, np.int64)
                scores = dot(anchors, _matrix([vectors], width))
                for start in range(0, len(of), 512):
                    part = of[start:start + 512]
                    met = scores[row[part]]
                    met = np.where((met >= least[part, None]) & (met <= most[part, None]), met, LOWEST)
                    bar = np.partition(met, -first, 1)[:, -first] if first < len(ids) else np.full(len(part), LOWEST)
                    at, which = np.nonzero((met >= bar[:, None]) & (met > LOWEST))
                    found.append((part[at], ids[which], met[at, which]))
        at, ids, scores = map(np.concatenate, zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        top = np.arange(len(at)) - np.searchsorted(at, at) < first
        at, ids, scores = at[top], ids[top], scores[top]
        none = np.empty(0, np.int32)
        return pa.table({"tile": pa.array(np.full(len(at), tile["tile"][0].as_py() if len(at) else 0, np.int64)),
                         "row": row[at] if len(at) else none, "window": window[at] if len(at) else none,
                         "vec_id": ids, "score": scores})

    asked = tiles.join(windows, "tile").select("tile", "vectors", "labels", "windows")
    parts = -(-count // BLOCKS)
    held = (_wanted_blocks(asked, blocks, count, width, same_label).join(blocks.select("block", "label", "ids", "vectors"), "block")
            .withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts))))
    dealt = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = (dealt.groupBy("tile", "part").cogroup(held.groupBy("tile", "part"))
             .applyInArrow(compare, "tile long, row int, window int, vec_id long, score long"))
    best = Window.partitionBy("tile", "row", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= first)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90, scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``anchor`` holds.

    ``vectors`` has the columns vec_id (a whole number), label and embedding. Components
    become whole numbers, floor(scale * x), and two rows score their inner product. An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores; a positive's negatives are the first ``negatives`` rows of other labels that score
    from ``lowest`` to ``highest`` percent of what it scores. Ties go to the smaller vec_id.
    A positive without negatives has no rows.

    Rows without an id, a label or a vector, and those with a missing or non-finite
    component, take no part, nor do vectors so large that scores would not fit in
    64 bits. Shorter vectors are filled up with zeros. Rows that repeat an id are rows
    of their own. Other columns are not read unless ``anchor`` does.
    """
    spark = vectors.sparkSession
    work_root(spark)
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"),
                             F.coalesce(anchor, F.lit(False)).alias("anchor"))
              .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite))
    width = max(usable.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)
    sample = hash_sample(usable, "vec_id", SAMPLE_ROWS).select("embedding").collect()
    rows = np.zeros((len(sample), width))
    for i, r in enumerate(sample):
        rows[i, :len(r.embedding)] = r.embedding
    grid = spark.sparkContext.broadcast(lay_grid(np.floor(np.clip(rows * scale, -2.0 ** 31, 2.0 ** 31))))

    blocks = _write_blocks(_place(usable, width, scale, grid), width, positives, max(positives + 1, negatives),
                           f"{fresh_folder(spark, 'hard-negatives')}/blocks")
    count = max(blocks.count(), 1)
    tiles = _tiles(blocks, width).checkpoint()

    # an anchor finds itself too, so one row more is searched for
    every = F.transform("floors", lambda low, i: F.struct(
        i.alias("row"), F.lit(0).alias("window"), low.alias("least"), F.lit(HIGHEST).alias("most")))
    near = _search(tiles, tiles.select("tile", every.alias("windows")), blocks, count, width, True, positives + 1)
    anchors = tiles.select("tile", F.posexplode(F.arrays_zip("ids", "squares")).alias("row", "anchor"))
    itself = F.array_position("near", F.struct((-F.col("anchor.squares")).alias("below"), F.col("anchor.ids").alias("vec_id")))
    chosen = (near.groupBy("tile", "row").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("near"))
              .join(anchors, ["tile", "row"]).withColumn("itself", itself)
              .withColumn("near", F.slice(F.filter("near", lambda _, i: i + 1 != F.col("itself")), 1, positives))
              .select("tile", "row", F.col("anchor.ids").alias("anchor_id"), F.posexplode("near").alias("window", "positive"))
              .select("tile", "row", "window", "anchor_id", F.col("positive.vec_id").alias("positive_id"),
                      (-F.col("positive.below")).alias("positive_score")).checkpoint())

    def percent(share: int, rounded) -> Column:
        """The share of the positive's score as a whole number, without leaving 64 bits."""
        return (F.col("hundreds") * share + rounded(F.col("rest") * share / 100)).cast("long")

    split = chosen.withColumn("rest", F.pmod("positive_score", F.lit(100))).withColumn("hundreds", F.expr("(positive_score - rest) DIV 100"))
    windows = split.groupBy("tile").agg(F.collect_list(F.struct(
        "row", "window", percent(lowest, F.ceil).alias("least"), percent(highest, F.floor).alias("most"))).alias("windows"))
    far = _search(tiles, windows, blocks, count, width, False, negatives)
    return (far.join(chosen, ["tile", "row", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
