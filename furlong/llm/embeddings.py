"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length one, so cosine similarity is a matter of distance.
A coarse quantiser deals them into inverted lists, and the rest, a vector minus
its list's centre, is coded by the nearest of a few centres in each subspace.

A vector searches the lists that a close neighbour may lie in. Distances to the
codes come from a table per searching vector; they can't be off by more than a
code's own error, which is stored with it, so the codes drop no vector that is
close enough. What is left is compared by exact cosine.

Lists that many vectors lie in or search are cut into blocks, and a task compares
one block of searching vectors with one block of the list. Blocks return counts
and a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.batches import hash_sample
from furlong.llm.components import smallest_reachable
from furlong.session import ship_package, work_root

#: Vectors that the quantisers are fitted on, at about this number; all vectors are indexed.
SAMPLE_ROWS = 20_000
#: Dimensions per subspace and centres in each.
SUBSPACE, CENTRES = 4, 64
#: Vectors of a list, or searching it, that one task compares at a time.
BLOCK = 2_048
#: A list is searched if its border is nearer than this many times the distance that a link may span
#: along a random direction. At 3, about one link in a thousand crosses a border farther away.
REACH = 3.0


class Quantiser(NamedTuple):
    lists: np.ndarray
    codebook: np.ndarray  # subspace, centre, dimension


def cluster(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``k`` clusters at most, by Lloyd's algorithm from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(points, centres)
        sums = np.stack([np.bincount(near, points[:, d], len(centres)) for d in range(points.shape[1])], 1)
        counts = np.bincount(near, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(1) / 2
    return np.concatenate([np.argmax(points[i:i + 4_096] @ centres.T - half, 1) for i in range(0, len(points), 4_096)]
                          or [np.empty(0, np.int64)])


def fit(sample: np.ndarray, lists: int) -> Quantiser:
    centres = cluster(sample, lists)
    rest = sample - centres[nearest(sample, centres)]
    return Quantiser(centres, np.stack([_filled(cluster(rest[:, i:i + SUBSPACE], CENTRES))
                                        for i in range(0, rest.shape[1], SUBSPACE)]))


def _filled(centres: np.ndarray) -> np.ndarray:
    return np.concatenate([centres, np.repeat(centres[:1], CENTRES - len(centres), 0)])


def encode(q: Quantiser, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every vector its list, its codes and how far the coded place is from it."""
    home = nearest(vectors, q.lists)
    rest = vectors - q.lists[home]
    codes = np.stack([nearest(rest[:, i * SUBSPACE:(i + 1) * SUBSPACE], c) for i, c in enumerate(q.codebook)], 1)
    coded = np.concatenate([c[codes[:, i]] for i, c in enumerate(q.codebook)], 1)
    return home, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(1))


def probes(q: Quantiser, vectors: np.ndarray, home: np.ndarray, distance: float) -> np.ndarray:
    """Which lists every vector searches: its own, and those whose border is near enough."""
    apart = ((vectors ** 2).sum(1)[:, None] + (q.lists ** 2).sum(1) - 2 * vectors @ q.lists.T)
    between = np.sqrt(np.maximum(((q.lists[:, None] - q.lists[None]) ** 2).sum(2), 1e-12))
    border = (apart - apart[np.arange(len(home)), home][:, None]) / (2 * between[home])
    found = border <= REACH * distance / np.sqrt(vectors.shape[1])
    found[np.arange(len(home)), home] = True
    return found


def coded_distances(q: Quantiser, centre: np.ndarray, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Distances from vectors to coded places of one list, summed up from a table per vector."""
    rest = vectors - centre
    total = np.zeros((len(vectors), len(codes)), np.float32)
    for i, c in enumerate(q.codebook):
        part = rest[:, i * SUBSPACE:(i + 1) * SUBSPACE]
        table = ((part[:, None] - c[None]) ** 2).sum(2).astype(np.float32)
        total += table[:, codes[:, i]]
    return np.sqrt(total)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs (a, b) connect, one fewer than nodes in each component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return out / np.sqrt((out ** 2).sum(1, keepdims=True))


def _distinct(vectors: DataFrame) -> DataFrame:
    """``node, label, embedding, first_id, copies`` for every distinct vector that can have links."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    return (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable)
            .withColumn("node", F.xxhash64("label", "embedding"))
            .groupBy("node", "label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine similarity is
    ``cosine`` or more; ``n_links`` counts the others linked directly, copies
    included, and ``component_id`` is the smallest vec_id reachable. Null and zero
    vectors, vectors with null or non-finite components, and rows without a label or
    an id are linked with nothing. Vectors of different lengths are filled up with
    zeros. Every link reported is exact; few are missed (see REACH).
    """
    spark = vectors.sparkSession
    work_root(spark)
    ship_package(spark)
    distinct = _distinct(vectors).checkpoint()
    total, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    own = vectors.select("vec_id", F.xxhash64("label", F.col("embedding").cast("array<double>")).alias("of"))
    if not total:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = hash_sample(distinct, "node", SAMPLE_ROWS).orderBy("node").select("embedding").toArrow()
    lists = int(min(4_096, max(1, total ** 0.5 / 4)))
    model = spark.sparkContext.broadcast(fit(_matrix(sample["embedding"].combine_chunks(), width), lists))
    distance = float(np.sqrt(2 - 2 * cosine)) + 1e-6

    placed = _place(distinct, model, width, distance).checkpoint()
    found = _search(placed, model, width, distance, cosine).checkpoint()
    links = found.filter("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    names = smallest_reachable(distinct.select("node", "first_id"), found.filter("b IS NOT NULL").select("a", "b"))
    nodes = (distinct.select("node", "copies").join(names, "node").join(links, F.col("node") == F.col("a"), "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    usable = F.col("vec_id").isNotNull() & (F.col("of") == F.col("node"))
    return own.join(nodes, usable, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def _place(distinct: DataFrame, model, width: int, distance: float) -> DataFrame:
    """A row for the list that each vector lies in, and one for each list that it searches."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = model.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                part = batch.slice(first, 1_000)
                unit = _matrix(part.column("embedding"), width)
                home, codes, error = encode(q, unit)
                row, searched = np.nonzero(probes(q, unit, home, distance))
                row = np.concatenate([np.arange(len(home)), row])
                columns = [part.column(c).take(pa.array(row)) for c in ("node", "label", "copies")]
                data = [r.tobytes() for r in unit]
                searching = np.arange(len(row)) >= len(home)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.concatenate([home, searched]).astype(np.int32)), pa.array(searching),
                     pa.array([data[i] for i in row.tolist()], pa.binary()),
                     pa.array([codes[i].tobytes() for i in row.tolist()], pa.binary()), pa.array(error[row])],
                    ["node", "label", "copies", "list", "searching", "unit", "codes", "error"])

    label = distinct.schema["label"].dataType.simpleString()
    return distinct.select("node", "label", "copies", "embedding").mapInArrow(
        place, f"node long, label {label}, copies long, list int, searching boolean, unit binary, codes binary, error double")


def _search(placed: DataFrame, model, width: int, distance: float, cosine: float) -> DataFrame:
    """``a, b, links``: links of vector a within a block if b is null, else a link of the forest."""
    def compare(block: pa.Table) -> pa.Table:
        q = model.value
        searching = block["searching"].to_numpy()
        sides = [block.filter(pa.array(s)).combine_chunks() for s in (searching, ~searching)]
        if not all(s.num_rows for s in sides):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        unit, other = (np.frombuffer(b"".join(s["unit"].to_pylist())).reshape(-1, width) for s in sides)
        node, other_node = (s["node"].to_numpy() for s in sides)
        codes = np.frombuffer(b"".join(sides[1]["codes"].to_pylist()), np.uint8).reshape(len(other), -1)
        error, copies = sides[1]["error"].to_numpy(), sides[1]["copies"].to_numpy()
        centre, counts, links = q.lists[block["list"][0].as_py()], [], []
        for first in range(0, len(unit), 256):
            part = unit[first:first + 256]
            a, b = np.nonzero(coded_distances(q, centre, part, codes) <= distance + error + 1e-3)
            near = np.concatenate([np.einsum("ij,ij->i", part[a[i:i + 50_000]], other[b[i:i + 50_000]])
                                   for i in range(0, len(a), 50_000)] or [np.empty(0)]) >= cosine
            a, b = a[near] + first, b[near]
            a, b = a[node[a] != other_node[b]], b[node[a] != other_node[b]]
            counts.append(np.bincount(a, copies[b], len(unit)))
            links.append(forest(node[a], other_node[b]))
        sums = np.sum(counts, 0).astype(np.int64)
        child, root = forest(*map(np.concatenate, zip(*links, strict=True)))
        some = np.flatnonzero(sums)
        return pa.table({"a": np.concatenate([node[some], child]),
                         "b": pa.array(np.concatenate([node[some], root]), mask=np.arange(len(some) + len(child)) < len(some)),
                         "links": np.concatenate([sums[some], np.zeros(len(child), np.int64)])})

    key = ["label", "list"]
    sizes = placed.groupBy(*key).agg(*(F.ceil(F.count(F.when(F.col("searching") == s, 1)) / BLOCK).alias(n)
                                       for s, n in ((True, "search_blocks"), (False, "list_blocks"))))
    # a row keeps to one block of its own side and goes to all blocks of the other
    mine = F.when(F.col("searching"), F.col("search_blocks")).otherwise(F.col("list_blocks"))
    theirs = F.when(F.col("searching"), F.col("list_blocks")).otherwise(F.col("search_blocks"))
    dealt = (placed.join(sizes, key).filter("search_blocks > 0 AND list_blocks > 0")
             .withColumn("mine", F.pmod(F.xxhash64("node", F.lit(1)), mine))
             .withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), theirs - 1)))
             .withColumn("search_block", F.when(F.col("searching"), F.col("mine")).otherwise(F.col("theirs")))
             .withColumn("list_block", F.when(F.col("searching"), F.col("theirs")).otherwise(F.col("mine"))))
    return (dealt.drop("mine", "theirs", "search_blocks", "list_blocks")
            .groupBy(*key, "search_block", "list_block").applyInArrow(compare, "a long, b long, links long"))
