"""Finding passages that stand earlier in a corpus, wherever its documents lie.

A text is a row of units, bytes or words. Two equal windows of ``window`` units
hold the same lowest-hashed piece of ``piece`` units at the same offset, so that
piece is an anchor that brings equal windows together without comparing texts:

1. every document lists its anchors, each with the run of windows it stands for;
2. anchors that occur once in the corpus can't belong to a repeat and are dropped;
3. the passages around the others are cut from the texts, and equal ones that
   meet in one batch are settled there, as all but the first start later;
4. the other passages are put in order of their anchors and cut into shards of like
   size, where an index finds every window that also starts earlier;
5. the documents get back the ranges that those windows cover.

Common anchors and passages are combined before each shuffle, so a passage that
very many documents share costs a row per batch. Where the shared text ends, though,
every document's passage differs, and one anchor may fill several shards. The first
and the last anchor of a shard, which may go on in the next one, and anchors too
large for an index are therefore compared once more: their windows meet by a hash of
the whole window, and of equal ones in a shard only the first is sent. All of an
anchor's passages go the same way. The texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm.batches import binary_array, text_slices
from furlong.session import ship_package

#: Units that are searched for anchors at a time.
SCAN_UNITS = 1 << 20
#: Units that a shard indexes at a time; three ranks below twice this fit into one 64-bit key.
INDEX_UNITS = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)
#: Stands for a missing doc_id.
NO_ID = -(1 << 63)

PASSAGES = "anchor long, id long, mark long, first long, stop long, passage binary"


@dataclass(frozen=True)
class Units:
    """How texts fall into units, and how a shard finds repeats.

    ``hashes`` gives a 64-bit hash for every place where a piece can start, for many
    texts at once, and how many units each text has; ``cut`` takes ranges of units
    out of a text; ``find`` marks the windows of passages that start earlier.
    """

    window: int
    piece: int
    hashes: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]]
    find: Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]


def anchor_runs(hashes: np.ndarray, sizes: np.ndarray, window: int, piece: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text number, place and the anchor's hash.

    A place holds the run's first window, how far on the anchor stands, and the number of windows.
    """
    reach = window - piece + 1
    ends = np.cumsum(sizes)
    found = []
    for begin in range(0, max(0, len(hashes) - reach + 1), SCAN_UNITS):
        part = hashes[begin:begin + SCAN_UNITS + reach - 1]
        low = part & ~np.uint64(0x1FFFFFF) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= reach:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if span < reach:
            low = np.minimum(low[:len(low) - reach + span], low[reach - span:])
        at = (low & np.uint64(0x1FFFFFF)).astype(np.int64)
        start = np.arange(begin, begin + len(at))
        text = np.searchsorted(ends, start, "right")
        whole = start + window <= ends[np.minimum(text, len(ends) - 1)]
        start, at, text = start[whole], at[whole], text[whole]
        if len(start):
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
            count = np.diff(np.append(new, len(start)))
            first = start[new] - (ends - sizes)[text[new]]
            found.append((text[new], first << 24 | at[new] + begin - start[new] << 12 | count, part[at[new]]))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _anchors(rows: DataFrame, units: Units) -> DataFrame:
    """``meets, key, place`` for every run; the place's last two bits tell how often its batch has the anchor.

    An anchor's first run in a batch carries 1, or 2 for more, and meets those of
    other batches. The others know already that there are more; they carry 0 and
    are dealt out by document.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part, texts in text_slices(batch):
                text, place, anchor = anchor_runs(*units.hashes(texts), units.window, units.piece)
                parts.append((part.column("key").to_numpy()[text], place, anchor))
            if not parts:
                continue
            keys, place, meets = map(np.concatenate, zip(*parts, strict=True))
            times = np.zeros(len(meets), np.int64)
            _, at, counts = np.unique(meets, return_index=True, return_counts=True)
            times[at] = np.minimum(counts, 2)
            others = times == 0
            meets, place = meets.view(np.int64), place << 2 | times
            meets[others] = keys[others]
            for i in range(0, len(keys), 100_000):
                s = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(x[s]) for x in (meets, keys, place)], ["meets", "key", "place"])

    return rows.select("key", "text").mapInArrow(scan, "meets long, key long, place long")


def _repeated(anchors: DataFrame) -> DataFrame:
    """The places of the runs whose anchor occurs again, as one list per document."""
    known = anchors.withColumn("total", F.sum(F.expr("place & 3")).over(Window.partitionBy("meets")))
    return (known.filter("place & 3 = 0 OR total > 1").groupBy("key")
            .agg(F.collect_list(F.shiftright("place", 2)).alias("runs")))


def whole_windows(hashes: np.ndarray, at: np.ndarray, window: int, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each window that starts at ``at``, from those of the pieces that cover it."""
    one, two = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for step in [*range(0, window - piece, piece), window - piece]:
        part = hashes[at + step]
        one, two = (one + part) * _ODD, (two ^ part) * _OTHER_ODD
        one ^= one >> np.uint64(32)
        two ^= two >> np.uint64(29)
    return one.view(np.int64), two.view(np.int64)


def _passages(rows: DataFrame, units: Units) -> DataFrame:
    """The text of every run; what is known to start earlier in its batch has a null text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending"), ("mark", "ascending")]))
            seen: set[tuple[int, bytes]] = set()
            last = None
            for part, texts in text_slices(batch):
                hashes, sizes = units.hashes(texts)
                out = []
                for text, begin, i, mark, runs in zip(
                        texts, (np.cumsum(sizes) - sizes).tolist(), part.column("id").to_pylist(),
                        part.column("mark").to_pylist(), part.column("runs"), strict=True):
                    if (i, mark) == last:
                        continue  # a repeated row
                    last, settled = (i, mark), [0, 0]
                    places = np.unique(runs.values.to_numpy())
                    first, stop = places >> 24, (places >> 24) + (places & 0xFFF) + units.window - 1
                    anchors = hashes[begin + first + (places >> 12 & 0xFFF)].view(np.int64)
                    spans = list(zip(first.tolist(), stop.tolist(), strict=True))
                    for anchor, (a, b), passage in zip(anchors.tolist(), spans, units.cut(text, spans), strict=True):
                        if (anchor, passage) not in seen:
                            seen.add((anchor, passage))
                            out.append((anchor, i, mark, a, b, passage))
                        elif a <= settled[1]:
                            settled[1] = b
                        else:
                            if settled[1]:
                                out.append((mark, i, mark, *settled, None))
                            settled = [a, b]
                    if settled[1]:
                        out.append((mark, i, mark, *settled, None))
                if out:
                    kinds = [pa.int64()] * 5 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)],
                        ["anchor", "id", "mark", "first", "stop", "passage"])

    return rows.mapInArrow(cut, PASSAGES)


def _stretches(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last of each stretch of windows that follow one another in a row."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    new = np.flatnonzero(new)
    return new, np.append(new[1:], len(row))[:len(new)] - 1


def in_shards(passages: DataFrame) -> DataFrame:
    """Passages in order of anchor and place, cut where the shards are of like size, be it within an anchor."""
    order = ["anchor", "id", "mark", "first"]
    return passages.repartitionByRange(*order).sortWithinPartitions(*order)


def compared(shards: DataFrame, units: Units) -> DataFrame:
    """``meets, check, id, mark, start, stop``: ranges that start earlier, and windows yet to be compared.

    The latter have their hash in ``meets`` and a second one in ``check``, which is null for ranges.
    """

    def found(table: pa.Table, row: np.ndarray, start: np.ndarray, stop: np.ndarray,
              meets: np.ndarray | None = None, check: np.ndarray | None = None) -> pa.RecordBatch:
        ids, marks, first = (table[c].to_numpy()[row] for c in ("id", "mark", "first"))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids ^ marks & 0xFFFF if meets is None else meets), pa.nulls(len(row), pa.int64()) if check is None else pa.array(check),
             *map(pa.array, (ids, marks, first + start, first + stop))], ["meets", "check", "id", "mark", "start", "stop"])

    def indexed(table: pa.Table) -> Iterator[pa.RecordBatch]:
        row, start = units.find(table["passage"].combine_chunks(), units.window)
        new, last = _stretches(row, start)
        yield found(table, row[new], start[new], start[last] + units.window)

    def spread(table: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes, sizes = units.hashes(table["passage"].to_pylist())
        count = np.maximum(sizes - units.window + 1, 0)
        row = np.repeat(np.arange(len(sizes)), count)
        start = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        meets, check = whole_windows(hashes, (np.cumsum(sizes) - sizes)[row] + start, units.window, units.piece)
        _, head, group = np.unique(meets, return_index=True, return_inverse=True)
        later = (head[group] != np.arange(len(meets))) & (check == check[head[group]])
        new, last = _stretches(row[later], start[later])
        yield found(table, row[later][new], start[later][new], start[later][last] + units.window)
        row, start, meets, check = (x[~later] for x in (row, start, meets, check))
        for i in range(0, len(row), 100_000):
            s = slice(i, i + 100_000)
            yield found(table, row[s], start[s], start[s] + units.window, meets[s], check[s])

    def distinct(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in ("anchor", "id", "mark", "first")]
        new = np.ones(table.num_rows, bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return table if new.all() else table.filter(pa.array(new))  # without repeated rows

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared = None  # shared: the anchor whose windows are spread
        for batch in batches:
            settled = pa.Table.from_batches([batch.filter(batch.column("passage").is_null())])
            if settled.num_rows:
                size = settled["stop"].to_numpy() - settled["first"].to_numpy()
                yield found(settled, np.arange(len(size)), np.zeros(len(size), np.int64), size)
            batch = batch.filter(batch.column("passage").is_valid())
            for at in range(0, batch.num_rows, 4_000):
                table = pa.Table.from_batches([batch.slice(at, 4_000)])
                held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
                if shared is None:
                    shared = held["anchor"][0].as_py()
                if _length(held) >= INDEX_UNITS:
                    held = distinct(held)
                    anchors = held["anchor"].to_numpy()
                    head, whole = np.searchsorted(anchors, shared, "right"), np.searchsorted(anchors, anchors[-1])
                    if head:
                        yield from spread(held.slice(0, head))
                    if whole > head:
                        yield from indexed(held.slice(head, whole - head))
                    held = held.slice(max(head, whole))
                    if _length(held) >= INDEX_UNITS:
                        shared = anchors[-1]
                        yield from spread(held)
                        held = held.slice(held.num_rows)
        if held is not None and held.num_rows:
            held = distinct(held)
            anchors = held["anchor"].to_numpy()
            head, whole = np.searchsorted(anchors, shared, "right"), np.searchsorted(anchors, anchors[-1])
            if whole > head:
                yield from indexed(held.slice(head, whole - head))
            for part in (held.slice(0, head), held.slice(max(head, whole))):
                if part.num_rows:
                    yield from spread(part)

    return shards.mapInArrow(scan, "meets long, check long, id long, mark long, start long, stop long")


def _length(table: pa.Table) -> int:
    return pc.sum(pc.subtract(table["stop"], table["first"])).as_py() or 0


def _earlier(passages: DataFrame, units: Units) -> DataFrame:
    """``id, mark, start, stop``: ranges covered by windows that also start earlier."""
    equal = Window.partitionBy("meets", "check").orderBy("id", "mark", "start")
    return (compared(in_shards(passages), units).withColumn("nth", F.rank().over(equal))
            .filter("check IS NULL OR nth > 1").select("id", "mark", "start", "stop"))


def keyed(docs: DataFrame) -> DataFrame:
    """``key, id, mark, text``: ``mark`` is the text's hash, and ``key`` that of id and text, as ids may repeat."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("mark"), text.alias("text"))
    return rows.select(F.xxhash64("id", "mark").alias("key"), "id", "mark", "text")


def repeated_passages(rows: DataFrame, units: Units) -> DataFrame:
    """What has to be compared, by ``anchor``, for ``rows`` as ``keyed`` gives them."""
    found = rows.join(_repeated(_anchors(rows, units)), "key").select("id", "mark", "text", "runs")
    return _passages(found, units)


def repeated_ranges(docs: DataFrame, units: Units) -> DataFrame:
    """``doc_id, text, ranges`` for every row of ``docs``.

    ``ranges`` (null if there are none) holds the start and stop of stretches of
    units that are covered by windows which also start earlier: in a smaller doc_id,
    or further to the front of the same document. They may overlap. Null texts are
    empty, and null ids come first. Rows that repeat an id and its text are the same
    document; rows that repeat an id with another text follow each other by a hash.
    """
    ship_package(docs.sparkSession)
    rows = keyed(docs)
    # both joins deal the texts out by key alone and read the same columns, so that Spark shuffles them once
    ranges = (_earlier(repeated_passages(rows, units), units).groupBy(F.xxhash64("id", "mark").alias("key"))
              .agg(F.collect_list(F.struct("mark", "start", "stop")).alias("found")))
    return rows.join(ranges, "key", "left").select(
        F.nullif("id", F.lit(NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text",
        F.filter("found", lambda r: r["mark"] == F.col("mark")).alias("ranges"))


def merged_ranges(ranges: pa.ListScalar) -> list[tuple[int, int]]:
    """The ranges in order, with those that touch or overlap united."""
    if not ranges.is_valid or not len(ranges.values):
        return []
    start, stop = (ranges.values.field(c).to_numpy() for c in ("start", "stop"))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    return list(zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist(), strict=True))


def drop_ranges(docs: DataFrame, drop: Callable[[bytes, list[tuple[int, int]]], tuple[int, bytes]]) -> DataFrame:
    """``doc_id, n_units, n_removed, n_spans, kept`` from the result of ``repeated_ranges``.

    ``drop`` takes ranges out of a text and returns how many units it had and what is left.
    """
    names = ["doc_id", "n_units", "n_removed", "n_spans", "kept"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                spans = [merged_ranges(r) for r in part.column("ranges")]
                sizes, kept = zip(*map(drop, texts, spans), strict=True)
                numbers = [sizes, [sum(b - a for a, b in s) for s in spans], [len(s) for s in spans]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers),
                     binary_array(b"".join(kept), np.concatenate([[0], np.cumsum([len(k) for k in kept])]))], names)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {doc_id}, n_units long, n_removed long, n_spans long, kept binary")


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order of their first ``depth`` symbols, and the rank of each, by prefix doubling.

    ``symbols`` are below the length of the line. Each round sorts one 64-bit number per suffix: the
    ranks of its two halves and its place.
    """
    n = len(symbols)
    bits = max(1, n.bit_length())
    places = np.arange(n, dtype=np.uint64)
    rank, reached = symbols.astype(np.uint32), 1
    pair, new = np.empty(n, np.uint64), np.zeros(n, bool)
    while True:
        pair[:] = rank
        pair <<= np.uint64(bits)
        if reached < n:
            pair[:n - reached] += rank[reached:]
            pair[:n - reached] += np.uint64(1)
        if 3 * bits <= 64:
            pair <<= np.uint64(bits)
            pair |= places
            pair.sort()
            order = (pair & np.uint64((1 << bits) - 1)).view(np.int64)
            pair >>= np.uint64(bits)
        else:  # one anchor's passages alone are that many
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
        np.not_equal(pair[1:], pair[:-1], out=new[1:])
        ranks = np.cumsum(new, dtype=np.uint32)
        rank[order] = ranks
        reached *= 2
        if reached >= depth or ranks[-1] == n - 1:
            return order, rank.astype(np.int64)


def later_windows(classes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places, in rising order, of windows whose class has an earlier place; both are below 2^32."""
    both = classes.astype(np.uint64) << np.uint64(32) | places.astype(np.uint64)
    both.sort()
    classes = both >> np.uint64(32)
    later = both[1:][classes[1:] == classes[:-1]] & np.uint64(0xFFFFFFFF)
    return np.sort(later.astype(np.int64))
