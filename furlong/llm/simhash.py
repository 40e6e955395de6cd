"""Near-duplicate texts by SimHash, found with a covering code.

A text's 64-bit fingerprint is the bitwise majority of its shingles' hashes.
To find fingerprints that differ in few bits without comparing all, anchors are
laid over the space of fingerprints: the codewords of the binary Golay code,
once for the lowest 23 bits and once for the next 23. That code is perfect:
every 23-bit word lies within 3 bits of exactly one codeword.

Each fingerprint goes home to its nearest anchor, and it is copied to every
anchor within that covering radius plus the threshold. If two fingerprints
differ by no more than the threshold, the copy of one meets the other at its
home, so comparing home fingerprints with copies, anchor by anchor, finds all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.batches import text_slices
from furlong.llm.components import smallest_reachable
from furlong.llm.exact_dedup import sha256
from furlong.session import ship_package, work_root

#: The Golay code's length, covering radius and generator polynomial x^11+x^10+x^6+x^5+x^4+x^2+1.
BLOCK, RADIUS, GENERATOR = 23, 3, 0b110001110101


def fingerprint(text: bytes, words: int, seed: int = 42) -> bytes:
    """The text's SimHash over shingles of ``words`` words, big-endian; A-Z count as a-z."""
    from xxhash import xxh64_digest

    parts = text.lower().split()
    if not parts:
        return bytes(8)
    shingles = zip(*(parts[i:] for i in range(words)), strict=False) if len(parts) >= words else [parts]
    hashes = [xxh64_digest(s, seed) for s in map(b" ".join, shingles)]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 10_000):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes[first:first + 10_000]), np.uint8))
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) for every row; texts without words have 0."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                found = np.frombuffer(b"".join(fingerprint(t, words) for t in texts), ">i8").astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, fingerprint long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of every 23-bit word by the generator; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(BLOCK - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def error_patterns(threshold: int) -> list[np.ndarray]:
    """Per extra distance 0 to ``threshold``: for every syndrome, the errors that lead to a codeword.

    Row s of table k holds all errors of syndrome s with k bits above the covering
    radius (at k = 0: within it), filled up with -1.
    """
    tables = []
    for extra in range(threshold + 1):
        sizes = range(RADIUS + 1) if not extra else [RADIUS + extra]
        errors = np.array([sum(1 << b for b in bits) for n in sizes for bits in combinations(range(BLOCK), n)])
        of = syndromes(errors)
        order = np.argsort(of, kind="stable")
        of, errors = of[order], errors[order]
        column = np.arange(len(of)) - np.searchsorted(of, of)
        table = np.full((1 << 11, column.max() + 1), -1, np.int64)
        table[of, column] = errors
        tables.append(table)
    return tables


def anchors(found: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """All (row, anchor) within covering radius plus ``threshold`` of the fingerprints; 0 gives the homes."""
    low, high = found & 0x7FFFFF, found >> BLOCK & 0x7FFFFF
    tables = error_patterns(threshold)
    low_of, high_of = syndromes(low), syndromes(high)
    rows, places = [], []
    for i, a in enumerate(tables):
        for b in tables[:threshold + 1 - i]:
            e, f = a[low_of][:, :, None], b[high_of][:, None, :]
            row, x, y = np.nonzero((e >= 0) & (f >= 0))
            rows.append(row)
            places.append((high[row] ^ f[row, 0, y]) << BLOCK | low[row] ^ e[row, x, 0])
    return np.concatenate(rows), np.concatenate(places)


def _at_anchors(distinct: DataFrame, threshold: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            for first in range(0, len(found), 2_000):
                part = found[first:first + 2_000]
                rows, places = anchors(part, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(part[rows])], ["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(place, "anchor long, fingerprint long")


def close_fingerprints(distinct: DataFrame, threshold: int = 2) -> DataFrame:
    """All pairs ``a, b`` of the distinct ``fingerprint`` values that differ in ``threshold`` bits or fewer."""
    ship_package(distinct.sparkSession)
    homes = _at_anchors(distinct, 0).withColumnRenamed("fingerprint", "a")
    copies = _at_anchors(distinct, threshold).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold)
    return homes.join(copies, "anchor").filter(near).select("a", "b")


def simhash_duplicates(docs: DataFrame, words: int = 3, threshold: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``threshold`` bits or
    fewer; ``component_id`` is the smallest doc_id reachable over such links. Texts
    without words, null ones too, share fingerprint 0. A row without doc_id takes
    part, but names no component. Only doc_id and text are read.
    """
    work_root(docs.sparkSession)
    found = fingerprints(docs, words).checkpoint()
    groups = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    nodes = groups.withColumnRenamed("fingerprint", "node")
    components = (smallest_reachable(nodes, close_fingerprints(groups, threshold))
                  .withColumnRenamed("node", "fingerprint"))
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_simhash_duplicates(docs: DataFrame, words: int = 3, threshold: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    All columns stay. Of different texts under that id, and of rows that repeat both, one
    stays; rows without an id stay only if nothing in their group has one, and then one of
    them does.
    """
    # a document is known by its id and text, as others may have the same id or none; missing ids come last
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id",
                   sha256(F.coalesce(F.col("text"), F.lit(""))).alias("digest"))
    kept = (simhash_duplicates(docs.select(key.alias("doc_id"), "text"), words, threshold)
            .filter(F.col("doc_id") == F.col("component_id"))
            .select(F.col("doc_id").alias("id")).distinct())
    # structs that hold a null are equal, and so the join and the last step share one shuffle
    rows = docs.select(F.struct("*").alias("document"), key.alias("id"))
    return rows.join(kept, "id").dropDuplicates(["id"]).select("document.*")
