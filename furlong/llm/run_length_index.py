"""Removing long byte strings that a corpus repeats, with a run-length index.

The passages that share an anchor are repetitive, and so the Burrows-Wheeler
transform of their text consists of few, long runs. Inside a run, a suffix and
the one before it in order are preceded by the same byte, so the match between
the two grows by that byte when both move one place to the left. Match lengths
are therefore compared and kept at the ends of runs only; streaming the text
from right to left yields all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm.repeats import Units, drop_ranges, later_windows, repeated_ranges, suffix_order

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: Bytes of an anchor: 3 words of 8.
PIECE = 24


def byte_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    line = b"".join([*texts, bytes(PIECE)])
    eight = np.ndarray(len(line) - 7, "<u8", line, strides=(1,)).copy()
    n = len(line) - PIECE
    out = eight[:n] * _ODD[0]
    for i in (1, 2):
        out += eight[8 * i:8 * i + n] * _ODD[i]
        out ^= out >> np.uint64(31)
    return out * _ODD[0], np.array([len(t) for t in texts])


class RunLengthIndex:
    """The transform's runs over separated passages, with the match lengths sampled at their ends."""

    def __init__(self, passages: pa.Array):
        offsets = np.frombuffer(passages.buffers()[1], np.int32)[passages.offset:][:len(passages) + 1].astype(np.int64)
        data = np.frombuffer(passages.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        self.starts = offsets[:-1] - offsets[0] + np.arange(len(passages))
        self.sizes = np.diff(offsets)
        n = len(data) + len(passages)
        ends = self.starts + self.sizes
        # separators differ from each other and sort before all bytes, so no match goes beyond a passage
        text = np.empty(n, np.int64)
        inside = np.ones(n, bool)
        inside[ends] = False
        text[inside], text[ends] = data.astype(np.int64) + len(passages), np.arange(len(passages))
        values, dense = np.unique(text, return_inverse=True) if len(passages) + 256 > n else (None, text)
        self.order, self.rank = suffix_order(dense, int(self.sizes.max(initial=0)) + 1)
        before = text[self.order - 1]
        self.run_starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.sampled = np.sort(self.order[self.run_starts] - 1)
        self.sampled = self.sampled[np.searchsorted(self.sampled, 0):]
        if not len(self.sampled) or self.sampled[-1] != n - 1:
            self.sampled = np.append(self.sampled, n - 1)
        # eight bytes of the line in one number; separators are zeros here
        line = np.zeros(n + 8, np.uint8)
        line[:n][inside] = data
        self.eight = np.ndarray(n + 1, "<u8", line, strides=(1,)).copy()
        self.room = np.repeat(ends, self.sizes + 1) - np.arange(n)
        self.lengths = self._compare(self.sampled)

    def _compare(self, places: np.ndarray) -> np.ndarray:
        """How far the suffixes at ``places`` agree with those before them in order."""
        at = self.rank[places]
        other = self.order[at - 1]
        room = np.where(at > 0, np.minimum(self.room[places], self.room[other]), 0)
        length = np.zeros(len(places), np.int64)
        open_ = np.flatnonzero(room)
        a, b = places[open_], other[open_]
        while len(open_):
            differ = self.eight[a] ^ self.eight[b]
            lowest = differ & (~differ + np.uint64(1))
            length[open_] += np.bitwise_count(lowest - np.uint64(1)) >> 3  # 8 if none differs
            more = (differ == 0) & (length[open_] < room[open_])
            open_, a, b = open_[more], a[more] + 8, b[more] + 8
        return np.minimum(length, room)

    def match_lengths(self) -> np.ndarray:
        """For every place of the text, how long its match with the suffix before it in order is."""
        return np.repeat(self.lengths + self.sampled, np.diff(self.sampled, prepend=-1)) - np.arange(len(self.rank))


def earlier_strings(passages: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage number and start of every window that also starts further to the front."""
    index = RunLengthIndex(passages)
    # equal windows are neighbours in order, and long matches tie them together
    classes = np.cumsum(index.match_lengths()[index.order] < window)
    row = np.repeat(np.arange(len(index.sizes)), np.maximum(index.sizes - window + 1, 0))
    first = np.cumsum(np.maximum(index.sizes - window + 1, 0)) - np.maximum(index.sizes - window + 1, 0)
    places = index.starts[row] + np.arange(len(row)) - first[row]
    later = later_windows(classes[index.rank[places]], places)
    row = np.searchsorted(index.starts, later, "right") - 1
    return row, later - index.starts[row]


def cut_bytes(text: bytes, ranges: list[tuple[int, int]]) -> list[bytes]:
    return [text[a:b] for a, b in ranges]


def drop_bytes(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, bytes]:
    edges = [0, *(x for r in ranges for x in r), len(text)]
    return len(text), b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])


def drop_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Removes every byte covered by a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a smaller doc_id, or further to the front of the same document.
    Strings are judged on the texts as given. Returns ``doc_id, n_bytes, n_removed,
    n_spans`` (removed stretches) and ``kept``, the remaining bytes, which need not be
    whole characters. Texts shorter than ``window``, and null ones, lose nothing.
    """
    units = Units(window, PIECE, byte_hashes, cut_bytes, earlier_strings)
    return drop_ranges(repeated_ranges(docs, units), drop_bytes).withColumnRenamed("n_units", "n_bytes")
