"""Removing word sequences that a corpus repeats, with an FM-index per shard.

A shard's passages are indexed by their Burrows-Wheeler transform, held in a
wavelet tree: one row of packed bits per binary digit of the words' numbers, with a
count for every 64. The passages then stream through the index from their ends.
Each step of the backward search puts one more word in front of the current match
and narrows the range of suffixes that begin with it. A match as long as the
window gives the window's range: windows in the same range are equal, and one that
is alone in its range occurs nowhere else. The match then loses its last word, which
widens the range, and the search goes on with the word before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.repeats import Units, drop_ranges, later_windows, repeated_ranges, suffix_order

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Words of an anchor.
PIECE = 6
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base))


class WordHasher:
    """64-bit hashes of all words in a line of bytes, from running sums."""

    power = inverse = np.empty(0, np.uint64)

    @classmethod
    def hashes(cls, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' starts and hashes."""
        if len(line) >= len(cls.power):
            cls.power, cls.inverse = _powers(_STEP, 2 * len(line) + 1), _powers(_INVERSE, 2 * len(line) + 1)
        space = np.concatenate([[True], SPACE[line], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((line + np.uint64(1)) * cls.power[:len(line)])])
        hashes = (sums[ends] - sums[starts]) * cls.inverse[starts]
        return starts, hashes ^ hashes >> np.uint64(32)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = WordHasher.hashes(np.frombuffer(b" ".join([*texts, b""]), np.uint8))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    padded = np.concatenate([hashes, np.zeros(PIECE, np.uint64)])
    out = np.zeros(len(hashes), np.uint64)
    for i in range(PIECE):
        out = (out + padded[i:i + len(hashes)]) * _STEP
        out ^= out >> np.uint64(29)
    return out, np.bincount(text, minlength=len(texts))


class WaveletTree:
    """Counts of any symbol before any place of a sequence, in one step per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for digit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> digit & 1).astype(bool)
            bits = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(bits), dtype=np.int32)
            self.levels.append((digit, bits, np.append(np.int32(0), before[:-1]), len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def narrow(self, symbol: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the symbols before ``places`` that equal ``symbol`` end once all are sorted stably."""
        for digit, bits, before, zeros in self.levels:
            block = places >> 6
            lower = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(bits[block] & lower)
            places = np.where(symbol >> digit & 1, zeros + ones, places - ones)
        return places


class FmIndex:
    """Ranges of the suffixes, in order, that begin with a pattern; a range is a column of low and high."""

    def __init__(self, text: np.ndarray, window: int):
        order, _ = suffix_order(text, window)
        self.tree = WaveletTree(text[order - 1])
        counts = np.bincount(text, minlength=int(text.max(initial=0)) + 1)
        # the tree's stable sort puts symbols by their reversed digits' groups; this leads back from there
        self.shift = np.cumsum(counts) - counts - self.tree.narrow(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        padded = np.append(text, np.zeros(window, text.dtype))
        new = np.zeros(len(text), bool)
        for step in range(window - 1):
            symbols = padded[order + step]
            new[1:] |= symbols[1:] != symbols[:-1]
        self.group = np.cumsum(new)
        self.edges = np.concatenate([[0], np.flatnonzero(new), [len(text)]])

    def extend(self, symbol: np.ndarray, found: np.ndarray) -> np.ndarray:
        """From the suffixes that begin with a pattern to those that begin with ``symbol`` and the pattern."""
        return self.tree.narrow(symbol, found) + self.shift[symbol]

    def widen(self, found: np.ndarray) -> np.ndarray:
        """From the suffixes that begin with a window to those that begin with all of it but the last word."""
        group = self.group[found[0]]
        return np.stack([self.edges[group], self.edges[group + 1]])


def earlier_sequences(passages: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage number and first word of every window that also starts further to the front."""
    offsets = np.frombuffer(passages.buffers()[1], np.int32)[passages.offset:][:len(passages) + 1].astype(np.int64)
    data = np.frombuffer(passages.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts, hashes = WordHasher.hashes(data)  # every passage ends in a space
    row = np.searchsorted(offsets[1:] - offsets[0], starts, "right")
    sizes = np.bincount(row, minlength=len(passages))
    _, word = np.unique(hashes, return_inverse=True)
    text = np.zeros(len(word) + len(passages), np.int64)  # separators are 0
    text[np.arange(len(word)) + row] = word + 1
    ends = np.cumsum(sizes) + np.arange(len(passages))
    index = FmIndex(text, window)

    longest = np.argsort(-sizes, kind="stable")
    found = np.stack([np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))])
    ranges, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in range(1, int(sizes.max(initial=0)) + 1):
        open_ = longest[:np.searchsorted(-sizes[longest], -step, "right")]
        place = ends[open_] - step
        found = index.extend(text[place], found[:, :len(open_)])
        if step >= window:
            shared = found[1] - found[0] > 1
            ranges.append(found[0][shared])
            places.append(place[shared])
            found = index.widen(found)
    later = later_windows(np.concatenate(ranges), np.concatenate(places))
    of = np.searchsorted(ends, later, "right")
    return of, later - (ends - sizes)[of]


def cut_words(text: bytes, ranges: list[tuple[int, int]]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[a:b]) + b" " for a, b in ranges]


def drop_words(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, bytes]:
    words = text.split()
    edges = [0, *(x for r in ranges for x in r), len(words)]
    return len(words), b" ".join([w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]])


def drop_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Removes every word covered by a window of ``window`` words that also starts earlier in the corpus.

    Earlier means in a smaller doc_id, or further to the front of the same document.
    Words are what ASCII white space separates; windows are judged on the texts as
    given. Returns ``doc_id, n_words, n_removed, n_spans`` (removed stretches) and
    ``kept``, the remaining words joined by single spaces. Texts with fewer than
    ``window`` words, and null ones, lose nothing.
    """
    units = Units(window, PIECE, word_hashes, cut_words, earlier_sequences)
    found = drop_ranges(repeated_ranges(docs, units), drop_words)
    return found.withColumnRenamed("n_units", "n_words").withColumn("kept", F.col("kept").cast("string"))
