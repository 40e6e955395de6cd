"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary of words.

The words of a corpus repeat, so a task encodes each distinct word once. All
new words are laid out in one line of tokens, at first single bytes. An inverted index leads from a
token pair, known by the rank of its merge, to the places where it stands.
Merges are applied in rank order, each at all its places, and only the pairs
with the two neighbours of a merged place are looked up anew.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm.batches import binary_array, text_slices
from furlong.session import ship_package

NO_PAIR = 2**31 - 1

#: How texts are split before encoding: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank, which is its id, per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PairRanks:
    """Ranks of token pairs, looked up for whole arrays: an open-addressed table of (left, right) keys."""

    SLOTS = 1 << 20

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(a << 32 | b, r) for token, r in ranks.items() for i in range(1, len(token))
                 if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None]
        keys, found = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.slots = self.SLOTS
        while self.slots < 4 * len(keys):
            self.slots *= 2
        self.keys, self.ranks = np.full(self.slots, -1, np.int64), np.full(self.slots, NO_PAIR, np.int32)
        at, self.longest = self._slot(keys), 0
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]  # of several keys for one slot, the last stays
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = found[placed]
            keys, found, at = keys[~placed], found[~placed], (at[~placed] + 1) % self.slots
            self.longest += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - self.slots.bit_length())).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair, NO_PAIR where the pair is no token."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for _ in range(1, self.longest):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % self.slots
            slot = at[open_]
            hit = self.keys[slot] == keys[open_]
            out[open_[hit]] = self.ranks[slot[hit]]
            open_ = open_[~hit & (self.keys[slot] >= 0)]
        return out


def replay_merges(words: list[bytes], byte_ids: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in one array, and how many each word has.

    Within a word the lowest-ranked pair is merged first, the leftmost of equals;
    a pair that a merge creates takes its place in that order. Words don't
    influence each other, so a merge is applied to all words at once.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    token = byte_ids[np.frombuffer(b"".join(words), np.uint8)].astype(np.int32)
    n = len(token)
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    right, left = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    ends = np.cumsum(sizes[sizes > 0])
    right[ends - 1], left[ends - sizes[sizes > 0]] = -1, -1
    standing = np.full(n, NO_PAIR, np.int32)  # the rank of the pair that begins here
    begins = np.flatnonzero(right >= 0)
    standing[begins] = pairs.look_up(token[begins], token[begins + 1])

    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def post(at: np.ndarray, ranks: np.ndarray) -> None:
        keep = ranks != NO_PAIR
        packed = np.sort(ranks[keep].astype(np.int64) << 32 | at[keep])
        if not len(packed):
            return
        ranks, at = packed >> 32, packed & 0xFFFFFFFF
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(at)]
        for rank, first, last in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True):
            if rank in places:
                places[rank].append(at[first:last])
            else:
                places[rank] = [at[first:last]]
                heapq.heappush(queue, rank)

    post(begins, standing[begins])
    while queue:
        rank = heapq.heappop(queue)
        posted = places.pop(rank)
        at = posted[0] if len(posted) == 1 else np.unique(np.concatenate(posted))
        at = at[standing[at] == rank]  # a neighbour's merge may have taken the others
        if len(at) > 1:
            again = word[at[1:]] == word[at[:-1]]
            if again.any():  # one place in each word at a time, from the left
                places[rank] = [at[1:][again]]
                heapq.heappush(queue, rank)
                at = at[np.concatenate([[True], ~again])]
        if not len(at):
            continue
        gone = right[at]
        after = right[gone]
        token[at], token[gone], standing[gone], standing[at] = rank, -1, NO_PAIR, NO_PAIR
        right[at] = after
        more = after >= 0
        left[after[more]] = at[more]
        before = left[at]
        first = np.concatenate([before[before >= 0], at[more]])
        ranks = pairs.look_up(token[first], token[right[first]])
        standing[first] = ranks
        post(first, ranks)
    stays = token >= 0
    return token[stays], np.bincount(word[stays], minlength=len(words))


class Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


class BpeEncoder:
    """Encodes texts, remembering the ids of the words it has met."""

    #: Words are forgotten beyond these; the second bounds long ones, as in text without spaces.
    MOST_WORDS, MOST_IDS = 400_000, 4_000_000

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import regex

        ranks = read_ranks(path)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs, self.split = PairRanks(ranks), regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.words = Numbered()
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """For every text its ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > self.MOST_WORDS or len(self.ids) > self.MOST_IDS:
            self._forget()
        number = self.words.__getitem__
        texts = [np.array(list(map(number, self.split(t.decode()))), np.uint32) for t in texts]
        known = len(self.ends) - 1
        new = [w.encode() for w in itertools.islice(self.words, known, None)]
        if new:
            ids, counts = replay_merges(new, self.byte_ids, self.pairs)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids.astype("<u4")])
        for words in texts:
            first, last = self.ends[words], self.ends[words.astype(np.int64) + 1]
            counts = last - first
            stops = np.cumsum(counts)
            yield self.ids[np.repeat(first - stops + counts, counts) + np.arange(stops[-1] if len(stops) else 0)]


def rank_path(name: str) -> str:
    """``name`` itself if it is a whole path, else the file of that name in the folder TOKENIZER_DIR."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row; ids are little-endian unsigned 32-bit integers.

    ``ranks`` is a rank file, or its name in the folder TOKENIZER_DIR. Special
    tokens' strings are ordinary text. A null text is empty and has no ids. Only
    doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    path = rank_path(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(path, pattern)
        for batch in batches:  # the larger a slice, the fewer words are new to the next
            for part, texts in text_slices(batch, limit=8 << 20):
                ids = list(encoder.encode(texts))
                counts = np.array([len(i) for i in ids])
                data = binary_array(np.concatenate(ids).tobytes(), np.concatenate([[0], np.cumsum(counts)]) * 4)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), data],
                                                 ["doc_id", "n_tokens", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with a column ``text_bytes``: the bytes that ``ids`` stand for; null ids stay null.

    An older column of that name gives way.
    """
    ship_package(encoded.sparkSession)
    encoded = encoded.drop("text_bytes")
    path = rank_path(ranks)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {r: t for t, r in read_ranks(path).items()}.__getitem__
        for batch in batches:
            for part, ids in text_slices(batch, "ids"):
                texts = [b"".join(map(tokens, np.frombuffer(i, "<u4").tolist())) for i in ids]
                found = pa.array(texts, pa.binary(), mask=np.array(part.column("ids").is_null()))
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "text_bytes"])

    return encoded.mapInArrow(decode, f"{schema}, text_bytes binary")
