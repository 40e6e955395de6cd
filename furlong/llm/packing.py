"""Packing tokenised documents into fixed-length training sequences, in their given order.

Documents form one stream of tokens per task. Dynamic programming chooses where
to cut it: cuts between documents are free, cuts between sentences cost a
little, cuts inside a sentence cost more, and so does every token of padding.
With ``best(i)`` the cheapest packing that ends at cut i,

    best(j) = penalty(j) + min over cuts i at most one sequence before j of
              best(i) + sequence length - (position(j) - position(i))

and since ``best(i) + position(i)`` doesn't depend on j, a queue of candidates
in rising order gives every minimum in constant time.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from furlong.llm.batches import binary_array, text_slices
from furlong.session import ship_package

SENTENCE_CUT, INNER_CUT = 16, 128
#: Tokens that are packed at a time; only the last sequence of a block is carried into the next.
BLOCK_TOKENS = 1 << 20

PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


#: Words made of characters below this one need no Unicode normalisation.
PLAIN_BELOW = "\u0250"
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class _Parts(dict):
    """The ids of words' parts, encoded when first asked for."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.model = tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.visible = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(127, ord(PLAIN_BELOW) + 200)}

    def __missing__(self, part: str) -> bytes:
        tokens = self.model.tokenize(part if part.isascii() else part.translate(self.visible))
        self[part] = ids = array("I", [t.id for t in tokens]).tobytes()
        return ids


class WordTokenizer:
    """Encodes texts word by word with a lower-casing byte-level BPE that drops white space.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once. Splitting and lower-casing a plain word is done here,
    which is several times faster; all other words take the tokenizer's whole way.
    Ids are little-endian unsigned 32-bit integers.
    """

    #: Words are forgotten beyond these; the second bounds long ones, as in text without spaces.
    MOST_WORDS, MOST_BYTES = 500_000, 32 << 20

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.split = regex.compile(WORD_PARTS).findall
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        self.parts = _Parts(self.tokenizer)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower()
        if text.isascii() or max(text) < PLAIN_BELOW and len(lower) == len(text):
            if text.isalpha():
                return self.parts[lower]
            if text.isprintable():
                return b"".join(map(self.parts.__getitem__, self.split(lower)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [t.split() for t in texts]
        if len(self.known) > self.MOST_WORDS or self.held > self.MOST_BYTES:
            self.known, self.parts, self.held = {}, _Parts(self.tokenizer), 0
        for w in set().union(*words).difference(self.known):
            self.known[w] = self._word(w)
            self.held += len(w) + len(self.known[w])
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, w)) for w in words]

    def sentence_ends(self) -> np.ndarray:
        """For every id, whether it closes a sentence: a word's end with a full stop, ? or ! in it."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            ends[i] = token.endswith("</w>") and token[0] in ".?!"
        return ends


def choose_cuts(position: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Indices into ``position`` where sequences end, the last position always among them.

    ``position`` rises from above 0 in steps of ``length`` at most. Padding after
    the last cut costs nothing: the stream goes on there or is finished apart.
    """
    places, costs = position.tolist(), penalty.tolist()
    before, queue, last = [-1] * len(places), deque([(0, 0, -1)]), len(places) - 1
    for j, at in enumerate(places):
        while queue[0][1] < at - length:
            queue.popleft()
        value, _, before[j] = queue[0] if j < last else min(queue, key=lambda c: c[0] - c[1])
        if j < last:
            value += length + costs[j]  # best(j) + position(j)
            while queue and queue[-1][0] >= value:
                queue.pop()
            queue.append((value, at, j))
    cuts = [last]
    while before[cuts[-1]] >= 0:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def cut_stream(tokens: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> np.ndarray:
    """The positions in ``tokens`` where sequences end."""
    cost = np.full(len(tokens) + 1, INNER_CUT, np.int32)
    sentence = np.flatnonzero(ends_sentence[np.minimum(tokens, len(ends_sentence) - 1)]) + 1
    cost[sentence] = SENTENCE_CUT
    cost[doc_ends] = 0
    places = np.union1d(np.union1d(sentence, doc_ends), [len(tokens)])
    # where boundaries are far apart, cuts inside sentences are on offer too
    gaps = np.diff(places, prepend=0)
    step = max(1, length // 16)
    inner = [np.arange(places[i] - gaps[i] + step, places[i], step) for i in np.flatnonzero(gaps > step)]
    places = np.unique(np.concatenate([places, *inner]))
    return places[choose_cuts(places, cost[places], length)]


def _powers_of_two(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Packs every document of ``docs``, closed by ``end_id``, into sequences of ``length`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (its tokens before the
    piece), ``length``, ``doc_tokens`` (all its tokens), ``sequence_id`` and
    ``offset`` (where the piece lies; pieces follow each other without gaps) and
    ``ids`` (little-endian unsigned 32-bit integers). Every token lies in exactly
    one piece. An empty or null text is the end id alone. A task's last sequence
    is cut at powers of two, lengths at which trainers need no padding.

    Order is that of the input's partitions, so ``docs`` should come from stored
    files: a task that runs again must find the same rows. ``tokenizer`` is a
    ``tokenizers`` JSON file, or its name in the folder TOKENIZER_DIR; it must
    drop white space. Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    path = tokenizer if os.path.isabs(tokenizer) else os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordTokenizer(path)
        ends, closing = coder.sentence_ends(), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        ids, coded, held = [], [], 0  # documents that aren't packed yet; the first may be partly packed
        begun, size = 0, 0  # tokens of the first document that are packed, and all it has

        def emit(finish: bool) -> pa.RecordBatch:
            nonlocal ids, coded, held, begun, size, sequence
            tokens = np.frombuffer(b"".join(coded), "<u4")
            sizes = np.array([len(c) >> 2 for c in coded])
            doc_ends = np.cumsum(sizes)
            cuts = cut_stream(tokens, doc_ends, ends, length)
            if finish:
                tail = len(tokens) - (cuts[-2] if len(cuts) > 1 else 0)
                cuts = np.concatenate([cuts[:-1], len(tokens) - tail + np.cumsum(_powers_of_two(int(tail)))])
                done = len(tokens)
            else:
                cuts, done = cuts[:-1], cuts[-2]
            places = np.union1d(cuts, doc_ends[doc_ends <= done])
            starts = np.concatenate([[0], places[:-1]])
            doc = np.searchsorted(doc_ends, starts, "right")
            doc_starts = doc_ends - sizes
            seq = np.searchsorted(cuts, starts, "right")
            totals, before = sizes.copy(), np.zeros(len(sizes), np.int64)
            totals[0], before[0] = size or sizes[0], begun
            out = pa.RecordBatch.from_arrays([
                pa.array(ids).take(pa.array(doc)) if not isinstance(ids, pa.Array) else ids.take(pa.array(doc)),
                pa.array(starts - doc_starts[doc] + before[doc]), pa.array(places - starts), pa.array(totals[doc]),
                pa.array(sequence + seq), pa.array(starts - np.concatenate([[0], cuts])[seq]),
                binary_array(tokens[:done].tobytes(), np.concatenate([[0], places]) * 4)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(cuts)
            if finish:
                return out
            first = int(np.searchsorted(doc_ends, done, "right"))
            cut = int(done - doc_starts[first])
            begun, size = int(before[first]) + cut, int(totals[first])
            ids, coded = ids[first:], [coded[first][cut * 4:], *coded[first + 1:]]
            held = len(tokens) - done
            return out

        kind = None
        for batch in batches:
            kind = batch.column("doc_id").type
            for part, texts in text_slices(batch):
                coded += [c + closing for c in coder.encode(texts)]
                ids += part.column("doc_id").to_pylist()
                held = sum(map(len, coded)) >> 2
                if held >= BLOCK_TOKENS:
                    yield _typed(emit(False), kind)
        if coded:
            yield _typed(emit(True), kind)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {doc_id}, {PIECES}")


def _typed(batch: pa.RecordBatch, kind: pa.DataType) -> pa.RecordBatch:
    return batch.set_column(0, "doc_id", batch.column(0).cast(kind))
