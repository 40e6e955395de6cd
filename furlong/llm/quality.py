"""A quality classifier for texts: logistic regression on hashed word n-grams.

Features are single words and pairs of neighbouring words, hashed into a fixed
number of weights. Words are runs of letters and digits; runs of other signs
are words of their own. Training follows the regularised leader (FTRL-Proximal)
on a bounded sample of labelled texts: several workers train on a part each,
and their weights are averaged. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.batches import SLICE_BYTES, hash_sample, text_slices, texts_of
from furlong.session import ship_package

#: Weights; one more holds the bias.
BITS = 18
#: FTRL-Proximal's learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
#: Labelled texts that training sees at most, passes over them, and workers that share them.
SAMPLE_ROWS, PASSES, WORKERS = 20_000, 3, 8

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _kinds() -> np.ndarray:
    kinds = np.full(256, 2, np.uint8)
    kinds[[*range(33)]] = 0
    kinds[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    return kinds


class Featurizer:
    """Finds and hashes the words of many texts at once."""

    def __init__(self, bits: int = BITS):
        self.bits, self.kinds = bits, _kinds()
        self._powers(SLICE_BYTES * 2)

    def _powers(self, n: int) -> None:
        self.power = np.cumprod(np.full(n, _STEP))
        self.inverse = np.cumprod(np.full(n, np.uint64(pow(int(_STEP), -1, 1 << 64))))

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The features' numbers in all texts, in text order, and how many each text has."""
        line = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        if len(line) > len(self.power):
            self._powers(len(line))
        kind = self.kinds[line]
        edges = np.flatnonzero(np.diff(kind)) + 1
        starts = np.concatenate([[0], edges])
        ends = np.concatenate([edges, [len(line)]])
        words = kind[starts] > 0
        starts, ends = starts[words], ends[words]
        # a word's hash is the difference of two running sums, moved to the line's start
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((line + np.uint64(1)) * self.power[:len(line)])])
        hashes = (sums[ends] - sums[starts]) * self.inverse[starts]
        hashes ^= hashes >> np.uint64(29)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        row = np.searchsorted(text_ends, starts, "right")
        pairs = (hashes[:-1] * np.uint64(3) + hashes[1:]) * _STEP
        together = row[:-1] == row[1:]
        rows = np.concatenate([row, row[:-1][together]])
        numbers = np.concatenate([hashes * _STEP, pairs[together]]) >> np.uint64(64 - self.bits)
        order = np.argsort(rows, kind="stable")
        return numbers[order].astype(np.int64), np.bincount(rows, minlength=len(texts))


def train(texts: list[bytes], labels: list[int], passes: int = PASSES, bits: int = BITS) -> np.ndarray:
    """FTRL-Proximal over the texts in turn; the weights, with the bias last."""
    featurizer, rows = Featurizer(bits), []
    for text in texts:
        numbers, _ = featurizer.features([text])
        used, counts = np.unique(numbers, return_counts=True)
        rows.append((np.append(used, 1 << bits), np.append(counts / np.sqrt(max(1, len(numbers))), 1.0)))
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(passes):
        for (used, x), label in zip(rows, labels, strict=True):
            w = weights(z[used], n[used])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squares = gradient * gradient
            sigma = (np.sqrt(n[used] + squares) - np.sqrt(n[used])) / ALPHA
            z[used] += gradient - sigma * w
            n[used] += squares
    return weights(z, n)


def fit_quality(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights trained on ``labelled`` (doc_id, text, label), of which ``rows`` rows are used at most.

    Without any labelled text all weights are 0, and every score is one half.
    """
    ship_package(labelled.sparkSession)

    def fit(part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
        found = train(texts_of(part["text"].combine_chunks()), part["label"].to_pylist())
        return pa.table({"rows": [part.num_rows], "weights": [found.astype("<f4").tobytes()]})

    sample = (labelled.filter("label IS NOT NULL").select("doc_id", "text", F.col("label").cast("int").alias("label"))
              .withColumn("worker", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(WORKERS))))
    models = sample.groupBy("worker").applyInArrow(fit, "rows long, weights binary").collect()  # WORKERS rows
    total = np.zeros((1 << BITS) + 1)
    for m in models:
        total += m["rows"] * np.frombuffer(m["weights"], "<f4")
    return total / max(1, sum(m["rows"] for m in models))


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, label`` of about ``rows`` labelled documents at most, chosen by a hash of their ids."""
    chosen = hash_sample(labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "label").distinct(),
                         "doc_id", rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``rows`` ids and labels


def _scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[str], Column]:
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))  # 2**BITS + 1 numbers

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurizer, w = Featurizer(), shared.value
        for batch in batches:
            found = [np.empty(0)]
            for _, texts in text_slices(pa.RecordBatch.from_arrays([batch], ["text"])):
                numbers, counts = featurizer.features(texts)
                row = np.repeat(np.arange(len(texts)), counts)
                sums = np.bincount(row, w[numbers], minlength=len(texts)) / np.sqrt(np.maximum(counts, 1))
                found.append(1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30))))
            yield pa.array(np.concatenate(found))

    return score


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score`` between 0 and 1; null and empty texts get what the bias alone gives.

    An older column of that name gives way.
    """
    return docs.withColumn("score", _scorer(docs.sparkSession, weights)("text"))


def drop_low_quality(docs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``threshold`` or more."""
    return docs.filter(_scorer(docs.sparkSession, weights)("text") >= threshold)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
