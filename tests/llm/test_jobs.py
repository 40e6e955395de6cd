"""The columns of the corpus jobs, and the pipeline, on a small folder of made-up tables."""

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from furlong.llm import bpe, packing, quality, queries




@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 documents, one in three bad, with copies in the same and in upper case, a secret and odd rows."""
    rng = random.Random(4)
    words = {k: ["".join(rng.choices(s, k=5)) for _ in range(300)] for k, s in ((0, "uvwxyz$"), (1, "abcdefgh"))}
    texts = {i: " ".join(rng.choices(words[int(i % 3 > 0)], k=60)) for i in range(300)}
    texts |= {300: texts[1], 301: texts[1].upper(), 302: None, 303: "", 304: texts[2] + " password: abcdefabcdef99"}
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, score string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root, texts


def test_digests_and_counts(spark, folder):
    root, texts = folder
    shown = {i: (t or "").encode() for i, t in texts.items()}
    for r in queries.exact_text_duplicates(spark, root).collect():
        alike = [i for i, t in shown.items() if t == shown[r.doc_id]]
        assert tuple(r)[1:] == (max(alike), len(alike), r.doc_id == max(alike), sha256(shown[r.doc_id]).hexdigest())
    encoder = bpe.BpeEncoder(bpe.rank_path("byte_bpe_50k.tiktoken"))
    ids = dict(zip(shown, (i.tobytes() for i in encoder.encode(shown.values())), strict=True))
    for r in queries.byte_bpe_round_trip(spark, root).collect():
        assert tuple(r)[1:] == (len(ids[r.doc_id]) // 4, sha256(ids[r.doc_id]).hexdigest(), sha256(shown[r.doc_id]).hexdigest())
    shards = defaultdict(list)
    for r in queries.balanced_shards(spark, root).collect():
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(shown[r.doc_id]) + 1, zlib.crc32(shown[r.doc_id]), "rows", None)
        shards[r.shard].append(r.slot)
    assert len(shards) == 16 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    prints = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_near_duplicates(spark, root).collect()}
    assert prints[1] == prints[300] == prints[301] and prints[302] == ("0" * 16, 302) == prints[303]


def test_quality_scores_follow_a_plain_sum(spark, folder):
    root, texts = folder
    weights = queries.train_quality(spark, root)
    rows = {r.doc_id: r for r in queries.quality_scores(spark, root).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3)
        numbers, _ = quality.Featurizer().features([(texts[i] or "").encode()])
        total = sum(float(np.float32(weights[n])) for n in numbers) / max(1, len(numbers)) ** 0.5 + weights[-1]
        assert r.score == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-4)
    assert np.mean([(r.score >= 0.5) == (i % 3 > 0) for i, r in rows.items() if i < 300 and r.held_out]) > 0.9


def test_pipeline_keeps_one_of_each_good_document(spark, folder):
    root, texts = folder
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, root).collect():
        pieces[r.doc_id].append(r)
    good = {i for i in texts if i < 300 and i % 3}
    assert len(good - pieces.keys()) <= 0.05 * len(good) and sum(i < 300 and i % 3 == 0 for i in pieces) <= 5
    assert len(pieces.keys() & {1, 300, 301}) == 1
    masked = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(
        [(texts[2] + " password: [secret]").encode()])[0]
    found = b"".join(bytes(p.ids) for p in sorted(pieces[304], key=lambda p: p.start))
    assert found[:-4] == masked


def test_filter_leaves_columns_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder[0])
    assert kept.schema == docs.schema and Counter(r.score for r in kept.collect()).keys() == {"own"}
    decoded = bpe.decode_documents(bpe.encode_documents(docs, "byte_bpe_50k.tiktoken").selectExpr("*", "1 AS text_bytes"), "byte_bpe_50k.tiktoken")
    assert dict(decoded.dtypes)["text_bytes"] == "binary" and decoded.count() == docs.count()


def test_words_are_forgotten_by_size(monkeypatch):
    monkeypatch.setattr(packing.WordTokenizer, "MOST_BYTES", 50)
    monkeypatch.setattr(bpe.BpeEncoder, "MOST_IDS", 20)
    short = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = bpe.BpeEncoder(bpe.rank_path("byte_bpe_50k.tiktoken"))
    for n in range(5):
        text = f"日本語{n}" * 20
        assert short.encode([text.encode()]) == [np.array(short.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(next(iter(encoder.encode([text.encode()])))) > 20
        assert len(short.known) == 1 and len(encoder.words) <= 41
