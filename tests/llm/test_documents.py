"""The other corpus operators, each against a plain version. All texts and credentials are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm import bpe, embeddings, exact_dedup, packing, quality, secrets, sharding, simhash

SCHEMA = "doc_id long, text string, digest string, keep_id string"
ODD = [(None, None), (None, ""), (1, ""), (2, None), (3, " \n"), (4, "é" * 5000), (5, "same"), (6, "same"), (6, "same"), (7, "Same")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdehikt", k=rng.randint(2, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 300))) + "." for _ in range(60)]
    near = [t + " " + words[0] for t in base[:30]]
    return ODD + [(i + 10, t) for i, t in enumerate(base + near + base[:10])]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.length(t)])
def test_exact_duplicates(spark, rows, digest):
    """The second digest is shared by different texts, which must stay apart."""
    ids = defaultdict(list)
    for i, t in rows:
        ids[t or ""].append(i)
    want = Counter((i, max((x for x in ids[t or ""] if x is not None), default=None), len(ids[t or ""])) for i, t in rows)
    got = exact_dedup.exact_duplicates(table(spark, rows), digest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = exact_dedup.drop_exact_duplicates(table(spark, rows)).collect()
    assert sorted((r.text or "") for r in kept) == sorted(ids)


def test_shards_are_balanced_and_gapless(spark, rows):
    got = sharding.assign_shards(table(spark, rows), 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(table(spark, []), 7).count() == 0


def test_written_shards_hold_every_row(spark, rows, tmp_path):
    docs = table(spark, rows).withColumn("shard", F.lit("old")).withColumn("id", F.lit(1))
    sharding.write_shards(docs, str(tmp_path / "out"), 5)
    got = spark.read.parquet(str(tmp_path / "out"))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(rows)
    assert {r.shard for r in got.select("shard").distinct().collect()} == set(range(5))


def test_secrets_match_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["password", "PASSWD", "api_key", "apikey", "Token", "ſecret", "secret", "=", ": ", '"', "'", " ", "é", "AKIA",
             "ABCDEFGH12345678", "0123456789abcdef", "deadbeefdeadbeef99", "xyz/+_.=-abc", "x", "\n"]
    rows = ODD + [(i + 10, "".join(rng.choices(parts, k=25))) for i in range(400)]
    found = secrets.find_secrets(table(spark, rows), secrets.BASE_RULES).collect()
    got = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in found}
    for i, text in rows[10:]:
        want = [(k, *m.span()) for k, p, g, n in (
            ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
            for m in re.finditer(p, text) if len(m[g]) >= n]
        assert got[i] == sorted(want, key=lambda s: s[1]), text
    masked = secrets.mask_secrets(table(spark, [(1, "token: abcdefabcdef0123456789"), (2, None)])).collect()
    assert {r.text for r in masked} == {"token: [secret]", None}


def test_bpe_agrees_with_tiktoken_and_decodes(spark, rows):
    import tiktoken
    name = "byte_bpe_50k.tiktoken"
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(bpe.rank_path(name)), special_tokens={})
    rows = rows + [(500, "ababab" * 30 + "aaaaaaa  \n\n <|endoftext|> we'll ſ 日本語")]
    got = bpe.decode_documents(bpe.encode_documents(table(spark, rows), name), name).collect()
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.text_bytes)) for r in got) == Counter(
        (i, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows)


def test_packing_keeps_every_token_once(spark, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(n, t) for n, (_, t) in enumerate(rows)] + [(900, "İ x² Don't STOP a_b ΑΣ é " * 200)]
    got = packing.pack_documents(table(spark, rows), "word_bpe_49k.json", length=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        pieces = sorted(docs[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.doc_tokens == len(ids) for r in pieces)
    padding = total = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
        total, padding = total + at, padding + (0 if at & (at - 1) == 0 else 256 - at)
    assert padding < 0.1 * total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(50):
        place = np.cumsum(rng.integers(1, 9, 12))
        cost = rng.integers(0, 6, 12)
        best = {-1: 0}
        for j in range(12):
            best[j] = min(best[i] + (10 - (place[j] - (place[i] if i >= 0 else 0)) + cost[j]) * (j < 11)
                          for i in range(-1, j) if place[j] - (place[i] if i >= 0 else 0) <= 10)
        cuts = packing.choose_cuts(place, cost, 10)
        starts = [0, *place[cuts[:-1]]]
        assert sum(10 - (place[c] - s) + cost[c] for c, s in zip(cuts[:-1], starts)) == best[11]


def test_simhash_components_match_brute_force(spark, rows):
    from xxhash import xxh64_intdigest

    def fingerprint(text):
        words = text.lower().encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t or "") for _, t in rows]
    parent = list(range(len(rows)))
    for _ in rows:
        parent = [min(parent[b] for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 2) for a in range(len(rows))]
    first = defaultdict(list)
    for (i, _), p in zip(rows, parent):
        first[p].append(i)
    want = Counter((i, f, min(x for x in first[p] if x is not None)) for (i, _), f, p in zip(rows, prints, parent))
    got = simhash.simhash_duplicates(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert simhash.drop_simhash_duplicates(table(spark, rows)).count() == len(set(parent))


def test_different_texts_under_one_id_or_none_stay(spark):
    """Invented texts: three kinds without an id and three that share one, each with a copy in other case."""
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(7)]
    rows = [(None if n < 3 else 5, t) for n, t in enumerate(texts[:6])]
    rows += [(i, t.upper()) for i, t in rows] + [(None, texts[6]), (9, texts[6].upper()), (9, texts[6].upper())]
    got = simhash.drop_simhash_duplicates(table(spark, rows)).collect()
    assert sorted(r.text.lower() for r in got) == sorted(texts)
    assert Counter(r.doc_id for r in got) == {None: 3, 5: 3, 9: 1}


def test_covering_code_finds_all_close_fingerprints():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 62, 500)
    flips = np.array([np.bitwise_xor.reduce(1 << rng.choice(62, k, replace=False)) if k else 0 for k in rng.integers(0, 3, 500)])
    _, home = simhash.anchors(a, 0)
    rows, copies = simhash.anchors(a ^ flips, 2)
    assert all(home[i] in set(copies[rows == i].tolist()) for i in range(500))


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(2)
    good, bad = (["".join(rng.choices(s, k=5)) for _ in range(200)] for s in ("abcdef", "uvwxyz$"))
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad, k=40))) for i in range(600)]
    df = table(spark, rows).withColumn("label", (F.col("doc_id") % 3 != 0).cast("int"))
    weights = quality.fit_quality(df.filter(~quality.held_out(F.col("doc_id"))))
    scored = quality.score_quality(table(spark, rows + ODD), weights).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored if r.doc_id and r.doc_id > 10]
    assert np.mean(right) > 0.98


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, *(base[:20] + rng.normal(size=(20, 16)) * s for s in (0.05, 0.2)), base[:5] * 2, base[:5]])
    rows = [(i, v.tolist(), int(i % 40 % 2)) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, base[0].tolist(), None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.embedding_duplicates(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    names = np.arange(len(rows))
    for _ in rows:
        names = np.array([names[l].min() for l in linked])
    assert got == {i: (linked[i].sum() - 1, names[i]) for i in range(len(rows))} | {i: (0, i) for i, _, _ in odd}
    assert embeddings.embedding_duplicates(df.filter("false")).count() == 0
