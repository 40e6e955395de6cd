"""Each operator applied to the ``documents`` or ``embeddings`` table of a folder.

Every function takes a session and the folder that holds the tables, and returns
one row per document, vector or piece, with digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import (bpe, embeddings, exact_dedup, fm_index, packing, quality, run_length_index, secrets,
                         sharding, simhash, url_rules)
from furlong.sources.tables import table_path

#: Documents below this score are rejected.
QUALITY_THRESHOLD = 0.3

#: Host, path and verdict of the rules for page addresses.
URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def _sha256(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def _of_kind(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents whose SimHash over three-word shingles differs in two bits or fewer."""
    found = simhash.simhash_duplicates(_read(spark, root, "documents"), words=3, threshold=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of all credentials in every document, and counts and a digest of the three basic kinds.

    The basic kinds are assigned secrets, access keys and hexadecimal strings.
    """
    found = secrets.find_secrets(_read(spark, root, "documents"))
    basic = [r.kind for r in secrets.BASE_RULES]
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{k}") for k in basic]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *counts, _sha256(places(F.filter("spans", _of_kind(*basic)))).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document with the 50k byte-level vocabulary and decodes it again."""
    ranks = "byte_bpe_50k.tiktoken"
    decoded = bpe.decode_documents(bpe.encode_documents(_read(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", _sha256(F.col("ids")).alias("ids_sha256"),
                          _sha256(F.col("text_bytes")).alias("decoded_sha256"))


def train_quality(spark: SparkSession, root: str):
    """The weights of a quality classifier trained on the labelled documents that aren't held out."""
    labels = _read(spark, root, "labels").filter(~quality.held_out(F.col("doc_id")))
    sample = quality.sample_labelled(_read(spark, root, "documents"),
                                     labels.select("doc_id", F.col("quality").alias("label")))
    return quality.fit_quality(sample)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, train_quality(spark, root))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of up to 4096 tokens."""
    pieces = packing.pack_documents(_read(spark, root, "documents"), "word_bpe_49k.json", length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents into 16 shards whose row counts are at most one apart."""
    dealt = sharding.assign_shards(_read(spark, root, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def exact_text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of all those with the same text."""
    found = exact_dedup.exact_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """Removes strings of 100 bytes or more that stand earlier in the corpus."""
    found = run_length_index.drop_repeated_bytes(_read(spark, root, "documents"), window=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def repeated_word_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Removes sequences of 20 words or more that stand earlier in the corpus."""
    found = fm_index.drop_repeated_words(_read(spark, root, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups embeddings of one label whose cosine similarity is 0.93 or more."""
    found = embeddings.embedding_duplicates(_read(spark, root, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked, and by which rule."""
    judged = url_rules.judge_urls(_read(spark, root, "pages").select("page_id", "url"), spark.sql(URL_RULES))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
