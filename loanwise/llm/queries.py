"""Jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.llm import html_text, lexical_search, mixing, neighbours, ngram_join, packing, pii, sharding, tokens, top_k, toxicity, warc
from loanwise.session import new_workspace


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of near equal bytes."""
    placed = sharding.shard_records(_table(spark, base_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the common kinds."""
    common = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    spans = F.col("spans")
    found = pii.find_pii(_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in common),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        listed(spans).alias("spans"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the sources of all documents by the weights 3, 1 and 2 to one and a half times their words."""
    mix = mixing.mix_sources(_table(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of 2048 as possible."""
    pieces = tokens.token_pieces(_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"), length=2048)
    digests = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack_pieces(digests, capacity=2048)


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from two thirds of the labels and marking the rest as held out."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    machine = toxicity.train(documents, labels.where(~_held_out()))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), machine, name="score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share at least three quarters of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, base_dir, "documents"), percent=75)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, each distinct payload once, and read the archives back."""
    warc.register(spark)
    folder = new_workspace(spark, "web-archive")
    records = warc.page_records(_table(spark, base_dir, "pages"), date="2026-01-01T00:00:00Z")
    records.write.format("warc").mode("append").save(folder)
    page = r"^<urn:page:(.*)>$"
    return spark.read.format("warc").load(folder).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"))


def extract_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all web pages."""
    found = html_text.main_text(_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def search_vectors_exactly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best of all vectors for every fiftieth one, by integer inner product."""
    vectors = _table(spark, base_dir, "embeddings")
    return top_k.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def search_vectors_by_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one, found by a neighbour graph."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.approximate_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def rank_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, word by word."""
    return lexical_search.ranked_search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=10)
