"""The operators of this subpackage as jobs over a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.llm.bpe import decode_tokens, encode_texts
from wholesail.llm.decontaminate import benchmark_hits
from wholesail.llm.jaccard import jaccard_components
from wholesail.llm.mixing import mix_sources
from wholesail.llm.repetition import quality_rules
from wholesail.llm.sharding import shard_by_bytes
from wholesail.llm.tables import read, small_side, stored, words_in
from wholesail.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores
from wholesail.llm.urls import url_verdicts
from wholesail.llm.warc import archived_pages


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 80 percent."""
    return jaccard_components(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition, symbol and length measures of documents, and the verdict."""
    found = quality_rules(read(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text")


def held_out(doc_id) -> Column:
    """One document in five is never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    texts = read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic")
    return fit_toxicity(texts.filter(~held_out(F.col("id"))), labels.filter(~held_out(F.col("id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    model = document_toxicity_model(spark, folder)
    scored = toxicity_scores(read(spark, folder, "documents").select("doc_id", "text"), model, score_column="score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", words_in("text").alias("size"))
    docs = stored(docs, "document-sizes")
    mix, sources = mix_sources(docs)
    taken = mix.groupBy(F.col("id").alias("doc_id")).agg(F.sum("taken").alias("taken"), F.count("*").alias("copies"))
    sources = sources.select(F.col("source").alias("known"), "source_size", "target")
    return (
        docs.join(small_side(sources), F.col("source").eqNullSafe(F.col("known")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("copies", F.lit(0)).alias("copies"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in 24 shards of equal bytes."""
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
    )
    dealt = shard_by_bytes(stored(docs, "document-bytes"), "text_sha256", "doc_id", "size")
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_verdicts(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back from them."""
    return archived_pages(spark, read(spark, folder, "pages"))


def tokenizer_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file, by default from the folder in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to tokens and decoded again, as digests."""
    return token_digests(read(spark, folder, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame) -> DataFrame:
    ranks = tokenizer_ranks()
    encoded = encode_texts(docs, ranks).select("doc_id", "tokens")
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in passages of benchmark items."""
    hits = benchmark_hits(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
