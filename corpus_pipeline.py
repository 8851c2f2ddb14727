"""From raw documents to a tokenised training corpus, in five stages.

Each stage takes the documents that the one before kept and returns a table
with the same columns; the last returns tokens. ``run`` writes every stage's
result to the session's shared folder and goes on from there, so a lost
executor or a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.llm.bpe import decode_tokens, encode_texts
from wholesail.llm.jaccard import jaccard_components
from wholesail.llm.mixing import mix_sources, mixed_documents
from wholesail.llm.queries import held_out, tokenizer_ranks
from wholesail.llm.repetition import quality_rules
from wholesail.llm.tables import read, small_side, stored, words_in
from wholesail.llm.toxicity import fit_toxicity, toxicity_scores


def _aside(docs: DataFrame, *own: Column) -> DataFrame:
    """``docs`` as its text, ``own`` columns and all the rest in one column, so
    that names of the documents can't clash with those of an operator."""
    rest = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    return docs.select(rest.alias("rest"), "text", *own)


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col(f"rest.{c}") for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``rest``, ``text`` and ``row_no``, a number that no two rows share and
    that follows ``doc_id``. It is ``doc_id`` itself unless some are null or
    repeated; then rows are numbered by ``doc_id``, null last, and stored."""
    unclear = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if unclear.isEmpty():
        return _aside(docs, F.col("doc_id").cast("long").alias("row_no"))
    rows = docs.orderBy(F.col("doc_id").asc_nulls_last())
    return stored(_aside(rows, F.monotonically_increasing_id().alias("row_no")), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half for toxicity. Texts are scored whole;
    null and empty ones score like a text without any toxic term and stay."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").filter(~held_out(F.col("id")))
    labels = read(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), "toxic").filter(~held_out(F.col("id")))
    scored = toxicity_scores(_aside(docs), fit_toxicity(texts, labels))
    return _back(scored.filter("toxicity < 0.5"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and symbols, judged by
    their whole text. Null and empty texts have too few words and go."""
    return _back(quality_rules(_aside(docs)).filter("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.
    Of a repeated row with words, one stays; rows without words all stay."""
    rows = _numbered(docs)
    groups = jaccard_components(rows, "row_no")
    others = stored(groups.filter("component_id <> row_no").select("row_no"), "near-duplicates")
    return _back(rows.join(small_side(others), "row_no", "left_anti"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled. Repeated
    rows count as documents of their own; documents without words are left out."""
    rows = _numbered(docs).withColumn("size", words_in("text"))
    sizes = stored(rows.select("row_no", F.col("rest.source").alias("source"), "size"), "mix-sizes")
    mix, _ = mix_sources(sizes, "row_no")
    mixed = _back(mixed_documents(rows, stored(mix, "mix"), "row_no"), docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, lang, n_tokens, tokens``, and whether decoding the
    tokens gives back the text. Null and empty texts have no tokens; long ones are
    encoded whole."""
    ranks = tokenizer_ranks()
    # Stored in between, as tasks that encode and decode need two Python workers each.
    tokens = stored(encode_texts(docs.select("doc_id", "source", "lang", "text"), ranks), "encoded-texts")
    both = decode_tokens(tokens, ranks)
    return both.select(
        "doc_id", "source", "lang", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
