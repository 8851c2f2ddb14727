"""Operators keep columns of the input that are named like their own."""

import os

from pyspark.sql import functions as F

from wholesail.llm import bpe, chat, mixing, queries, sharding

NAMES = ["run", "key_a", "key_b", "text_no", "copy", "place", "row", "size"]


def test_columns_of_the_input_stay(spark):
    texts = ["one two", "three " * 9000, None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    df = df.withColumns({n: F.lit(777) for n in NAMES}).withColumn("n", F.octet_length(F.coalesce("text", F.lit(""))) + 8)
    dealt = sharding.shard_by_bytes(df.withColumn("shard", F.lit(5)), "text", "doc_id", "n", shards=2)
    assert all(r[n] == 777 for r in dealt.collect() for n in NAMES) and dealt.columns.count("shard") == 1
    tokens = bpe.encode_texts(df, queries.tokenizer_ranks())
    assert tokens.count() == 4 and all(r[n] == 777 for r in tokens.collect() for n in NAMES)
    docs = df.withColumns({"shard": F.lit(777), "words": F.lit(2).cast("long")}).filter("doc_id < 2")
    mix = spark.createDataFrame([(0, 2, 1, 3), (1, 1, 0, 4)], "id long, taken long, shard int, place long")
    mixed = mixing.mixed_documents(docs, mix, size_column="words").collect()
    assert sorted((r.doc_id, r.text, r.shard, r.place) for r in mixed) == [(0, "one two", 777, 777), (1, "three", 777, 777)]


def test_answers_in_a_ring_are_on_no_path(spark):
    """Messages 1 and 2 answer each other and 3 answers them; 4 and 5 are a chat."""
    rows = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, None), (1, 5, 4)]
    paths = chat.tree_paths(spark.createDataFrame(rows, "tree long, id long, parent long"))
    assert sorted((r.leaf, r.id, r.up) for r in paths.collect()) == [(5, 4, 1), (5, 5, 0)]
