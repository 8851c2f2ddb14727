"""Mixing sources to target weights.

Documents of a source are dealt into blocks by a hash. A source's target says
how often each of its blocks is drawn: every block once for each full pass,
then blocks in a random order until the words are reached; the last block is
taken up to the very word. A splitting tree shares the draws among the output
shards: each node splits the counts that it has of every source between its two
halves, as drawing without replacement would, until each shard knows how many
blocks of each source it gets. Shards then take disjoint runs of the permuted
draws, and rows are shuffled within their shard.

All randomness is hashing, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.tables import small_side, stored

# A source has a block for so many words, within these limits.
BLOCK_WORDS = 100_000
MAX_BLOCKS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source, source_size`` with ``source_no, weight`` and ``target``.

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes by them. No target exceeds ``most`` (at least 1)
    times its source's size; what is over goes to the others by weight.
    There is a row per source, so ranking them in one task is cheap.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("source_no", F.row_number().over(order) - 1)
    ranked = stored(ranked.withColumn("weight", turn[F.col("source_no") % len(weights)]), "mix-sources")
    cap = F.col("source_size") * most
    total, share = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    per_weight = (total or 0) / (share or 1)
    while True:
        full = cap <= F.col("weight") * per_weight
        used, left = ranked.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        raised = (total - used) / left if left else per_weight
        if raised <= per_weight * (1 + 1e-12):
            return ranked.withColumn("target", F.least(cap, F.col("weight") * per_weight))
        per_weight = raised


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", size_column: str = "size",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, shards: int = 8, seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """``(mix, sources)``: a row for each time that the mix takes a document
    (``id, copy, taken, shard, place``), and the sources with their targets.

    ``taken`` is the number of words to take from the document's start: all of
    them, but for the last document of a source. Rows of a shard are read in
    the order of ``place``. ``shards`` is a power of two. Null sources are a
    source of their own; documents without words are never taken; repeated
    rows count as documents of their own. An empty table gives an empty mix.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size")
    )
    sources = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    sources = stored(sources, "mix-targets")
    blocks = F.least(F.lit(MAX_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS))
    known = sources.select(F.col("source").alias("known"), "source_no", blocks.alias("blocks"))
    placed = (
        docs.filter("size > 0")
        .join(small_side(known), F.col("source").eqNullSafe(F.col("known")))
        .select("id", "size", "source_no", F.pmod(_random(seed, "id"), F.col("blocks")).alias("block"))
    )
    draws = _draws(placed, sources, seed)
    draws = stored(_dealt(draws, shards, seed), "mix-draws")
    taken = placed.join(small_side(draws), ["source_no", "block"])
    # Only the last block of each source is counted word by word.
    order = Window.partitionBy("source_no", "copy", "block").orderBy(_random(seed, "copy", "id"), "id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = taken.filter("part is not null").withColumn(
        "taken", F.least("size", F.col("part") - F.coalesce(before, F.lit(0)))
    )
    mix = taken.filter("part is null").withColumn("taken", F.col("size")).unionByName(last.filter("taken > 0"))
    return mix.select("id", "copy", "taken", "shard", _random(seed, "shard", "copy", "id").alias("place")), sources


def _random(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _draws(placed: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``source_no, copy, block, part``: blocks to take; ``part`` is the number
    of words wanted from a source's last block, else null."""
    passes = F.floor(F.col("target") / F.col("source_size"))
    wanted = sources.filter("source_size > 0").select(
        "source_no", passes.alias("passes"), F.round(F.col("target") - passes * F.col("source_size")).cast("long").alias("rest")
    )
    sizes = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words")).join(wanted, "source_no")
    order = Window.partitionBy("source_no").orderBy(_random(seed, "passes", "block"), "block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = stored(sizes.withColumn("left", F.col("rest") - before), "mix-blocks")
    whole = sizes.filter("passes > 0").select(
        "source_no", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int") - 1)).alias("copy"), "block", F.lit(None).cast("long").alias("part")
    )
    rest = sizes.filter("left > 0").select(
        "source_no", F.col("passes").cast("int").alias("copy"), "block", F.when(F.col("left") < F.col("words"), F.col("left")).alias("part")
    )
    return whole.union(rest)


def _dealt(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draws`` with the shard of each, by the splitting tree."""
    own = Window.partitionBy("source_no")
    draws = stored(
        draws.withColumn("turn", F.row_number().over(own.orderBy(_random(seed, "copy", "block"), "copy", "block"))), "mix-permuted"
    )
    quotas = draws.groupBy("source_no").count().select(F.lit(0).alias("node"), "source_no", F.col("count").cast("int").alias("quota"))
    level = 1
    while level < shards:
        node = Window.partitionBy("node")
        drawn = quotas.select("node", "source_no", F.explode(F.sequence(F.lit(1), F.col("quota"))).alias("i"))
        rank = F.row_number().over(node.orderBy(_random(seed + level, "node", "source_no", "i"), "source_no", "i"))
        right = (rank * 2 > F.count("*").over(node) + F.col("node") % 2).cast("int")
        quotas = (
            drawn.withColumn("half", right)
            .groupBy((F.col("node") * 2 + F.col("half")).alias("node"), "source_no")
            .agg(F.count("*").cast("int").alias("quota"))
        )
        level *= 2
    runs = quotas.withColumn("upto", F.sum("quota").over(own.orderBy("node")).cast("int"))
    turns = runs.select(
        "source_no", F.col("node").alias("shard"), F.explode(F.sequence(F.col("upto") - F.col("quota") + 1, "upto")).alias("turn")
    )
    return draws.join(turns, ["source_no", "turn"]).select("source_no", "copy", "block", "part", "shard")


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to its ``n``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"([ \t-\r]*[^ \t-\r]+)")), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text", size_column: str = "size") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, shuffled within
    shards. A document that is taken in part keeps only its first words."""
    # The documents' columns are kept apart, as they may be named like the mix's.
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(mix, F.col(f"row.{id_column}") == F.col("id"))
    rows = rows.repartition("shard", F.pmod("place", F.lit(64))).sortWithinPartitions("shard", "place")
    text = F.col(f"row.{text_column}")
    cut = F.when(F.col("taken") < F.col(f"row.{size_column}"), first_words(text, F.col("taken"))).otherwise(text)
    return rows.select(*(cut.alias(c) if c == text_column else F.col(f"row.{c}") for c in docs.columns))
