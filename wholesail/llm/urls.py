"""URL rules by a blocked Bloom filter and an exact join.

A rule names a host and the beginning of a path, and holds for the host's
subdomains. Every canonical rule that could fit an address, its host endings
combined with its path beginnings, is looked up in a Bloom filter whose bits
lie in one block per key. Only what passes goes to the exact hash join with the
rules, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tables import small_side, stored

WORDS = 4  # 64-bit words of a block; a key sets one bit in each
KEYS_PER_BLOCK = 20  # about 13 bits a key


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host (A-Z only) and path; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _bits(key: str) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(64)).cast("int") for seed in range(1, WORDS + 1)]


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter as a table: ``block`` and its words. ``keys`` has ``key``."""
    words = [F.bit_or(_bit(b)).alias(f"word_{i}") for i, b in enumerate(_bits("key"))]
    return keys.groupBy(_block(blocks)).agg(*words)


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")


def url_verdicts(df: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``df`` with ``host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` (from its first slash) and ``verdict``.
    The longest rule that fits wins. An address that no rule fits isn't
    listed and gets a null rule and the verdict ``otherwise``, and so do null
    addresses. Of rules given twice, the alphabetically last verdict holds.
    Columns of ``df`` with the name of a result column are replaced.
    """
    keep = [c for c in df.columns if c not in {"host", "path", "rule", "verdict"}]
    host, path = host_and_path(F.col(url_column))
    df = df.withColumn("host", host).withColumn("path", path).select(*keep, "host", "path")
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"), F.max(F.char_length("path")).alias("length"))
    listed = stored(listed, "url-rules")
    lengths = sorted(r.length for r in listed.select("length").distinct().collect())  # at most the longest path
    blocks = listed.count() // KEYS_PER_BLOCK + 1
    bloom = stored(bloom_blocks(listed.select("key"), blocks), "url-filter")

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(
        F.array(*(F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths) or [F.lit(None).cast("string")]),
        lambda p: p.isNotNull(),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(begins, lambda p: F.concat(h, p))))
    seen = df.select("host", "path").distinct()
    asked = seen.select("host", "path", F.explode(keys).alias("key")).withColumn("block", _block(blocks))
    passes = [F.col(f"word_{i}").bitwiseAND(_bit(b)) != 0 for i, b in enumerate(_bits("key"))]
    possible = asked.join(small_side(bloom), "block")
    for one in passes:
        possible = possible.filter(one)
    best = F.max(F.struct(F.char_length("key"), F.col("key").alias("rule"), "verdict"))
    found = (
        possible.join(small_side(listed.select("key", "verdict")), "key")
        .groupBy("host", "path").agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return df.join(found, ["host", "path"], "left").select(
        *keep, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
