"""A Merkle manifest of a dataset: one digest that vouches for every row.

Row digests are the leaves. The leaves of a group, in order, become parents of
up to eight children, and those parents of their own, until one is left; the
groups' roots are joined in the same way to the root of the dataset. A parent's
children are spread into one column per slot by conditional aggregates, so
concatenating the columns hashes the parent, and leaving out one column gives
the siblings of the child in it. With the siblings on its way up, a row can be
checked against the root alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.tables import small_side, stored

FANOUT = 8


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 in hex over the columns' values as text, each led by its length
    in bytes and a colon, so that no two rows read the same; null is ``-``."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


@dataclass
class Manifest:
    """``rows``: each row of the dataset as ``row``, with its ``tree`` and
    ``place`` there; ``levels``: the parents, lowest first, with their children
    as ``slots``; ``trees``: the root of each group and the way up from it."""

    rows: DataFrame
    levels: list[DataFrame]
    trees: DataFrame


def build_manifest(df: DataFrame, digest: str = "leaf", order: str = "doc_id", group: str = "lang") -> Manifest:
    """The manifest of a table whose rows have a hex ``digest``.

    Groups are ordered by their text in UTF-8 bytes, null first; rows of a group
    by ``order``, null first, and then by digest, so repeated rows, keys and
    nulls need no care. A table without rows has no trees. Columns beside the
    three are kept as they are.
    """
    # A null group sorts first and still joins like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = df.select(F.struct(*df.columns).alias("row"), tree.alias("tree"), F.col(digest).alias("digest"))
    rows = _placed(rows, f"row.{order}", "manifest-rows")
    levels, roots = _parents(rows)
    roots = roots.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("name")).alias("row"), "digest")
    roots = _placed(roots, "row.name", "manifest-trees")
    upper, root = _parents(roots)
    trees = _with_way_up(roots, upper).join(root.select("tree", F.col("digest").alias("root")), "tree")
    trees = trees.select(F.col("row.name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("way").alias("upper_way"))
    return Manifest(rows, levels, stored(trees, "manifest-roots"))


def _placed(rows: DataFrame, order: str, name: str) -> DataFrame:
    """``rows`` with ``place``, from 0 without gaps in each tree, and ``n``, the
    tree's number of rows. Rows are sorted over all tasks; what is summed up are
    the runs of a tree in each of them, not the rows."""
    ordered = rows.orderBy("tree", F.col(order).asc_nulls_first(), "digest")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), name)
    task = F.shiftright("at", 33)
    runs = ordered.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    runs = stored(runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n")), f"{name}-runs")
    placed = ordered.withColumn("task", task).join(small_side(runs), ["tree", "task"])
    return placed.select("tree", "row", "digest", (F.col("at") + F.col("shift")).alias("place"), "n")


def _parents(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents above ``nodes``, and the root of each tree."""
    nodes = nodes.select("tree", "place", "n", "digest")
    most = nodes.agg(F.max("n")).first()[0] or 0
    levels, roots = [], nodes.filter("n = 1")
    slot = F.col("place") % FANOUT
    while most > 1:
        most = -(-most // FANOUT)
        parent = [F.col("tree"), F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("n") / FANOUT).alias("n")]
        children = [F.max(F.when(slot == k, F.col("digest"))).alias(f"child_{k}") for k in range(FANOUT)]
        pivoted = nodes.filter("n > 1").groupBy(*parent).agg(*children)
        slots = F.array(*(f"child_{k}" for k in range(FANOUT)))
        level = pivoted.select("tree", "place", "n", slots.alias("slots"), F.sha2(F.array_join(slots, ""), 256).alias("digest"))
        levels.append(stored(level, "manifest-level"))
        nodes = levels[-1].drop("slots")
        roots = roots.union(nodes.filter("n = 1"))
    return levels, roots


def _siblings(slots: str | Column, slot: Column) -> Column:
    """The other children of a parent, those before and those after ``slot``."""
    before, after = F.slice(slots, F.lit(1), slot), F.slice(slots, slot + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _with_way_up(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` with ``way``: their siblings on every level up to the root of
    their tree. Ways are built from the top down and meet the nodes last."""
    none = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    if not levels:
        return nodes.withColumn("way", none)
    above = None
    for level in reversed(levels):
        parents = level.select("tree", "place", "slots")
        parents = parents.withColumn("way", none) if above is None else parents.join(above, ["tree", "place"], "left")
        parents = parents.withColumn("way", F.coalesce("way", none))
        children = [
            F.struct((F.col("place") * FANOUT + k).alias("place"), F.concat(F.array(_siblings("slots", F.lit(k))), "way").alias("way"))
            for k in range(FANOUT)
        ]
        above = parents.select("tree", F.inline(F.slice(F.array(*children), F.lit(1), F.size(F.array_compact("slots")))))
    lowest = parents.withColumnRenamed("place", "parent")
    placed = nodes.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(lowest, ["tree", "parent"], "left")
    own = F.concat(F.array(_siblings("slots", (F.col("place") % FANOUT).cast("int"))), "way")
    return placed.withColumn("way", F.when(F.col("n") > 1, own).otherwise(none)).drop("parent", "slots")


def check_rows(manifest: Manifest, found: str = "leaf") -> DataFrame:
    """The manifest's rows with ``subroot``, ``root``, ``proof``, ``folded_root``
    and ``verified``.

    ``proof`` holds the siblings of a row level by level up to the root, those
    ``before`` and those ``after`` it. ``folded_root`` is the root that follows
    from them and the digest in column ``found``, which may be that of a copy of
    the row; ``verified`` says whether it is the manifest's. Columns of the
    dataset with one of these names are replaced.
    """
    rows = _with_way_up(manifest.rows, manifest.levels).join(small_side(manifest.trees), "tree")
    proof = F.concat("way", "upper_way")
    fold = F.aggregate(proof, F.col(f"row.{found}"), lambda h, x: F.sha2(F.concat(x["before"], h, x["after"]), 256))
    own = ["subroot", "root", "proof", "folded_root", "verified"]
    kept = [F.col(f"row.{c}") for c in manifest.rows.schema["row"].dataType.names if c not in own]
    return rows.select(*kept, "subroot", "root", proof.alias("proof"), fold.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 in hex of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)
