"""Manifests of odd tables; every digest is also made with hashlib."""

import hashlib

from pyspark.sql import functions as F

from wholesail.llm.manifest import build_manifest, check_rows, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def checked(rows, spark):
    df = spark.createDataFrame(rows, "doc_id long, lang string, root string, copy string")
    df = df.withColumns({"leaf": row_digest("doc_id", "lang", "root"), "found": row_digest("doc_id", "lang", "copy")})
    return check_rows(build_manifest(df), "found").collect()


def test_null_and_repeated_keys(spark):
    rows = [(None, None, "é", "é"), (1, "b", "x", "x"), (1, "b", "x", "x"), (1, "b", "y", "z"), (2, "a", None, None)]
    found = checked(rows, spark)
    leaf = {r: sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in r[:3])) for r in rows}
    b = sha(*sorted(leaf[r] for r in rows if r[1] == "b"))
    root = sha(leaf[rows[0]], leaf[rows[4]], b)
    assert {r.root for r in found} == {root}
    assert sorted((r.doc_id or 0, r.copy or "", r.verified) for r in found) == [
        (0, "é", True), (1, "x", True), (1, "x", True), (1, "z", False), (2, "", True),
    ]


def test_one_row_and_none(spark):
    (only,) = checked([(5, "a", "t", "t")], spark)
    assert only.verified and only.proof == [] and only.root == only.subroot == only.leaf
    assert checked([], spark) == []


def test_runs_of_eight(spark):
    """65 rows fill a run of eight parents and begin another."""
    df = spark.range(65).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang")).withColumn("leaf", row_digest("doc_id"))
    nodes = [sha(f"{len(str(i))}:{i}") for i in range(65)]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    found = check_rows(build_manifest(df)).collect()
    assert len(found) == 65 and {(r.root, r.verified) for r in found} == {(nodes[0], True)}
