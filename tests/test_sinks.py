"""Sinks and loads: exact round trips and layout properties, on the odd
tables (nulls, repeated rows, repeated keys, blanks, quotes)."""

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from wholesail import schema
from wholesail.catalog import read_warehouse
from wholesail.operators.compare import compare_results
from wholesail.sources import answers, layouts, text_formats


@pytest.fixture(scope="module")
def odd(spark):
    return read_warehouse(spark, os.path.join(data_root(), "odd"))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="sink-test-")


def _text_nulls_as_empty(row, table):
    return tuple(
        ("" if v is None and c.is_text else v) for v, c in zip(row, schema.COLUMNS[table])
    )


def test_delimited_line_format(spark):
    row = (7, 1, 2, 3, Decimal("5.00"), Decimal("1.50"), Decimal("0.05"), Decimal("0.00"), "N", "O",
           None, None, None, " x ", None, "a'b, c")
    import datetime as dt
    row = row[:10] + (dt.date(1996, 1, 2),) + row[11:]
    df = spark.createDataFrame([row], schema.struct_type("lineitem"))
    line = text_formats.delimited_lines(df, "lineitem").first().line
    assert line == "7|1|2|3|5|1.50|0.05|0.00|N|O|1996-01-02||| x ||a'b, c|"


def test_split_columns(spark, odd):
    path = layouts.split_columns(odd["part"], "part", scratch() + "/cols")
    cells = spark.read.parquet(path)
    assert cells.count() == odd["part"].count() * 8
    folders = [f for f in os.listdir(path) if not f.startswith(("_", "."))]
    assert sorted(folders) == sorted(f"column_name={c.name}" for c in schema.COLUMNS["part"][1:])
    one = odd["part"].filter(F.col("p_retailprice").isNotNull()).first()
    got = {r.column_name: r.column_value for r in cells.filter(F.col("p_partkey") == one.p_partkey).collect()}
    assert got["p_retailprice"] == f"{one.p_retailprice:.2f}" and got["p_size"] == str(one.p_size)


def test_column_tables_join_without_a_shuffle(spark, odd):
    stored = layouts.write_column_tables(odd["part"], "part", scratch() + "/column_tables", buckets=4)
    columns = ["p_size", "p_comment", "p_brand"]
    joined = layouts.join_columns(stored, "part", columns)
    assert Counter(tuple(r) for r in joined.collect()) == Counter(tuple(r) for r in odd["part"].select("p_partkey", *columns).collect())
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_clustered_layout(spark, odd):
    stored = layouts.write_clustered(odd["lineitem"], scratch() + "/clustered", buckets=4)
    assert Counter(tuple(r) for r in stored.select(*schema.column_names("lineitem")).collect()) == Counter(
        tuple(r) for r in odd["lineitem"].collect()
    )
    marked = stored.select(
        F.input_file_name().alias("file"), "l_orderkey", "l_shipdate",
        F.monotonically_increasing_id().alias("pos"),
    )
    assert marked.groupBy("l_orderkey").agg(F.count_distinct("file").alias("n")).filter("n > 1").count() == 0
    prev = F.lag("l_shipdate").over(Window.partitionBy("file").orderBy("pos"))
    assert marked.withColumn("prev", prev).filter(F.col("prev") > F.col("l_shipdate")).count() == 0


def scratch_root(paths):
    return os.path.dirname(os.path.dirname(paths["orders"]))


def test_answer_file_round_trip(spark, odd):
    from wholesail.plans import queries

    result = queries.returned_item_reporting(odd)
    path = answers.write_answer(result, None, scratch() + "/q10", parts=2)
    back = answers.read_answer(spark, path, result.schema)
    assert back.count() == result.count()
    verdicts = compare_results(result, back.drop("position"), key=["c_custkey"])
    assert verdicts.filter(~F.col("verdict").isin("equal", "accepted")).count() == 0
    assert [r.c_custkey for r in back.collect()] == [r.c_custkey for r in result.collect()]
