"""Column statistics, loads under constraints and from text files, staged
arrivals and the pricing summary's history. All rows are made up for the tests."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tests.conftest import data_root
from wholesail import schema
from wholesail.catalog import fresh_folder, read_warehouse
from wholesail.operators.constraints import enforce_constraints, kept_rows
from wholesail.operators.pricing_history import track_pricing_summary
from wholesail.operators.statistics import column_statistics
from wholesail.sources.table_files import load_table_files
from wholesail.sources.warehouse import load_log, load_warehouse, loaded_tables, table_log

LINES = "file_name string, line_no int, line string"


def table(spark, name, *rows):
    """Rows of a table; columns that a row doesn't name are null."""
    columns = schema.column_names(name)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema.struct_type(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_statistics(spark, folder):
    folder = os.path.join(data_root(), folder)
    found = {(r.table_name, r.column_name): r for r in column_statistics(read_warehouse(spark, folder)).collect()}
    assert len(found) == sum(len(c) for c in schema.COLUMNS.values())
    con = duckdb_over(folder)
    for name in schema.TABLES:
        for c in schema.column_names(name):
            n, nulls, different, low, high = con.execute(
                f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), min({c})::VARCHAR, max({c})::VARCHAR FROM wh_{name}"
            ).fetchall()[0]
            r = found[name.upper(), c]
            assert (r.row_count, r.null_count, r.min_value, r.max_value) == (n, nulls, low, high), c
            assert abs(r.distinct_values - different) <= 0.05 * different, c


def test_column_statistics_of_an_empty_table_and_the_empty_text(spark, sf001):
    t = read_warehouse(spark, sf001)
    t["region"] = table(spark, "region", {"r_regionkey": 1, "r_name": ""}, {"r_regionkey": 2, "r_name": "a"})
    t["part"] = t["part"].limit(0)
    found = {r.column_name: r[2:] for r in column_statistics(t).collect()}
    assert found["r_name"] == (2, 0, 2.0, "", "a")
    assert found["r_comment"] == (2, 2, 0.0, None, None)
    assert found["p_size"] == (0, 0, 0.0, None, None)


def test_constraints_reject_dependent_rows(spark):
    t = {
        "region": table(spark, "region", {"r_regionkey": 1}),
        "nation": table(spark, "nation", {"n_nationkey": 1, "n_regionkey": 1}, {"n_nationkey": 2, "n_regionkey": 9}),
        "supplier": table(spark, "supplier", {"s_suppkey": 1, "s_nationkey": 1}, {"s_suppkey": 2, "s_nationkey": None}),
        "part": table(spark, "part", {"p_partkey": 1}, {"p_partkey": 1}, {"p_partkey": 1, "p_name": "other"}),
        "partsupp": table(spark, "partsupp", {"ps_partkey": 1, "ps_suppkey": 1}, {"ps_partkey": 1, "ps_suppkey": 2}),
        "customer": table(spark, "customer", {"c_custkey": 1, "c_nationkey": 1}, {"c_custkey": 2, "c_nationkey": 2}),
        "orders": table(spark, "orders", {"o_orderkey": 1, "o_custkey": 1}, {"o_orderkey": 2, "o_custkey": 2}),
        "lineitem": table(
            spark, "lineitem",
            {"l_orderkey": 1, "l_linenumber": 1, "l_partkey": 1, "l_suppkey": 1},
            {"l_orderkey": 1, "l_linenumber": 1, "l_partkey": 1, "l_suppkey": 1},
            {"l_orderkey": 1, "l_linenumber": 2, "l_partkey": 1, "l_suppkey": 2},  # its offer has no supplier
            {"l_orderkey": 2, "l_linenumber": 1, "l_partkey": 1, "l_suppkey": 2},  # breaks both, counts once
        ),
    }
    dest = fresh_folder(spark, "constraints")
    assert [tuple(r) for r in enforce_constraints(t, dest).collect()] == [
        ("REGION", 1, 0, 0, 1), ("NATION", 2, 0, 1, 1), ("SUPPLIER", 2, 0, 1, 1), ("PART", 3, 2, 0, 1),
        ("PARTSUPP", 2, 0, 1, 1), ("CUSTOMER", 2, 0, 1, 1), ("ORDERS", 2, 0, 1, 1), ("LINEITEM", 4, 1, 2, 1),
    ]
    assert spark.read.parquet(f"{dest}/duplicates/part").count() == 2
    broken = {(r.l_orderkey, r.l_linenumber): r.broken for r in spark.read.parquet(f"{dest}/checked/lineitem").collect()}
    assert broken == {
        (1, 1): "none", (1, 2): "wh_lineitem.l_partkey,l_suppkey", (2, 1): "wh_lineitem.l_orderkey",
    }
    again = enforce_constraints({n: kept_rows(spark, dest, n) for n in schema.TABLES}, fresh_folder(spark, "constraints"))
    assert again.filter("duplicates + orphans > 0").count() == 0


def test_table_files_set_bad_lines_aside(spark):
    region = "INSERT INTO REGION (R_REGIONKEY, R_NAME, R_COMMENT) VALUES "
    offer = "1|2|30|4.50| kept, as 'is' |"
    rows = [
        ("region.tbl.1", 1, region + "(1, 'IT''S', NULL);"),
        ("region.tbl.1", 2, region + "(NULL, 'NO KEY', NULL);"),
        ("partsupp.tbl.1", 1, offer), ("partsupp.tbl.1", 1, offer), ("partsupp.tbl.2", 1, "1|3|30|4.50||"),
        ("partsupp.tbl.2", 2, "1|3|30|4.50|"), ("partsupp.tbl.2", 3, ""), ("partsupp.tbl.2", 4, None),
        ("partsupp.tbl.2", 5, "x|3|30|4.50||"), ("partsupp.tbl.2", 6, "1|3||4.50||"), ("notes.txt", 1, "hello"),
    ]
    dest = fresh_folder(spark, "table_files")
    found = {r.table_name: tuple(r)[1:] for r in load_table_files(spark.createDataFrame(rows, LINES), dest).collect()}
    assert found == {t.upper(): (0, 0, 0, 0) for t in schema.TABLES} | {"REGION": (2, 1, 0, 1), "PARTSUPP": (8, 5, 1, 2)}
    tables = loaded_tables(spark, f"{dest}/tables")
    assert [tuple(r) for r in tables["region"].collect()] == [(1, "IT'S", None)]
    assert {r.ps_comment for r in tables["partsupp"].collect()} == {" kept, as 'is' ", ""}
    problems = {(r.file_name, r.line_no): r.problem for r in spark.read.parquet(f"{dest}/quarantine").collect()}
    assert len(problems) == 7 and problems["notes.txt", 1] == "unknown file name"
    assert problems["region.tbl.1", 2] == "bad r_regionkey" and problems["partsupp.tbl.2", 6] == "bad ps_availqty"


ORDER = "{}|7|O|100.50|1996-01-02|1-URGENT|Clerk#000000001|0|new|"
LINE = "{}|5|3|{}|{}|200.00|0.05|0.02|N|O|{}|1996-02-10|1996-02-20|NONE|MAIL||"


def test_a_stopped_load_goes_on(spark, sf001):
    t = read_warehouse(spark, sf001)
    dest = fresh_folder(spark, "stopped_load")
    broken = t["part"].withColumn("p_name", F.raise_error(F.lit("made up: the disk is full")).cast("string"))
    with pytest.raises(Exception, match="the disk is full"):
        load_warehouse(t | {"part": broken}, dest, "nightly")
    with pytest.raises(FileNotFoundError):
        loaded_tables(spark, dest)
    finished = {r["table"]: r["path"] for r in map(json.loads, (r.value for r in spark.read.text(table_log(dest)).collect()))}
    assert list(schema.TABLES[:3]) == sorted(finished, key=schema.TABLES.index)

    # Empty tables in place of the finished three show that these aren't read again.
    rest = t | {n: t[n].limit(0) for n in finished}
    report, paths = load_warehouse(rest, dest, "nightly")
    assert finished.items() <= paths.items()
    assert {r.table_name: r.rows_read for r in report.collect()} == {n.upper(): t[n].count() for n in schema.TABLES}
    again, same = load_warehouse(rest, dest, "nightly")
    assert same == paths and again.collect() == report.collect()
    assert spark.read.text(load_log(dest)).count() == 1
    assert loaded_tables(spark, dest)["region"].count() == t["region"].count()


def test_rows_without_a_repeated_key_are_not_shuffled(spark, tmp_path, monkeypatch):
    """Beside the orders themselves, only the few repeated keys are joined."""
    from wholesail.operators.constraints import split_repeated

    monkeypatch.setitem(schema.PRIMARY_KEYS, "region", ["r_regionkey"])
    rows = [(1, "A", "x"), (1, "A", "y"), (2, "B", "z"), (None, "C", "z"), (None, "C", "z")]
    df = spark.createDataFrame(rows, schema.struct_type("region"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unique, beyond = split_repeated(df, "region", f"{tmp_path}/repeated")
        assert "SortMergeJoin" not in unique._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, unique.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)
    assert [tuple(r) for r in beyond.collect()] == [rows[1]]
