"""Loading the eight tables into a warehouse folder or a JDBC database.

A load writes every table in its declared column types, parents before
children, keeping one row per declared primary key. Nothing is deleted: each
load writes fresh folders, with a record for every finished table, and then
appends one commit record naming them all, which replaces the previous contents
for every reader of the load log.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wholesail import schema
from wholesail.catalog import Warehouse
from wholesail.functions.text import any_null


def typed(df: DataFrame, table: str) -> DataFrame:
    """The table's columns, cast to their declared types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in schema.COLUMNS[table]])


def one_row_per_key(df: DataFrame, table: str) -> DataFrame:
    """Keeps one row of every primary-key value; rows with a null key column
    pass unchecked.

    The kept row is the smallest by its other columns, taken as an
    aggregation so that heavily repeated keys combine map-side."""
    keys = list(schema.PRIMARY_KEYS[table])
    rest = [c for c in schema.column_names(table) if c not in keys]
    nulls = any_null(*keys)
    keyed = (
        df.filter(~nulls)
        .groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias("_kept"))
        .select(*keys, "_kept.*")
    )
    return keyed.unionByName(df.filter(nulls).select(*keys, *rest)).select(*schema.column_names(table))


def load_log(dest: str) -> str:
    return f"{dest}/_loads"


def table_log(dest: str) -> str:
    return f"{dest}/_tables"


def _records(spark: SparkSession, log: str) -> list[dict]:
    """The records of a log: a few short lines for each load."""
    try:
        return [json.loads(r.value) for r in spark.read.text(log).collect()]
    except AnalysisException:
        return []


def _append(spark: SparkSession, log: str, record: dict) -> None:
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("append").text(log)


REPORT = "table_name string, rows_read bigint, rows_loaded bigint, duplicates_skipped bigint"


def load_warehouse(t: Warehouse, dest: str, name: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Load the eight tables into ``dest``; returns the per-table report
    ``table_name, rows_read, rows_loaded, duplicates_skipped`` and the
    folders written.

    Each finished table gets a record of its own. A load that was stopped goes
    on when it is called again with the same ``name`` and the same tables: it
    writes only those without a record. Readers see none of its tables before all
    are there."""
    spark = t["orders"].sparkSession
    name = name or uuid.uuid4().hex
    done = {r["table"]: r for r in _records(spark, table_log(dest)) if r["load"] == name}
    for table in schema.TABLES:
        if table in done:
            continue
        # What a stopped attempt left behind is in another folder.
        path = f"{dest}/{table}/{uuid.uuid4().hex}"
        typed(one_row_per_key(t[table], table), table).write.mode("errorifexists").parquet(path)
        done[table] = {
            "load": name, "table": table, "path": path,
            "read": t[table].count(), "loaded": spark.read.schema(schema.struct_type(table)).parquet(path).count(),
        }
        _append(spark, table_log(dest), done[table])
    paths = {table: done[table]["path"] for table in schema.TABLES}
    if all(r.get("load") != name for r in _records(spark, load_log(dest))):
        tag = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{name}"
        _append(spark, load_log(dest), {"loaded": tag, "load": name, "tables": paths})
    counts = [(schema.upper_name(n), done[n]["read"], done[n]["loaded"], done[n]["read"] - done[n]["loaded"]) for n in schema.TABLES]
    return spark.createDataFrame(counts, REPORT).coalesce(1), paths


def loaded_tables(spark: SparkSession, dest: str) -> Warehouse:
    """The tables of the newest load in ``dest``."""
    records = _records(spark, load_log(dest))
    if not records:
        raise FileNotFoundError(dest)
    newest = max(records, key=lambda r: r["loaded"])
    return {t: spark.read.schema(schema.struct_type(t)).parquet(p) for t, p in newest["tables"].items()}


_JDBC_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DateType: "DATE"}


def jdbc_column_types(table: str) -> str:
    """Declared column types in the SQL spelling ``createTableColumnTypes``
    takes."""
    out = []
    for c in schema.COLUMNS[table]:
        if isinstance(c.dtype, T.StringType):
            sql = f"VARCHAR({c.max_length})"
        elif isinstance(c.dtype, T.DecimalType):
            sql = f"DECIMAL({c.dtype.precision},{c.dtype.scale})"
        else:
            sql = _JDBC_TYPES[type(c.dtype)]
        out.append(f"{c.name} {sql}")
    return ", ".join(out)


def write_jdbc(t: Warehouse, url: str, properties: dict, batch_size: int = 10000) -> DataFrame:
    """Write the eight tables (load them with :func:`one_row_per_key` first)
    into a database, parents first, each table created with its declared
    types and written in batches; returns ``table_name, row_count`` as
    counted in the database."""
    spark = t["orders"].sparkSession
    for table in schema.TABLES:
        (
            typed(t[table], table)
            .write.option("createTableColumnTypes", jdbc_column_types(table))
            .option("batchsize", batch_size)
            .jdbc(url, table, mode="overwrite", properties=properties)
        )
    counts = [
        spark.read.jdbc(url, f"(SELECT COUNT(*) AS row_count FROM {table}) counted", properties=properties)
        .select(F.lit(i).alias("k"), F.lit(schema.upper_name(table)).alias("table_name"),
                F.col("row_count").cast("bigint"))
        for i, table in enumerate(schema.TABLES)
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("k").drop("k")
