"""Loading the tables under their declared primary and foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.catalog import Warehouse
from wholesail.functions.text import any_null
from wholesail.operators.joins import if_few
from wholesail.operators.validate import key_groups, orphan_keys
from wholesail.sources.warehouse import one_row_per_key, typed

KEPT = "none"


def split_repeated(df: DataFrame, table: str, store: str) -> tuple[DataFrame, DataFrame]:
    """One row of each key, and the rows beyond it. The repeated keys are stored
    first; only their rows are grouped, the others stay where they are."""
    keys = list(schema.PRIMARY_KEYS[table])
    key_groups(df, keys).filter((F.col("n_rows") > 1) & ~any_null(*keys)).select(*keys).write.parquet(store)
    repeated = if_few(df.sparkSession.read.parquet(store))
    columns = schema.column_names(table)
    some = df.join(repeated, keys, "left_semi").select(*columns)
    first = one_row_per_key(some, table)
    return df.join(repeated, keys, "left_anti").select(*columns).unionByName(first), some.exceptAll(first)


def with_broken_key(rows: DataFrame, table: str, parents: Warehouse, store: str) -> DataFrame:
    """Adds ``broken``: the first relationship in which a row has no parent
    among ``parents``, or ``none``. A null key has no parent.

    Only key values without a parent are joined back, which are few. They are
    stored first, so that their number is known and the rows aren't shuffled."""
    found = []
    for i, fk in enumerate(fk for fk in schema.FOREIGN_KEYS if fk.child == table):
        orphan_keys({table: rows, fk.parent: parents[fk.parent]}, fk).select(*fk.columns).write.parquet(f"{store}/{i}")
        missing = if_few(rows.sparkSession.read.parquet(f"{store}/{i}")).withColumn(f"_missing{i}", F.lit(True))
        found.append((fk, missing))
    broken = []
    for i, (fk, missing) in enumerate(found):
        rows = rows.join(missing, list(fk.columns), "left")
        broken.append(F.when(F.col(f"_missing{i}") | any_null(*fk.columns), fk.name))
    return rows.select(*schema.column_names(table), F.coalesce(*broken, F.lit(KEPT)).alias("broken"))


def checked_rows(spark, dest: str, table: str) -> DataFrame:
    """One row of each key of ``table``, with the relationship it breaks."""
    return spark.read.schema(schema.struct_type(table).add("broken", "string")).parquet(f"{dest}/checked/{table}")


def kept_rows(spark, dest: str, table: str) -> DataFrame:
    """The rows of ``table`` that a load into ``dest`` kept."""
    return checked_rows(spark, dest, table).filter(F.col("broken") == KEPT).drop("broken")


def enforce_constraints(t: Warehouse, dest: str) -> DataFrame:
    """Load the eight tables into ``dest``, parents first, and set aside every
    row that breaks a key, with all rows that depend on it.

    Of rows sharing a primary key the smallest stays; the others go to
    ``duplicates/<table>``. ``checked/<table>`` holds the remaining rows in one
    folder for each broken relationship and one for the kept rows. Returns
    ``table_name, rows_read, duplicates, orphans, rows_kept``.
    """
    spark = t["orders"].sparkSession
    kept: Warehouse = {}
    counts = []
    for i, table in enumerate(schema.TABLES):
        given = typed(t[table], table)
        unique, duplicates = split_repeated(given, table, f"{dest}/repeated/{table}")
        duplicates.write.parquet(f"{dest}/duplicates/{table}")
        with_broken_key(unique, table, kept, f"{dest}/missing/{table}").write.partitionBy("broken").parquet(f"{dest}/checked/{table}")
        kept[table] = kept_rows(spark, dest, table)
        sizes = [
            spark.read.parquet(f"{dest}/duplicates/{table}").select(F.lit("duplicates").alias("part")),
            checked_rows(spark, dest, table).select(F.lit("unique").alias("part")),
            kept[table].select(F.lit("kept").alias("part")),
        ]
        n = {p: F.count_if(F.col("part") == p) for p in ("duplicates", "unique", "kept")}
        counts.append(
            reduce(DataFrame.unionByName, sizes).agg(
                F.lit(i).alias("place"),
                F.lit(schema.upper_name(table)).alias("table_name"),
                (n["duplicates"] + n["unique"]).alias("rows_read"),
                n["duplicates"].alias("duplicates"),
                (n["unique"] - n["kept"]).alias("orphans"),
                n["kept"].alias("rows_kept"),
            )
        )
    return reduce(DataFrame.unionByName, counts).orderBy("place").drop("place")
