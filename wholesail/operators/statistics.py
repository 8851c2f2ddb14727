"""Statistics of every column, for planning joins and spotting odd values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.catalog import Warehouse

# 2^14 buckets keep the standard error of a distinct count below 1%, in a few
# kilobytes a column at any number of rows.
SKETCH_BITS = 14


def table_statistics(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``table``, from a single pass over it."""
    aggs, cells = [F.count("*").alias("row_count")], []
    for i, c in enumerate(schema.column_names(table)):
        # Hashes stand in for the values, so all types and the empty text count.
        different = F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_BITS)
        aggs += [
            F.count(c).alias(f"filled{i}"),
            F.hll_sketch_estimate(different).alias(f"different{i}"),
            F.min(c).cast("string").alias(f"min{i}"),
            F.max(c).cast("string").alias(f"max{i}"),
        ]
        cells.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("row_count"),
                (F.col("row_count") - F.col(f"filled{i}")).alias("null_count"),
                F.coalesce(F.col(f"different{i}"), F.lit(0)).cast("double").alias("distinct_values"),
                F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"),
            )
        )
    name = F.lit(schema.upper_name(table)).alias("table_name")
    return df.agg(*aggs).select(name, F.inline(F.array(*cells)))


def column_statistics(t: Warehouse) -> DataFrame:
    """``table_name, column_name, row_count, null_count, distinct_values,
    min_value, max_value`` of the eight tables. Distinct values are estimated,
    extremes are exact and written as text."""
    return reduce(DataFrame.unionByName, [table_statistics(t[table], table) for table in schema.TABLES])


# The columns that the warehouse is indexed by.
INDEXED = {
    "supplier": ["s_nationkey"],
    "customer": ["c_nationkey"],
    "orders": ["o_custkey", "o_orderdate"],
    "lineitem": ["l_orderkey", "l_partkey", "l_suppkey", "l_shipdate"],
    "partsupp": ["ps_partkey", "ps_suppkey"],
}


def find_hot_keys(t: Warehouse, top: int = 10) -> DataFrame:
    """``table_name, column_name, position, key_value, n_rows, share``: the
    ``top`` most frequent values of every indexed column, counted exactly, and the
    share of the table's rows that have each. Equally frequent values come in
    ascending order; nulls are no value."""
    found = []
    for table, columns in INDEXED.items():
        rows = t[table].count()
        for column in columns:
            # Sums combine before they are shuffled, and only the first few are sorted.
            first = (
                t[table].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_rows"))
                .orderBy(F.desc("n_rows"), "value").limit(top)
            )
            position = F.row_number().over(Window.partitionBy(F.lit(column)).orderBy(F.desc("n_rows"), "value"))
            found.append(first.select(
                F.lit(schema.upper_name(table)).alias("table_name"), F.lit(column).alias("column_name"), position.alias("position"),
                F.col("value").cast("string").alias("key_value"), "n_rows", (F.col("n_rows") / F.lit(max(rows, 1))).alias("share"),
            ))
    return reduce(DataFrame.unionByName, found)
