"""Routine status reports printed after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.catalog import Warehouse
from wholesail.functions.money import as_date, mean
from wholesail.operators.joins import fixed_dimension


def table_counts(t: Warehouse) -> DataFrame:
    """Row count of each of the eight tables, in load order."""
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("ordinal"),
            F.lit(schema.upper_name(name)).alias("table_name"),
            F.col("row_count").cast("bigint"),
        )
        for i, name in enumerate(schema.TABLES)
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("ordinal").select("table_name", "row_count")


def _per_region(t: Warehouse, child: DataFrame, nation_key: str) -> DataFrame:
    """Rows of ``child`` per region name, counted per nation key first so
    the large table is only aggregated, never joined row by row."""
    per_nation = child.groupBy(nation_key).agg(F.count(F.lit(1)).alias("n"))
    geo = fixed_dimension(
        t["nation"].join(fixed_dimension(t["region"]), F.col("n_regionkey") == F.col("r_regionkey"))
    ).select("n_nationkey", "r_name")
    return (
        per_nation.join(geo, F.col(nation_key) == F.col("n_nationkey"))
        .groupBy("r_name")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def customers_by_region(t: Warehouse) -> DataFrame:
    """Customers per region, most first."""
    return (
        _per_region(t, t["customer"], "c_nationkey")
        .select(F.col("r_name").alias("region"), F.col("n").alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("region"))
    )


def suppliers_by_region(t: Warehouse) -> DataFrame:
    """Suppliers per region."""
    return (
        _per_region(t, t["supplier"], "s_nationkey")
        .select("r_name", F.col("n").alias("supplier_count"))
        .orderBy(F.col("supplier_count").desc(), F.col("r_name"))
    )


def order_status_summary(t: Warehouse) -> DataFrame:
    """Order count and mean total price per status, the mean rounded to
    cents with halves away from zero, from the exact sum."""
    g = t["orders"].groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("o_totalprice").alias("total"),
        F.count("o_totalprice").alias("n"),
    )
    exact_mean = F.col("total") / F.col("n").cast("decimal(20,0)")
    return g.select(
        "o_orderstatus",
        F.col("order_count").cast("bigint"),
        F.round(exact_mean, 2).cast("decimal(38,2)").alias("avg_price"),
    ).orderBy("o_orderstatus")


def segment_summary(t: Warehouse) -> DataFrame:
    """Customers and mean balance per market segment, over customers whose
    nation and region exist."""
    geo = fixed_dimension(
        t["nation"].join(fixed_dimension(t["region"]), F.col("n_regionkey") == F.col("r_regionkey"))
    ).select("n_nationkey")
    per = (
        t["customer"]
        .groupBy("c_nationkey", "c_mktsegment")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("c_acctbal").alias("bal"),
            F.count("c_acctbal").alias("n_bal"),
        )
        .join(geo, F.col("c_nationkey") == F.col("n_nationkey"))
    )
    g = per.groupBy("c_mktsegment").agg(
        F.sum("n").alias("customer_count"), F.sum("bal").alias("bal"), F.sum("n_bal").alias("n_bal")
    )
    return g.select(
        "c_mktsegment",
        F.col("customer_count").cast("bigint"),
        mean(F.col("bal"), F.col("n_bal")).alias("avg_balance"),
    ).orderBy(F.col("customer_count").desc(), F.col("c_mktsegment").asc_nulls_last())


def pricing_brief(t: Warehouse, date="1998-09-02") -> DataFrame:
    """Short pricing summary up to a ship date."""
    lines = t["lineitem"].filter(F.col("l_shipdate") <= F.lit(as_date(date)))
    g = lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("count_order"),
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("price"),
        F.count("l_extendedprice").alias("n_price"),
    )
    return g.select(
        "l_returnflag",
        "l_linestatus",
        F.col("count_order").cast("bigint"),
        F.col("sum_qty").cast("decimal(38,2)"),
        mean(F.col("price"), F.col("n_price")).alias("avg_price"),
    ).orderBy(F.col("l_returnflag").asc_nulls_last(), F.col("l_linestatus").asc_nulls_last())

