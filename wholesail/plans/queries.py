"""The 22 decision-support queries over the eight warehouse tables.

Each query is a function ``(t, **parameters) -> DataFrame`` over a warehouse
mapping ``t`` (see :mod:`wholesail.catalog`). Parameters default to the
benchmark's validation values. Plans are declared with the DataFrame API so
that Catalyst prunes columns, pushes filters into the scans and plans joins;
the functions add what the optimiser cannot find by itself:

* aggregates are taken before joins wherever a sum distributes over the
  join (Q3, Q5, Q8, Q9, Q10, Q13, Q14, Q18, Q21), so big tables shuffle
  partial sums instead of rows, and a hot supplier or customer key is
  combined map-side instead of landing whole in one task;
* Q21's three lineitem scans become one aggregation with min/max
  per order;
* Q2 and Q17 take their per-part minimum and mean as aggregations joined
  back to the rows, which stays skew-safe for a part with a huge share;
* scalar subqueries (Q11, Q15, Q22) are ``DataFrame.scalar()``.

Every join matches rows as stored: a repeated row counts every time, as
the plain SQL join does. Sums stay exact decimals.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.catalog import Warehouse
from wholesail.functions.money import as_date, dec, mean, ratio, revenue, shift_months
from wholesail.operators.joins import filter_by_few, fixed_dimension, nations_in_region

REV = "rev"


def _between_dates(col: str, start, end) -> F.Column:
    """``start <= col < end``, a half-open period."""
    return (F.col(col) >= F.lit(as_date(start))) & (F.col(col) < F.lit(as_date(end)))


def pricing_summary(t: Warehouse, delta: int = 90) -> DataFrame:
    """Q1: pricing summary of lines shipped up to 1998-12-01 minus ``delta`` days."""
    cutoff = dt.date(1998, 12, 1) - dt.timedelta(days=delta)
    lines = t["lineitem"].filter(F.col("l_shipdate") <= F.lit(cutoff))
    g = lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(revenue()).alias("sum_disc_price"),
        F.sum(revenue() * (F.lit(Decimal(1)) + F.col("l_tax"))).alias("sum_charge"),
        F.count("l_quantity").alias("n_qty"),
        F.count("l_extendedprice").alias("n_price"),
        F.sum("l_discount").alias("sum_disc"),
        F.count("l_discount").alias("n_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )
    return g.select(
        "l_returnflag",
        "l_linestatus",
        F.col("sum_qty").cast("decimal(38,2)").alias("sum_qty"),
        F.col("sum_base_price").cast("decimal(38,2)").alias("sum_base_price"),
        F.col("sum_disc_price").cast("decimal(38,4)").alias("sum_disc_price"),
        F.col("sum_charge").cast("decimal(38,6)").alias("sum_charge"),
        mean(F.col("sum_qty"), F.col("n_qty")).alias("avg_qty"),
        mean(F.col("sum_base_price"), F.col("n_price")).alias("avg_price"),
        mean(F.col("sum_disc"), F.col("n_disc")).alias("avg_disc"),
        F.col("count_order").cast("bigint"),
    ).orderBy(F.col("l_returnflag").asc_nulls_last(), F.col("l_linestatus").asc_nulls_last())


def minimum_cost_supplier(
    t: Warehouse, size: int = 15, type_suffix: str = "BRASS", region: str = "EUROPE"
) -> DataFrame:
    """Q2: for parts of a size and type suffix, the region's cheapest offers."""
    parts = t["part"].filter(
        (F.col("p_size") == size) & F.col("p_type").endswith(type_suffix)
    ).select("p_partkey", "p_mfgr")
    nations = nations_in_region(t["nation"], t["region"], region)
    suppliers = t["supplier"].join(nations, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", "s_acctbal", "s_name", "n_name", "s_address", "s_phone", "s_comment"
    )
    offers = (
        t["partsupp"]
        # No null cost is the lowest; saying so here lets both uses of the
        # offers share one scan and shuffle.
        .filter(F.col("ps_supplycost").isNotNull())
        .select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"))
    )
    # The lowest cost per part is an aggregation (combined map-side, so a
    # part with very many offers never lands whole in one task), joined
    # back on (part, cost) to keep every tied offer.
    lowest = offers.groupBy(F.col("ps_partkey").alias("m_partkey")).agg(
        F.min("ps_supplycost").alias("min_cost")
    )
    best = offers.join(
        lowest,
        (F.col("ps_partkey") == F.col("m_partkey")) & (F.col("ps_supplycost") == F.col("min_cost")),
    )
    return (
        best.select(
            "s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment"
        )
        .orderBy(
            F.col("s_acctbal").desc_nulls_last(),
            F.col("n_name").asc_nulls_last(),
            F.col("s_name").asc_nulls_last(),
            F.col("p_partkey").asc_nulls_last(),
        )
        .limit(100)
    )


def shipping_priority(t: Warehouse, segment: str = "BUILDING", date="1995-03-15") -> DataFrame:
    """Q3: the ten unshipped orders of a segment with the most revenue."""
    d = F.lit(as_date(date))
    customers = t["customer"].filter(F.col("c_mktsegment") == segment).select("c_custkey")
    orders = (
        t["orders"]
        .filter(F.col("o_orderdate") < d)
        .select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
    )
    per_order = (
        t["lineitem"]
        .filter(F.col("l_shipdate") > d)
        .groupBy("l_orderkey")
        .agg(F.sum(revenue()).alias(REV))
    )
    joined = per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return (
        joined.groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(F.sum(REV).cast("decimal(38,4)").alias("revenue"))
        .select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("o_orderdate").asc_nulls_last(),
            F.col("l_orderkey").asc_nulls_last(),
        )
        .limit(10)
    )


def order_priority_checking(t: Warehouse, date="1993-07-01") -> DataFrame:
    """Q4: orders of a quarter with a line received after its commit date."""
    orders = t["orders"].filter(
        _between_dates("o_orderdate", date, shift_months(date, 3))
    ).select("o_orderkey", "o_orderpriority")
    # Distinct keys first: copies of one order's lines combine map-side.
    late = (
        t["lineitem"].filter(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey").distinct()
    )
    hits = orders.join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    return (
        hits.groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("o_orderpriority").asc_nulls_last())
    )


def local_supplier_volume(t: Warehouse, region: str = "ASIA", date="1994-01-01") -> DataFrame:
    """Q5: revenue per nation of a region where supplier and customer share it."""
    nations = nations_in_region(t["nation"], t["region"], region)
    customers = (
        t["customer"]
        .join(nations.select("n_nationkey"), F.col("c_nationkey") == F.col("n_nationkey"))
        .select("c_custkey", "c_nationkey")
    )
    orders = (
        t["orders"]
        .filter(_between_dates("o_orderdate", date, shift_months(date, 12)))
        .select("o_orderkey", "o_custkey")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .select("o_orderkey", "c_nationkey")
    )
    # Sum per (supplier, customer nation) first: the supplier join then
    # sees one row per pair instead of every line of a hot supplier.
    suppliers = t["supplier"].select("s_suppkey", "s_nationkey")
    wanted = suppliers.join(nations, F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey")
    per_supplier = (
        filter_by_few(t["lineitem"], "l_suppkey", wanted)
        .select("l_orderkey", "l_suppkey", revenue().alias(REV))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_suppkey", "c_nationkey")
        .agg(F.sum(REV).alias(REV))
    )
    joined = per_supplier.join(
        suppliers,
        (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey")),
    ).join(nations, F.col("s_nationkey") == F.col("n_nationkey"))
    return (
        joined.groupBy("n_name")
        .agg(F.sum(REV).cast("decimal(38,4)").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def forecast_revenue_change(
    t: Warehouse, date="1994-01-01", discount="0.06", quantity: int = 24
) -> DataFrame:
    """Q6: revenue from small discounts on small-quantity lines of one year."""
    d = Decimal(str(discount))
    lines = t["lineitem"].filter(
        _between_dates("l_shipdate", date, shift_months(date, 12))
        & F.col("l_discount").between(F.lit(d - Decimal("0.01")), F.lit(d + Decimal("0.01")))
        & (F.col("l_quantity") < F.lit(Decimal(quantity)))
    )
    return lines.agg(
        F.sum(F.col("l_extendedprice") * F.col("l_discount")).cast("decimal(38,4)").alias("revenue")
    )


def volume_shipping(t: Warehouse, nation1: str = "GALMERE", nation2: str = "OSTERMARK") -> DataFrame:
    """Q7: revenue shipped between two nations, both directions, 1995-1996."""
    pair = fixed_dimension(
        t["nation"].filter(F.col("n_name").isin(nation1, nation2)).select("n_nationkey", "n_name")
    )
    suppliers = t["supplier"].join(pair, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", F.col("n_name").alias("supp_nation")
    )
    customers = t["customer"].join(pair, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("cust_nation")
    )
    lines = filter_by_few(t["lineitem"], "l_suppkey", suppliers.select("s_suppkey")).filter(
        F.col("l_shipdate").between(F.lit(dt.date(1995, 1, 1)), F.lit(dt.date(1996, 12, 31)))
    ).select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"), revenue().alias(REV))
    # Sums per supplier come first: lines of a supplier that ships much are
    # never gathered.
    orders = (
        t["orders"].select("o_orderkey", "o_custkey")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .select("o_orderkey", "cust_nation")
    )
    joined = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_suppkey", "cust_nation", "l_year")
        .agg(F.sum(REV).alias(REV))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .filter(
            ((F.col("supp_nation") == nation1) & (F.col("cust_nation") == nation2))
            | ((F.col("supp_nation") == nation2) & (F.col("cust_nation") == nation1))
        )
    )
    return (
        joined.groupBy("supp_nation", "cust_nation", "l_year")
        .agg(F.sum(REV).cast("decimal(38,4)").alias("revenue"))
        .select("supp_nation", "cust_nation", F.col("l_year").cast("int"), "revenue")
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def _market_share_base(t: Warehouse, region: str, part_type: str) -> DataFrame:
    """Revenue per (supplier key, order year) of one part type bought by a
    region's customers in 1995-1996."""
    parts = t["part"].filter(F.col("p_type") == part_type).select("p_partkey")
    customers = (
        t["customer"]
        .join(
            nations_in_region(t["nation"], t["region"], region).select("n_nationkey"),
            F.col("c_nationkey") == F.col("n_nationkey"),
        )
        .select("c_custkey")
    )
    orders = (
        t["orders"]
        .filter(F.col("o_orderdate").between(F.lit(dt.date(1995, 1, 1)), F.lit(dt.date(1996, 12, 31))))
        .select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("o_year"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
    )
    lines = (
        t["lineitem"]
        .select("l_orderkey", "l_partkey", "l_suppkey", revenue().alias(REV))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    )
    per_supplier = lines.groupBy("l_suppkey", "o_year").agg(F.sum(REV).alias(REV))
    return per_supplier.join(
        t["supplier"].select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey")
    ).join(
        fixed_dimension(t["nation"].select("n_nationkey", F.col("n_name").alias("supp_nation"))),
        F.col("s_nationkey") == F.col("n_nationkey"),
    )


def national_market_share(
    t: Warehouse,
    nation: str = "CALDERIS",
    region: str = "AMERICA",
    part_type: str = "ECONOMY ANODIZED STEEL",
) -> DataFrame:
    """Q8: a nation's share of a region's revenue for one part type, per year."""
    base = _market_share_base(t, region, part_type)
    g = base.groupBy("o_year").agg(
        F.sum(F.when(F.col("supp_nation") == nation, F.col(REV)).otherwise(F.lit(Decimal(0)))).alias("part"),
        F.sum(REV).alias("whole"),
    )
    return g.select(
        F.col("o_year").cast("int"), ratio(F.col("part"), F.col("whole")).alias("mkt_share")
    ).orderBy("o_year")


def product_type_profit(t: Warehouse, color: str = "green") -> DataFrame:
    """Q9: profit on parts whose name contains a colour, per nation and year."""
    parts = t["part"].filter(F.col("p_name").contains(color)).select("p_partkey")
    offers = (
        t["partsupp"]
        .select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
    )
    lines = (
        t["lineitem"]
        .select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", revenue().alias(REV))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(
            offers,
            (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")),
        )
        .join(
            t["orders"].select("o_orderkey", F.year("o_orderdate").alias("o_year")),
            F.col("l_orderkey") == F.col("o_orderkey"),
        )
    )
    profit = F.col(REV) - F.col("ps_supplycost") * F.col("l_quantity")
    per_supplier = lines.groupBy("l_suppkey", "o_year").agg(F.sum(profit).alias("profit"))
    joined = per_supplier.join(
        t["supplier"].select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey")
    ).join(
        fixed_dimension(t["nation"].select("n_nationkey", "n_name")),
        F.col("s_nationkey") == F.col("n_nationkey"),
    )
    return (
        joined.groupBy(F.col("n_name").alias("nation"), "o_year")
        .agg(F.sum("profit").cast("decimal(38,4)").alias("sum_profit"))
        .select("nation", F.col("o_year").cast("int"), "sum_profit")
        .orderBy(F.col("nation").asc_nulls_last(), F.col("o_year").desc_nulls_last())
    )


def returned_item_reporting(t: Warehouse, date="1993-10-01") -> DataFrame:
    """Q10: the twenty customers losing most revenue to returned lines."""
    orders = t["orders"].filter(
        _between_dates("o_orderdate", date, shift_months(date, 3))
    ).select("o_orderkey", "o_custkey")
    per_customer = (
        t["lineitem"]
        .filter(F.col("l_returnflag") == "R")
        .select("l_orderkey", revenue().alias(REV))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey")
        .agg(F.sum(REV).alias(REV))
    )
    customers = t["customer"].join(
        fixed_dimension(t["nation"].select("n_nationkey", "n_name")),
        F.col("c_nationkey") == F.col("n_nationkey"),
    )
    joined = per_customer.join(customers, F.col("o_custkey") == F.col("c_custkey"))
    return (
        joined.groupBy(
            "c_custkey", "c_name", "c_acctbal", "c_phone", "n_name", "c_address", "c_comment"
        )
        .agg(F.sum(REV).cast("decimal(38,4)").alias("revenue"))
        .select(
            "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment"
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("c_custkey").asc_nulls_last())
        .limit(20)
    )


def important_stock(t: Warehouse, nation: str = "GALMERE", fraction="0.0001") -> DataFrame:
    """Q11: parts holding more than ``fraction`` of a nation's stock value."""
    keys = fixed_dimension(t["nation"].filter(F.col("n_name") == nation).select("n_nationkey"))
    suppliers = t["supplier"].join(keys, F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey")
    offers = (
        t["partsupp"]
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"))
        .select("ps_partkey", (F.col("ps_supplycost") * F.col("ps_availqty")).alias("v"))
    )
    total = offers.agg(F.sum("v")).scalar()
    per_part = offers.groupBy("ps_partkey").agg(F.sum("v").alias("value"))
    return (
        per_part.filter(F.col("value") > total * F.lit(Decimal(str(fraction))))
        .select("ps_partkey", F.col("value").cast("decimal(38,2)"))
        .orderBy(F.col("value").desc_nulls_last())
    )


URGENT = ("1-URGENT", "2-HIGH")


def _late_mode_lines(t: Warehouse, mode1: str, mode2: str, date) -> DataFrame:
    lines = t["lineitem"].filter(
        F.col("l_shipmode").isin(mode1, mode2)
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & _between_dates("l_receiptdate", date, shift_months(date, 12))
    ).select("l_orderkey", "l_shipmode")
    return lines.join(
        t["orders"].select("o_orderkey", "o_orderpriority"), F.col("l_orderkey") == F.col("o_orderkey")
    )


def shipping_modes_priority(
    t: Warehouse, mode1: str = "MAIL", mode2: str = "SHIP", date="1994-01-01"
) -> DataFrame:
    """Q12: late lines of two ship modes, split by order priority."""
    lines = _late_mode_lines(t, mode1, mode2, date)
    high = F.col("o_orderpriority").isin(*URGENT)
    return (
        lines.groupBy("l_shipmode")
        .agg(
            F.count_if(high).cast("bigint").alias("high_line_count"),
            F.count_if(~high).cast("bigint").alias("low_line_count"),
        )
        .orderBy("l_shipmode")
    )


def _promo_sums(t: Warehouse, date, promo: F.Column) -> DataFrame:
    per_part = (
        t["lineitem"]
        .filter(_between_dates("l_shipdate", date, shift_months(date, 1)))
        .groupBy("l_partkey")
        .agg(F.sum(revenue()).alias(REV))
    )
    joined = per_part.join(t["part"].select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    return joined.agg(
        F.sum(F.when(promo, F.col(REV)).otherwise(F.lit(Decimal(0)))).alias("promo"),
        F.sum(REV).alias("whole"),
    )


def promotion_effect(t: Warehouse, date="1995-09-01") -> DataFrame:
    """Q14: percentage of a month's revenue from promotional part types."""
    sums = _promo_sums(t, date, F.col("p_type").startswith("PROMO"))
    return sums.select(promo_percent(F.col("promo"), F.col("whole")).alias("promo_revenue"))


def promo_percent(promo: F.Column, whole: F.Column) -> F.Column:
    return F.try_divide(F.lit(100.0) * promo.cast("double"), whole.cast("double"))


def supplier_revenue(t: Warehouse, date) -> DataFrame:
    """``l_suppkey, total_revenue`` over lines shipped in the quarter."""
    return (
        t["lineitem"]
        .filter(_between_dates("l_shipdate", date, shift_months(date, 3)))
        .groupBy("l_suppkey")
        .agg(F.sum(revenue()).alias("total_revenue"))
    )


def top_supplier(t: Warehouse, date="1996-01-01") -> DataFrame:
    """Q15: the supplier or suppliers with the highest quarterly revenue."""
    rev = supplier_revenue(t, date)
    best = rev.filter(F.col("total_revenue") == rev.agg(F.max("total_revenue")).scalar())
    return (
        t["supplier"]
        .select("s_suppkey", "s_name", "s_address", "s_phone")
        .join(best, F.col("s_suppkey") == F.col("l_suppkey"))
        .select(
            "s_suppkey", "s_name", "s_address", "s_phone",
            F.col("total_revenue").cast("decimal(38,4)"),
        )
        .orderBy("s_suppkey")
    )


Q16_SIZES = (49, 14, 23, 45, 19, 3, 36, 9)


def small_quantity_order_revenue(t: Warehouse, brand: str = "Brand#23", container: str = "MED BOX") -> DataFrame:
    """Q17: yearly revenue of lines below 20% of their part's mean quantity."""
    parts = t["part"].filter(
        (F.col("p_brand") == brand) & (F.col("p_container") == container)
    ).select("p_partkey")
    # Lines of a part that agree in quantity pass or fail together. There are
    # few quantities, so the part's totals are a window over few rows.
    lines = (
        t["lineitem"]
        .filter(F.col("l_quantity").isNotNull())
        .select("l_partkey", "l_quantity", "l_extendedprice")
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy("l_partkey", "l_quantity")
        .agg(F.sum("l_extendedprice").alias("l_extendedprice"), F.count(F.lit(1)).alias("n"))
    )
    part = Window.partitionBy("l_partkey")
    with_mean = lines.withColumn("qty_total", F.sum(F.col("l_quantity") * F.col("n")).over(part)).withColumn(
        "qty_n", F.sum("n").over(part)
    )
    # quantity < 0.2 * total / n, kept exact as 5 * quantity * n < total.
    small = with_mean.filter(F.lit(5) * F.col("l_quantity") * F.col("qty_n") < F.col("qty_total"))
    return small.agg(
        (F.sum("l_extendedprice").cast("double") / F.lit(7.0)).alias("avg_yearly")
    )


def large_volume_customer(t: Warehouse, quantity: int = 300) -> DataFrame:
    """Q18: the hundred costliest orders whose quantities sum above a bound."""
    large = (
        t["lineitem"]
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("qty"))
        .filter(F.col("qty") > F.lit(Decimal(quantity)))
    )
    joined = (
        t["orders"]
        .select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
        .join(large, F.col("o_orderkey") == F.col("l_orderkey"))
        .join(t["customer"].select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
    )
    return (
        joined.groupBy("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
        .agg(F.sum("qty").cast("decimal(38,2)").alias("sum_qty"))
        .orderBy(
            F.col("o_totalprice").desc_nulls_last(),
            F.col("o_orderdate").asc_nulls_last(),
            F.col("o_orderkey").asc_nulls_last(),
        )
        .limit(100)
    )


Q19_CONTAINERS = (
    ("SM CASE", "SM BOX", "SM PACK", "SM PKG"),
    ("MED BAG", "MED BOX", "MED PKG", "MED PACK"),
    ("LG CASE", "LG BOX", "LG PACK", "LG PKG"),
)
Q19_SIZES = (5, 10, 15)


def discounted_revenue(
    t: Warehouse, brands=("Brand#12", "Brand#23", "Brand#34"), quantities=(1, 10, 20)
) -> DataFrame:
    """Q19: revenue of air, hand-delivered lines in three part bands."""
    lines = t["lineitem"].filter(
        F.col("l_shipmode").isin("AIR", "AIR REG")
        & (F.col("l_shipinstruct") == "DELIVER IN PERSON")
        & F.col("l_quantity").between(F.lit(Decimal(min(quantities))), F.lit(Decimal(max(quantities) + 10)))
    ).select("l_partkey", "l_quantity", revenue().alias(REV))
    parts = t["part"].filter(
        F.col("p_brand").isin(*brands)
        & F.col("p_size").between(1, max(Q19_SIZES))
        & F.col("p_container").isin(*[c for band in Q19_CONTAINERS for c in band])
    ).select("p_partkey", "p_brand", "p_container", "p_size")
    band = F.lit(False)
    for b, containers, q, top in zip(brands, Q19_CONTAINERS, quantities, Q19_SIZES):
        band = band | (
            (F.col("p_brand") == b)
            & F.col("p_container").isin(*containers)
            & F.col("l_quantity").between(F.lit(Decimal(q)), F.lit(Decimal(q + 10)))
            & F.col("p_size").between(1, top)
        )
    joined = lines.join(parts, (F.col("l_partkey") == F.col("p_partkey")) & band)
    return joined.agg(F.sum(REV).cast("decimal(38,4)").alias("revenue"))


def potential_part_promotion(
    t: Warehouse, color: str = "forest", date="1994-01-01", nation: str = "DORNVALE"
) -> DataFrame:
    """Q20: a nation's suppliers with surplus stock of a colour's parts."""
    parts = t["part"].filter(F.col("p_name").startswith(color)).select("p_partkey")
    shipped = (
        t["lineitem"]
        .filter(_between_dates("l_shipdate", date, shift_months(date, 12)))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("l_quantity").alias("shipped"))
    )
    surplus = (
        t["partsupp"]
        .select("ps_partkey", "ps_suppkey", "ps_availqty")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
        .join(
            shipped,
            (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey")),
        )
        .filter(F.col("ps_availqty") > F.lit(Decimal("0.5")) * F.col("shipped"))
        .select("ps_suppkey")
    )
    keys = fixed_dimension(t["nation"].filter(F.col("n_name") == nation).select("n_nationkey"))
    return (
        t["supplier"]
        .join(keys, F.col("s_nationkey") == F.col("n_nationkey"))
        .join(surplus, F.col("s_suppkey") == F.col("ps_suppkey"), "left_semi")
        .select("s_name", "s_address")
        .orderBy(F.col("s_name").asc_nulls_last())
    )


def suppliers_kept_orders_waiting(t: Warehouse, nation: str = "ESTRAVIA") -> DataFrame:
    """Q21: suppliers of a nation that alone were late on finished orders.

    One aggregation over lineitem replaces the EXISTS and NOT EXISTS
    self-joins: per order, the smallest and largest supplier key tell
    whether it has two suppliers, and the smallest and largest key among
    late lines whether exactly one supplier was late. All late lines of such
    an order are that supplier's, so their number is all that is needed.
    """
    late = F.coalesce(F.col("l_receiptdate") > F.col("l_commitdate"), F.lit(False))
    lines = t["lineitem"].select("l_orderkey", "l_suppkey", late.alias("late"))
    late_key = F.when(F.col("late"), F.col("l_suppkey"))
    orders_one_late = (
        lines.groupBy("l_orderkey")
        .agg(
            F.min("l_suppkey").alias("lo"),
            F.max("l_suppkey").alias("hi"),
            F.min(late_key).alias("late_lo"),
            F.max(late_key).alias("late_hi"),
            F.count_if("late").alias("late_lines"),
        )
        .filter((F.col("lo") != F.col("hi")) & (F.col("late_lo") == F.col("late_hi")))
        .select("l_orderkey", F.col("late_lo").alias("l_suppkey"), "late_lines")
    )
    finished = (
        t["orders"]
        .filter(F.col("o_orderstatus") == "F")
        .groupBy("o_orderkey")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    keys = fixed_dimension(t["nation"].filter(F.col("n_name") == nation).select("n_nationkey"))
    suppliers = t["supplier"].join(keys, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", "s_name"
    )
    waiting = (
        orders_one_late.join(finished, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_suppkey")
        .agg(F.sum(F.col("order_rows") * F.col("late_lines")).alias("n"))
    )
    return (
        waiting.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("s_name")
        .agg(F.sum("n").cast("bigint").alias("numwait"))
        .orderBy(F.col("numwait").desc(), F.col("s_name").asc_nulls_last())
        .limit(100)
    )


Q22_CODES = ("13", "31", "23", "29", "30", "18", "17")


def global_sales_opportunity(t: Warehouse, codes=Q22_CODES) -> DataFrame:
    """Q22: customers of chosen country codes, rich and without orders."""
    codes = [str(c) for c in codes]
    customers = t["customer"].select(
        "c_custkey", "c_acctbal", F.substring("c_phone", 1, 2).alias("cntrycode")
    ).filter(F.col("cntrycode").isin(*codes))
    positive = customers.filter(F.col("c_acctbal") > F.lit(Decimal("0.00")))
    stats = positive.agg(
        F.struct(F.sum("c_acctbal").alias("total"), F.count("c_acctbal").alias("n"))
    ).scalar()
    # c_acctbal > total / n, kept exact as c_acctbal * n > total.
    rich = customers.filter(F.col("c_acctbal") * stats["n"] > stats["total"])
    # Distinct customer keys first, so a customer with a huge share of the
    # orders is one row on the build side of the anti join.
    never = rich.join(
        t["orders"].select("o_custkey").distinct(), F.col("c_custkey") == F.col("o_custkey"), "left_anti"
    )
    return (
        never.groupBy("cntrycode")
        .agg(
            F.count(F.lit(1)).alias("numcust"),
            F.sum("c_acctbal").cast("decimal(38,2)").alias("totacctbal"),
        )
        .orderBy("cntrycode")
    )
