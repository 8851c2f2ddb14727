"""Variant forms of Q8, Q12, Q13, Q14 and Q15.

Each variant states its base query another way (DECODE instead of CASE, a
named intermediate, a common table expression) and gives the same rows,
except Q12a, which counts a null priority as low.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.catalog import Warehouse
from wholesail.functions.money import ratio, shift_months, as_date
from wholesail.plans import queries as q



def decode(expr, *pairs_and_default) -> F.Column:
    """SQL ``decode(expr, search1, result1, ..., default)``."""
    return F.call_function("decode", expr, *pairs_and_default)


def market_share_decode(
    t: Warehouse,
    nation: str = "CALDERIS",
    region: str = "AMERICA",
    part_type: str = "ECONOMY ANODIZED STEEL",
) -> DataFrame:
    """Q8a: national market share with DECODE in place of CASE."""
    base = q._market_share_base(t, region, part_type)
    g = base.groupBy("o_year").agg(
        F.sum(decode(F.col("supp_nation"), F.lit(nation), F.col(q.REV), F.lit(Decimal(0)))).alias("part"),
        F.sum(q.REV).alias("whole"),
    )
    return g.select(
        F.col("o_year").cast("int"), ratio(F.col("part"), F.col("whole")).alias("mkt_share")
    ).orderBy("o_year")


def shipping_modes_decode(
    t: Warehouse, mode1: str = "MAIL", mode2: str = "SHIP", date="1994-01-01"
) -> DataFrame:
    """Q12a: late lines per mode; a null priority counts as low."""
    lines = q._late_mode_lines(t, mode1, mode2, date)
    p = F.col("o_orderpriority")
    one, zero = F.lit(1), F.lit(0)
    high = decode(p, F.lit("1-URGENT"), one, F.lit("2-HIGH"), one, zero)
    low = decode(p, F.lit("1-URGENT"), zero, F.lit("2-HIGH"), zero, one)
    return (
        lines.groupBy("l_shipmode")
        .agg(
            F.sum(high).cast("bigint").alias("high_line_count"),
            F.sum(low).cast("bigint").alias("low_line_count"),
        )
        .orderBy("l_shipmode")
    )


def customer_distribution_view(
    t: Warehouse, word1: str = "special", word2: str = "requests"
) -> DataFrame:
    """Q13a: the order-count histogram through a named intermediate whose
    count column is called ``ordercount``."""
    orders_per_customer = q.customer_order_counts(t, word1, word2).toDF("c_custkey", "ordercount")
    return (
        orders_per_customer.groupBy("ordercount")
        .agg(F.count(F.lit(1)).alias("custdist"))
        .orderBy(F.col("custdist").desc(), F.col("ordercount").desc())
    )


def promotion_effect_decode(t: Warehouse, date="1995-09-01") -> DataFrame:
    """Q14a: promotion share testing the type's first five characters."""
    is_promo = decode(F.substring("p_type", 1, 5), F.lit("PROMO"), F.lit(True), F.lit(False))
    sums = q._promo_sums(t, date, is_promo)
    return sums.select(q.promo_percent(F.col("promo"), F.col("whole")).alias("promo_revenue"))


TOP_SUPPLIER_CTE = """
WITH sold AS (
    SELECT l_suppkey AS s_suppkey, CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS total_revenue
    FROM {lineitem} WHERE l_shipdate >= :start AND l_shipdate < :stop GROUP BY ALL
),
best AS (SELECT max(total_revenue) AS total_revenue FROM sold)
SELECT s_suppkey, s_name, s_address, s_phone, total_revenue
FROM best JOIN sold USING (total_revenue) JOIN {supplier} USING (s_suppkey)
ORDER BY s_suppkey
"""


def top_supplier_cte(t: Warehouse, date="1996-01-01") -> DataFrame:
    """Q15a: the top supplier with revenue kept as a common table expression."""
    spark = t["lineitem"].sparkSession
    return spark.sql(
        TOP_SUPPLIER_CTE,
        args={"start": as_date(date), "stop": shift_months(date, 3)},
        lineitem=t["lineitem"],
        supplier=t["supplier"],
    )
