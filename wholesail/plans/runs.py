"""Running the query set: the power run, the post-load reports, checking
results against saved answer files, and comparing systems.

These loop over the fixed list of 22 queries (or three reports), never
over data: every query is its own distributed job, and only row counts
and timings, one number per query, come back to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wholesail.catalog import Warehouse
from wholesail.plans import queries, reports


@dataclass(frozen=True)
class Query:
    name: str
    plan: Callable[[Warehouse], DataFrame]
    key: tuple[str, ...]


POWER_QUERIES = (
    Query("q01_pricing_summary", queries.pricing_summary, ("l_returnflag", "l_linestatus")),
    Query("q02_minimum_cost_supplier", queries.minimum_cost_supplier, ()),
    Query("q03_shipping_priority", queries.shipping_priority, ("l_orderkey",)),
    Query("q04_order_priority_checking", queries.order_priority_checking, ("o_orderpriority",)),
    Query("q05_local_supplier_volume", queries.local_supplier_volume, ("n_name",)),
    Query("q06_forecast_revenue_change", queries.forecast_revenue_change, ()),
    Query("q07_volume_shipping", queries.volume_shipping, ("supp_nation", "cust_nation", "l_year")),
    Query("q08_national_market_share", queries.national_market_share, ("o_year",)),
    Query("q09_product_type_profit", queries.product_type_profit, ("nation", "o_year")),
    Query("q10_returned_item_reporting", queries.returned_item_reporting, ("c_custkey",)),
    Query("q11_important_stock", queries.important_stock, ("ps_partkey",)),
    Query("q12_shipping_modes_priority", queries.shipping_modes_priority, ("l_shipmode",)),
    Query("q13_customer_distribution", queries.customer_distribution, ("c_count",)),
    Query("q14_promotion_effect", queries.promotion_effect, ()),
    Query("q15_top_supplier", queries.top_supplier, ("s_suppkey",)),
    Query("q16_parts_supplier_relationship", queries.parts_supplier_relationship, ("p_brand", "p_type", "p_size")),
    Query("q17_small_quantity_order_revenue", queries.small_quantity_order_revenue, ()),
    Query("q18_large_volume_customer", queries.large_volume_customer, ("o_orderkey",)),
    Query("q19_discounted_revenue", queries.discounted_revenue, ()),
    Query("q20_potential_part_promotion", queries.potential_part_promotion, ("s_name",)),
    Query("q21_suppliers_kept_orders_waiting", queries.suppliers_kept_orders_waiting, ("s_name",)),
    Query("q22_global_sales_opportunity", queries.global_sales_opportunity, ("cntrycode",)),
)

REPORTS = (
    ("table_counts", reports.table_counts),
    ("customers_by_region", reports.customers_by_region),
    ("order_status_summary", reports.order_status_summary),
)


def _counts_frame(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def power_run(t: Warehouse, out: str) -> DataFrame:
    """Run the 22 queries once each, writing every result to
    ``out/results/<query>`` and the elapsed seconds to ``out/timings``.
    Returns ``query, n_rows``."""
    spark = t["orders"].sparkSession
    rows = []
    for q in POWER_QUERIES:
        start = time.perf_counter()
        q.plan(t).write.parquet(f"{out}/results/{q.name}")
        elapsed = time.perf_counter() - start
        n = spark.read.parquet(f"{out}/results/{q.name}").count()
        rows.append((q.name, n, elapsed))
    _counts_frame(spark, rows, "query string, n_rows bigint, seconds double").write.parquet(f"{out}/timings")
    return spark.read.parquet(f"{out}/timings").select("query", "n_rows").orderBy("query")


# Query numbers in the order in which each stream runs them.
STREAM_ORDERS = (
    (21, 3, 18, 5, 11, 7, 6, 20, 17, 12, 16, 15, 13, 10, 2, 8, 14, 19, 9, 22, 1, 4),
    (6, 17, 14, 16, 19, 10, 9, 2, 15, 8, 5, 22, 12, 7, 13, 18, 1, 4, 20, 3, 11, 21),
)


def throughput_run(t: Warehouse, out: str, orders=STREAM_ORDERS) -> DataFrame:
    """Run the streams at the same time, each its queries one after another.

    Results go to ``out/results/<stream>/<query>``, the seconds of the whole run
    to ``out/duration``. Returns ``stream, position, query, n_rows,
    elapsed_seconds``."""
    spark = t["orders"].sparkSession

    def run(stream: int) -> list[tuple]:
        rows = []
        for position, number in enumerate(orders[stream - 1], 1):
            q = POWER_QUERIES[number - 1]
            path = f"{out}/results/{stream}/{q.name}"
            start = time.perf_counter()
            q.plan(t).write.parquet(path)
            elapsed = time.perf_counter() - start
            rows.append((stream, position, q.name, spark.read.parquet(path).count(), elapsed))
        return rows

    start = time.perf_counter()
    with ThreadPoolExecutor(len(orders)) as pool:
        done = [row for rows in pool.map(run, range(1, len(orders) + 1)) for row in rows]
    _counts_frame(spark, [(time.perf_counter() - start,)], "elapsed_seconds double").write.parquet(f"{out}/duration")
    columns = "stream int, position int, query string, n_rows bigint, elapsed_seconds double"
    return _counts_frame(spark, done, columns).orderBy("stream", "position")


def report_run(t: Warehouse, out: str, show: bool = True) -> DataFrame:
    """Run the post-load reports in order, write each result to
    ``out/<report>`` and print it. Returns ``report, n_rows``."""
    spark = t["orders"].sparkSession
    rows = []
    for i, (name, plan) in enumerate(REPORTS):
        result = plan(t)
        result.write.parquet(f"{out}/{name}")
        stored = spark.read.parquet(f"{out}/{name}")
        if show:
            print(f"== {name}")
            stored.show(stored.count(), truncate=False)
        rows.append((i, name, stored.count()))
    done = _counts_frame(spark, rows, "ordinal int, report string, n_rows bigint")
    return done.orderBy("ordinal").select("report", "n_rows")


def save_answers(t: Warehouse, out: str) -> None:
    """Answer the 22 queries and keep the answers under ``out``, in order."""
    for q in POWER_QUERIES:
        # Ids grow along the order that a result was sorted in.
        q.plan(t).withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{out}/{q.name}")


def _answer(spark, folder: str, q: Query) -> tuple[DataFrame, list[str]]:
    """A kept answer and the columns that its rows are told apart by."""
    rows = spark.read.parquet(f"{folder}/{q.name}")
    if q.key:
        return rows.drop("_place"), list(q.key)
    # Answers without a key have a row limit or a single row.
    return rows.withColumn("_place", F.row_number().over(Window.orderBy("_place"))), ["_place"]


def _differences(saved: DataFrame, live: DataFrame, keys: list[str]) -> DataFrame:
    """Rows without a partner and cells that differ, as ``row_key, column_name,
    saved, live, finding`` (unpaired, accepted or violation)."""
    s, v = saved.select(F.struct("*").alias("s")), live.select(F.struct("*").alias("v"))
    same_key = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys])
    pairs = s.join(v, same_key, "full_outer")
    found = []
    for f in saved.schema.fields:
        if f.name in keys:
            continue
        a, b = F.col(f"s.{f.name}"), F.col(f"v.{f.name}")
        gap = F.abs(F.round(a, 2) - F.round(b, 2))
        if isinstance(f.dataType, T.DoubleType):
            near, close = gap == 0, gap <= F.abs(F.round(a, 2)) * 0.01
        elif isinstance(f.dataType, T.DecimalType) and f.dataType.precision == 38:
            near, close = gap == 0, gap <= 100
        elif isinstance(f.dataType, T.StringType):
            near = close = F.rtrim(a) == F.rtrim(b)
        else:
            near = close = a == b
        finding = F.when(a.isNull() & b.isNull(), None).when(a.isNull() | b.isNull(), "violation").when(near, None)
        finding = finding.when(close, "accepted").otherwise("violation")
        found.append(F.struct(F.lit(f.name).alias("column_name"), a.cast("string").alias("saved"), b.cast("string").alias("live"), finding.alias("finding")))
    unpaired = F.col("s").isNull() | F.col("v").isNull()
    missing = F.struct(F.lit(None).cast("string").alias("column_name"), F.to_json("s").alias("saved"), F.to_json("v").alias("live"), F.lit("unpaired").alias("finding"))
    key = F.to_json(F.struct(*(F.coalesce(F.col(f"s.{k}"), F.col(f"v.{k}")).alias(k) for k in keys)))
    return pairs.select(key.alias("row_key"), F.inline(F.when(unpaired, F.array(missing)).otherwise(F.array(*found)))).filter("finding is not null")


def check_answers(t: Warehouse, saved: str, out: str) -> DataFrame:
    """Answer the 22 queries and compare with the answers that an earlier run
    left in ``saved``, which stays as it is.

    Rows pair by the query's key, else by position. Doubles may differ by 1%
    and wide decimals by 100 once rounded to cents; all else must be equal.
    Every difference goes to ``out/differences``. Returns ``query, saved_rows,
    live_rows, unpaired_rows, accepted, violations``.
    """
    spark = t["orders"].sparkSession
    save_answers(t, f"{out}/live")
    rows = []
    for q in POWER_QUERIES:
        (before, keys), (now, _) = _answer(spark, saved, q), _answer(spark, f"{out}/live", q)
        path = f"{out}/differences/query={q.name}"
        _differences(before, now, keys).write.parquet(path)
        counts = spark.read.parquet(path).agg(*(F.count_if(F.col("finding") == x) for x in ("unpaired", "accepted", "violation"))).first()
        rows.append((q.name, before.count(), now.count(), *counts))
    columns = "query string, saved_rows bigint, live_rows bigint, unpaired_rows bigint, accepted bigint, violations bigint"
    return _counts_frame(spark, rows, columns).orderBy("query")


def result_file_cells(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells of result sets given as text lines (``system, query, line_no,
    line``), for :func:`compare.compare_result_sets`.

    The first line names the columns; empty lines don't count. Rows are told
    apart by their place, columns by their number; ``classes`` (``query,
    column_no, class``) says how a column is compared.
    """
    lines = files.distinct().filter((F.col("line_no") > 1) & (F.trim("line") != ""))
    place = Window.partitionBy("system", "query").orderBy("line_no")
    cells = lines.select(
        "system", "query", F.row_number().over(place).cast("string").alias("row_key"), F.posexplode(F.split("line", r"\|"))
    ).withColumn("column_no", F.col("pos") + 1)
    kinds = classes.distinct().select("query", "column_no", "class")
    return cells.join(kinds, ["query", "column_no"], "left").select(
        "system", "query", "row_key", F.col("column_no").cast("string").alias("column_name"),
        F.when(F.coalesce("class", F.lit("str")) == "str", F.rtrim("col")).otherwise(F.trim("col")).alias("text"),
        F.trim("col").try_cast("decimal(38,10)").alias("number"), F.lit(True).alias("present"), "class",
    )
