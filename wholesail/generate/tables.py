"""Distributed generation of the eight tables at any scale factor.

Every table is ``spark.range`` over its row numbers plus column
expressions, one narrow stage with a task per slice of rows: a row depends
only on its number (see :mod:`wholesail.generate.rng`), so the tables are
the same for any number of tasks, a chunk equals the same rows of a full
run, and a lost task is simply recomputed. An order and its one to seven
lines are drawn from the same row number, so the two never meet in a join or
shuffle.

Keys, numbers, dates, flags, list picks and comment lengths follow the
benchmark generator's rules draw for draw. Comment and address text is
drawn per row from the same grammar and alphabet but cannot be the
generator's byte for byte, since it slices one long sequential text.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.catalog import Warehouse
from wholesail.generate import dists, rng
from wholesail.generate.prose import prose, random_text

ROWS_PER_TASK = 50_000
ROWS_PER_CHECK = 200_000
# Tables whose rows are made from the row numbers of another.
BASE_TABLES = {"partsupp": "part", "lineitem": "orders"}
EPOCH = dt.date(dists.START_YEAR, 1, 1)


def row_count(table: str, sf: float) -> int:
    return max(1, int(dists.BASE_ROWS[table] * sf))


def _rows(spark: SparkSession, lo: int, hi: int, tasks: int | None) -> DataFrame:
    """Row numbers ``lo..hi`` as column ``i``."""
    n = max(0, hi - lo + 1)
    parts = tasks or max(1, -(-n // ROWS_PER_TASK))
    return spark.range(lo, hi + 1, 1, parts).select(F.col("id").alias("i"))


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(15,2)")


def _day(offset: Column) -> Column:
    return F.date_add(F.lit(EPOCH), offset.cast("int"))


def _length(table: str) -> tuple[int, int]:
    mean = dists.COMMENT_MEAN[table]
    return int(mean * 0.4), int(mean * 1.6)


def _comment(stream: rng.Stream, table: str, key: Column, i: Column, draw: int | Column = 2) -> Column:
    lo, hi = _length(table)
    return prose(key, f"{table}_comment", stream.uniform(lo, hi, i, draw))


def _address(stream: rng.Stream, table: str, key: Column, i: Column) -> Column:
    length = stream.uniform(int(dists.ADDRESS_MEAN * 0.4), int(dists.ADDRESS_MEAN * 1.6), i, 1)
    return random_text(key, f"{table}_address", length)


def _phone(stream: rng.Stream, nation: Column, i: Column) -> Column:
    return F.format_string(
        "%02d-%03d-%03d-%04d",
        (nation + 10).cast("int"),
        stream.uniform(100, 999, i, 1).cast("int"),
        stream.uniform(100, 999, i, 2).cast("int"),
        stream.uniform(1000, 9999, i, 3).cast("int"),
    )


def retail_cents(partkey: Column) -> Column:
    return F.lit(90000) + F.pmod(F.floor(partkey / 10), F.lit(20001)) + F.pmod(partkey, F.lit(1000)) * 100


def offer_supplier(partkey: Column, offer: Column, suppliers: int) -> Column:
    """Supplier key of a part's offer 0 to 3."""
    step = F.lit(suppliers // dists.SUPPLIERS_PER_PART) + F.floor((partkey - 1) / suppliers)
    return F.pmod(partkey + offer * step, F.lit(suppliers)) + 1


def sparse_key(index: Column, seq: int | Column) -> Column:
    """Order key of order number ``index``: 8 keys used in each 32."""
    seq_c = seq if isinstance(seq, Column) else F.lit(seq)
    return F.shiftleft(F.shiftright(index, 3), 5) + F.shiftleft(seq_c, 3) + index.bitwiseAND(F.lit(7))


def gen_region(spark: SparkSession) -> DataFrame:
    i = F.col("i")
    names = F.array(*[F.lit(r) for r in dists.REGIONS])
    return _rows(spark, 1, len(dists.REGIONS), 1).select(
        (i - 1).cast("int").alias("r_regionkey"),
        F.element_at(names, i.cast("int")).alias("r_name"),
        _comment(rng.R_COMMENT, "region", i, i).alias("r_comment"),
    )


def gen_nation(spark: SparkSession) -> DataFrame:
    i = F.col("i")
    running, regions = 0, []
    for _, step in dists.NATIONS:
        running += step
        regions.append(running)
    names = F.array(*[F.lit(n) for n, _ in dists.NATIONS])
    keys = F.array(*[F.lit(r) for r in regions])
    return _rows(spark, 1, len(dists.NATIONS), 1).select(
        (i - 1).cast("int").alias("n_nationkey"),
        F.element_at(names, i.cast("int")).alias("n_name"),
        F.element_at(keys, i.cast("int")).cast("int").alias("n_regionkey"),
        _comment(rng.N_COMMENT, "nation", i, i).alias("n_comment"),
    )


def gen_supplier(spark: SparkSession, sf: float, lo: int = 1, hi: int | None = None, tasks=None) -> DataFrame:
    n = row_count("supplier", sf)
    i = F.col("i")
    nation = rng.S_NATION.uniform(0, len(dists.NATIONS) - 1, i)
    base = _rows(spark, lo, hi or n, tasks).select(
        i,
        nation.alias("nation"),
        _comment(rng.S_COMMENT, "supplier", i, i).alias("text"),
    )
    # The planted remark: "Customer " somewhere in the comment and, after
    # some noise, "Complaints" or "Recommends".
    clen = F.length("text")
    span = len(dists.REMARK_BASE) + len(dists.REMARK_COMPLAINT)
    noise = rng.REMARK_NOISE.uniform(F.lit(0), clen - span, i)
    offset = rng.REMARK_OFFSET.uniform(F.lit(0), clen - (F.lit(span) + noise), i)
    planted = rng.REMARK_PRESS.uniform(1, 10000, i) <= dists.REMARK_PER_10000
    praise = rng.REMARK_KIND.uniform(0, 100, i) >= 50
    word = F.when(praise, F.lit(dists.REMARK_PRAISE)).otherwise(F.lit(dists.REMARK_COMPLAINT))
    with_base = F.overlay(F.col("text"), F.lit(dists.REMARK_BASE), (offset + 1).cast("int"))
    with_word = F.overlay(with_base, word, (offset + 1 + len(dists.REMARK_BASE) + noise).cast("int"))
    return base.select(
        i.alias("s_suppkey"),
        F.format_string("Supplier#%09d", i).alias("s_name"),
        _address(rng.S_ADDRESS, "supplier", i, i).alias("s_address"),
        F.col("nation").cast("int").alias("s_nationkey"),
        _phone(rng.S_PHONE, F.col("nation"), i).alias("s_phone"),
        _money(rng.S_BALANCE.uniform(-99999, 999999, i)).alias("s_acctbal"),
        F.when(planted, with_word).otherwise(F.col("text")).alias("s_comment"),
    )


def gen_customer(spark: SparkSession, sf: float, lo: int = 1, hi: int | None = None, tasks=None) -> DataFrame:
    n = row_count("customer", sf)
    i = F.col("i")
    nation = rng.C_NATION.uniform(0, len(dists.NATIONS) - 1, i)
    return _rows(spark, lo, hi or n, tasks).select(i, nation.alias("nation")).select(
        i.alias("c_custkey"),
        F.format_string("Customer#%09d", i).alias("c_name"),
        _address(rng.C_ADDRESS, "customer", i, i).alias("c_address"),
        F.col("nation").cast("int").alias("c_nationkey"),
        _phone(rng.C_PHONE, F.col("nation"), i).alias("c_phone"),
        _money(rng.C_BALANCE.uniform(-99999, 999999, i)).alias("c_acctbal"),
        rng.C_SEGMENT.pick(dists.SEGMENTS, i).alias("c_mktsegment"),
        _comment(rng.C_COMMENT, "customer", i, i).alias("c_comment"),
    )


def with_part_name(df: DataFrame, i: Column) -> DataFrame:
    """Adds ``p_name``: the first five places of a shuffle of the 92
    colours, which only the first five swaps decide.

    Swap k exchanges place k with a later one, ``_pick{k}``. So a place holds
    its own colour, unless an earlier swap picked it: then it holds what was in
    that swap's own place, ``_moved``."""
    places = range(5)
    last = len(dists.COLORS) - 1
    df = df.withColumns({f"_pick{k}": rng.P_NAME.uniform(k, last, i, k + 1).cast("int") for k in places})

    def held(place: Column, swap: int) -> Column:
        """Colour number in ``place`` before swap ``swap``."""
        return F.coalesce(*(F.when(F.col(f"_pick{j}") == place, F.col(f"_moved{j}")) for j in reversed(range(swap))), place)

    for k in places:
        df = df.withColumn(f"_moved{k}", held(F.lit(k), k))
    colors = F.array(*[F.lit(c) for c in dists.COLORS])
    chosen = [F.element_at(colors, held(F.col(f"_pick{k}"), k) + 1) for k in places]
    return df.withColumn("p_name", F.concat_ws(" ", *chosen)).drop(*(f"_{c}{k}" for c in ("pick", "moved") for k in places))


def gen_part(spark: SparkSession, sf: float, lo: int = 1, hi: int | None = None, tasks=None) -> DataFrame:
    n = row_count("part", sf)
    i = F.col("i")
    mfgr = rng.P_MFGR.uniform(1, 5, i)
    brand = rng.P_BRAND.uniform(1, 5, i)
    named = with_part_name(_rows(spark, lo, hi or n, tasks), i)
    return named.select(
        i.alias("p_partkey"),
        "p_name",
        F.format_string("Manufacturer#%d", mfgr.cast("int")).alias("p_mfgr"),
        F.format_string("Brand#%d", (mfgr * 10 + brand).cast("int")).alias("p_brand"),
        rng.P_TYPE.pick(dists.PART_TYPES, i).alias("p_type"),
        rng.P_SIZE.uniform(1, 50, i).cast("int").alias("p_size"),
        rng.P_CONTAINER.pick(dists.CONTAINERS, i).alias("p_container"),
        _money(retail_cents(i)).alias("p_retailprice"),
        _comment(rng.P_COMMENT, "part", i, i).alias("p_comment"),
    )


def gen_partsupp(spark: SparkSession, sf: float, lo: int = 1, hi: int | None = None, tasks=None) -> DataFrame:
    n = row_count("part", sf)
    suppliers = row_count("supplier", sf)
    i = F.col("i")
    parts = _rows(spark, lo, hi or n, tasks)
    offers = parts.select(i, F.explode(F.sequence(F.lit(0), F.lit(dists.SUPPLIERS_PER_PART - 1))).alias("s"))
    s = F.col("s")
    lo_len, hi_len = _length("partsupp")
    return offers.select(
        i.alias("ps_partkey"),
        offer_supplier(i, s, suppliers).cast("bigint").alias("ps_suppkey"),
        rng.PS_QTY.uniform(1, 9999, i, s + 1).cast("int").alias("ps_availqty"),
        _money(rng.PS_COST.uniform(100, 100000, i, s + 1)).alias("ps_supplycost"),
        prose(i * 4 + s, "partsupp_comment", rng.PS_COMMENT.uniform(lo_len, hi_len, i, s * 2 + 2)).alias(
            "ps_comment"
        ),
    )


def _order_rows(spark: SparkSession, lo: int, hi: int, tasks, seq: int | Column, draw_row: Column) -> DataFrame:
    """Orders numbered ``lo..hi``, with what both their own columns and their
    lines are drawn from: ``r, o_orderkey, odate, n_lines`` and the powers of
    the first draw of an order, ``once``, and of the one before its first line,
    ``before``.

    ``draw_row`` is the row number the draws are taken at (the order
    number for base data)."""
    r, first = F.col("r"), F.col("once")
    return (
        _rows(spark, lo, hi, tasks)
        .select(draw_row.alias("r"), sparse_key(F.col("i"), seq).alias("o_orderkey"))
        .select("r", "o_orderkey", rng.O_DATE.power(r).alias("once"), rng.L_SHIP.power(r, 0).alias("before"))
        .select(
            "*",
            rng.O_DATE.uniform_at(0, dists.ORDER_DATE_SPAN, first).alias("odate"),
            rng.O_LINES.uniform_at(1, dists.MAX_LINES, first).alias("n_lines"),
        )
    )


LINE_NUMBERS = range(1, dists.MAX_LINES + 1)


def _ship_day(power: Column, line: int = 0) -> Column:
    return F.col("odate") + rng.L_SHIP.uniform_at(1, 121, power, line)


def _receipt_day(power: Column, line: int = 0) -> Column:
    return _ship_day(power, line) + rng.L_RECEIPT.uniform_at(1, 30, power, line)


def _orders(rows: DataFrame, sf: float) -> DataFrame:
    """Orders of :func:`_order_rows`. Of their lines, only what the status and
    the total price depend on is drawn. The few lines there can be are written
    out, since Spark compiles that, but not the body of a lambda."""
    customers, parts = row_count("customer", sf), row_count("part", sf)
    r, first, before, n_lines = (F.col(c) for c in ("r", "once", "before", "n_lines"))
    c = rng.O_CUSTOMER.uniform_at(1, customers, first)
    c1 = F.when(F.pmod(c, F.lit(3)) == 0, F.least(c + 1, F.lit(customers))).otherwise(c)
    custkey = F.when(F.pmod(c1, F.lit(3)) == 0, c1 - 1).otherwise(c1)

    def charge(j: int) -> Column:
        price = retail_cents(rng.L_PART.uniform_at(1, parts, before, j)) * rng.L_QTY.uniform_at(1, 50, before, j)
        net = F.floor(price * (F.lit(100) - rng.L_DISCOUNT.uniform_at(0, 10, before, j)) / 100)
        return F.floor(net * (F.lit(100) + rng.L_TAX.uniform_at(0, 8, before, j)) / 100).cast("bigint")

    total = reduce(add, (F.when(n_lines >= j, charge(j)).otherwise(0) for j in LINE_NUMBERS))
    shipped = reduce(add, (((n_lines >= j) & (_ship_day(before, j) <= dists.CURRENT_DAY)).cast("int") for j in LINE_NUMBERS))
    status = F.when(shipped == n_lines, "F").when(shipped == 0, "O").otherwise("P")
    clerks = max(int(sf * dists.CLERKS_PER_SCALE), dists.CLERKS_PER_SCALE)
    return rows.select(
        "o_orderkey",
        custkey.alias("o_custkey"),
        status.alias("o_orderstatus"),
        _money(total).alias("o_totalprice"),
        _day(F.col("odate")).alias("o_orderdate"),
        rng.O_PRIORITY.pick_at(dists.PRIORITIES, first).alias("o_orderpriority"),
        F.format_string("Clerk#%09d", rng.O_CLERK.uniform_at(1, clerks, first)).alias("o_clerk"),
        F.lit(0).alias("o_shippriority"),
        _comment(rng.O_COMMENT, "orders", F.col("o_orderkey"), r).alias("o_comment"),
    )


def _lines(rows: DataFrame, sf: float) -> DataFrame:
    """Lines of the orders of :func:`_order_rows`. Each is a row of its own
    before its columns are drawn."""
    parts, suppliers = row_count("part", sf), row_count("supplier", sf)
    before, j, p = F.col("before"), F.col("j"), F.col("power")
    cut = dists.CURRENT_DAY
    steps = F.array(*[F.lit(pow(rng.MULTIPLIER, k, rng.MODULUS)).cast("bigint") for k in LINE_NUMBERS])
    # Only lines received by the cut draw a return flag, so the draw number is
    # the count of such lines up to this one.
    flag_draw = reduce(add, (((j >= k) & (_receipt_day(before, k) <= cut)).cast("int") for k in LINE_NUMBERS))
    lines = (
        rows.select("o_orderkey", "odate", "before", F.explode(F.sequence(F.lit(1), F.col("n_lines"))).alias("j"))
        .select("*", rng.times(before, F.element_at(steps, j.cast("int"))).alias("power"))
        .select(
            "o_orderkey", "odate", "before", "j", "power",
            rng.L_PART.uniform_at(1, parts, p).alias("partkey"),
            rng.L_QTY.uniform_at(1, 50, p).alias("quantity"),
            _ship_day(p).alias("ship"), _receipt_day(p).alias("receipt"),
            F.element_at(steps, F.greatest(flag_draw, F.lit(1))).alias("flag_step"),
        )
    )
    partkey, quantity, ship, receipt = (F.col(c) for c in ("partkey", "quantity", "ship", "receipt"))
    flag = rng.L_FLAG.pick_at(dists.RETURN_FLAGS, rng.times(before, F.col("flag_step")))
    # Comments have twice the budget and use every other draw.
    length = rng.L_COMMENT.uniform_at(*_length("lineitem"), rng.times(p, p))
    return lines.select(
        F.col("o_orderkey").alias("l_orderkey"),
        partkey.alias("l_partkey"),
        offer_supplier(partkey, rng.L_SUPP.uniform_at(0, 3, p), suppliers).alias("l_suppkey"),
        j.cast("int").alias("l_linenumber"),
        quantity.cast("decimal(15,2)").alias("l_quantity"),
        _money(retail_cents(partkey) * quantity).alias("l_extendedprice"),
        _money(rng.L_DISCOUNT.uniform_at(0, 10, p)).alias("l_discount"),
        _money(rng.L_TAX.uniform_at(0, 8, p)).alias("l_tax"),
        F.when(receipt <= cut, flag).otherwise(F.lit("N")).alias("l_returnflag"),
        F.when(ship <= cut, "F").otherwise("O").alias("l_linestatus"),
        _day(ship).alias("l_shipdate"),
        _day(F.col("odate") + rng.L_COMMIT.uniform_at(30, 90, p)).alias("l_commitdate"),
        _day(receipt).alias("l_receiptdate"),
        rng.L_INSTRUCT.pick_at(dists.INSTRUCTIONS, p).alias("l_shipinstruct"),
        rng.L_MODE.pick_at(dists.SHIP_MODES, p).alias("l_shipmode"),
        prose(F.col("o_orderkey") * 8 + j, "lineitem_comment", length).alias("l_comment"),
    )


def gen_orders_and_lines(spark: SparkSession, sf: float, lo: int = 1, hi: int | None = None, tasks=None):
    """``(orders, lineitem)`` for order numbers ``lo..hi``."""
    rows = _order_rows(spark, lo, hi or row_count("orders", sf), tasks, 0, F.col("i"))
    return _orders(rows, sf), _lines(rows, sf)


def generate_warehouse(spark: SparkSession, sf: float, tasks: int | None = None) -> Warehouse:
    """All eight tables at scale ``sf``, as lazy DataFrames."""
    orders, lineitem = gen_orders_and_lines(spark, sf, tasks=tasks)
    return {
        "region": gen_region(spark),
        "nation": gen_nation(spark),
        "supplier": gen_supplier(spark, sf, tasks=tasks),
        "part": gen_part(spark, sf, tasks=tasks),
        "partsupp": gen_partsupp(spark, sf, tasks=tasks),
        "customer": gen_customer(spark, sf, tasks=tasks),
        "orders": orders,
        "lineitem": lineitem,
    }


GENERATORS = {
    "supplier": gen_supplier,
    "part": gen_part,
    "partsupp": gen_partsupp,
    "customer": gen_customer,
}


def gen_chunk(spark: SparkSession, table: str, sf: float, chunks: int, step: int) -> DataFrame:
    """Chunk ``step`` (from 1) of ``chunks`` of a table: an equal share of
    its row numbers, identical to the same rows of a full run. Lineitem
    chunks are ranges of orders."""
    if table in ("region", "nation"):
        return gen_region(spark) if table == "region" else gen_nation(spark)
    n = row_count(BASE_TABLES.get(table, table), sf)
    lo = (step - 1) * n // chunks + 1
    hi = step * n // chunks
    if table in ("orders", "lineitem"):
        orders, lineitem = gen_orders_and_lines(spark, sf, lo, hi)
        return orders if table == "orders" else lineitem
    return GENERATORS[table](spark, sf, lo, hi)


def refresh_size(sf: float) -> int:
    """New orders, and delete keys, per refresh batch."""
    return max(1, int(1500 * sf))


def gen_refresh_batch(spark: SparkSession, sf: float, batch: int):
    """Refresh batch ``batch``: ``(new_orders, new_lines, delete_keys)``.

    Batch n covers order numbers (n - 1) * K + 1 to n * K; new orders take
    the keys of those numbers in the next unused slice of the sparse key
    space and draw after the base orders; the delete keys are the base
    orders of the same numbers."""
    k = refresh_size(sf)
    lo, hi = (batch - 1) * k + 1, batch * k
    base_orders = row_count("orders", sf)
    rows = _order_rows(spark, lo, hi, None, 1 + batch // 1000, F.col("i") + F.lit(base_orders))
    deletes = _rows(spark, lo, hi, None).select(
        F.lit(batch).alias("batch"), sparse_key(F.col("i"), batch // 1000).alias("o_orderkey")
    )
    return _orders(rows, sf), _lines(rows, sf), deletes


def fingerprint(df: DataFrame, key: list[str]) -> DataFrame:
    """``row_count, checksum, last_row``: exact count, a decimal sum of
    per-row hashes (order-independent) and the hash of the row with the
    largest key."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.select(h.alias("h"), F.struct(*key).alias("k")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("h").cast("decimal(38,0)")).alias("checksum"),
        F.max_by("h", "k").alias("last_row"),
    )


def check_reproducible(
    spark: SparkSession,
    sf: float,
    root: str,
    tables=("part", "partsupp", "orders", "lineitem"),
    parallelisms=(1, 3, 8),
    chunks: int = 4,
) -> DataFrame:
    """Fingerprints of tables generated with different task counts, and of
    the same table assembled from ``chunks`` separately generated chunks;
    equal rows mean parallelism changes nothing. ``parallelisms`` count tasks
    for each ``ROWS_PER_CHECK`` rows, so no task grows with the table. Each run is written under
    ``root`` first and fingerprinted from storage, so every job plans one
    generation only."""
    parts = []
    for table in tables:
        key = list(schema.PRIMARY_KEYS[table])
        slices = -(-row_count(BASE_TABLES.get(table, table), sf) // ROWS_PER_CHECK)
        runs = {}
        for tasks in (n * slices for n in parallelisms):
            path = f"{root}/{table}/tasks={tasks}"
            if table in ("orders", "lineitem"):
                o, l = gen_orders_and_lines(spark, sf, tasks=tasks)
                (o if table == "orders" else l).write.parquet(path)
            else:
                GENERATORS[table](spark, sf, tasks=tasks).write.parquet(path)
            runs[f"{tasks} tasks"] = path
        path = f"{root}/{table}/chunked"
        for step in range(1, chunks + 1):
            gen_chunk(spark, table, sf, chunks, step).write.mode("append").parquet(path)
        runs[f"{chunks} chunks"] = path
        for run, path in runs.items():
            parts.append(
                fingerprint(spark.read.parquet(path), key).select(
                    F.lit(table).alias("table_name"), F.lit(run).alias("run"), "*"
                )
            )
    return reduce(DataFrame.unionByName, parts)
