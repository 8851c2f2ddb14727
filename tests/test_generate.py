"""The distributed generator against a row-at-a-time model of the same
rules, plus scale, chunk and parallelism properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wholesail.generate import dists, rng
from wholesail.generate import tables as gen

M = rng.MODULUS


def _u(stream, lo, hi, row, draw=1):
    state = stream.seed * pow(rng.MULTIPLIER, (row - 1) * stream.budget + draw, M) % M
    return lo + int(state / float(M) * (hi - lo + 1))


def model_part(p):
    colors = list(dists.COLORS)
    for place in range(5):
        k = _u(rng.P_NAME, place, 91, p, place + 1)
        colors[place], colors[k] = colors[k], colors[place]
    m, b = _u(rng.P_MFGR, 1, 5, p), _u(rng.P_BRAND, 1, 5, p)
    return (
        p, " ".join(colors[:5]), f"Manufacturer#{m}", f"Brand#{m * 10 + b}",
        dists.PART_TYPES[_u(rng.P_TYPE, 1, 150, p) - 1], _u(rng.P_SIZE, 1, 50, p),
        dists.CONTAINERS[_u(rng.P_CONTAINER, 1, 40, p) - 1],
        f"{(90000 + (p // 10) % 20001 + 100 * (p % 1000)) / 100:.2f}",
        _u(rng.P_COMMENT, 5, 22, p, 2),
    )


def model_order(i, sf):
    customers = int(150000 * sf)
    parts, suppliers = int(200000 * sf), int(10000 * sf)
    c = _u(rng.O_CUSTOMER, 1, customers, i)
    if c % 3 == 0:
        c = min(c + 1, customers)
        if c % 3 == 0:
            c -= 1
    od = _u(rng.O_DATE, 0, dists.ORDER_DATE_SPAN, i)

    def day(n):
        return dt.date(1992, 1, 1) + dt.timedelta(days=n)

    n = _u(rng.O_LINES, 1, 7, i)
    total, shipped, flags, lines = 0, 0, 0, []
    for j in range(1, n + 1):
        q, d, t = _u(rng.L_QTY, 1, 50, i, j), _u(rng.L_DISCOUNT, 0, 10, i, j), _u(rng.L_TAX, 0, 8, i, j)
        pk = _u(rng.L_PART, 1, parts, i, j)
        s = _u(rng.L_SUPP, 0, 3, i, j)
        sk = (pk + s * (suppliers // 4 + (pk - 1) // suppliers)) % suppliers + 1
        price = (90000 + (pk // 10) % 20001 + 100 * (pk % 1000)) * q
        total += (price * (100 - d) // 100) * (100 + t) // 100
        sd = od + _u(rng.L_SHIP, 1, 121, i, j)
        cd = od + _u(rng.L_COMMIT, 30, 90, i, j)
        rd = sd + _u(rng.L_RECEIPT, 1, 30, i, j)
        if rd <= dists.CURRENT_DAY:
            flags += 1
            flag = dists.RETURN_FLAGS[_u(rng.L_FLAG, 1, 2, i, flags) - 1]
        else:
            flag = "N"
        status = "F" if sd <= dists.CURRENT_DAY else "O"
        shipped += status == "F"
        lines.append((j, pk, sk, q, f"{price / 100:.2f}", f"{d / 100:.2f}", f"{t / 100:.2f}", flag, status,
                      day(sd), day(cd), day(rd), dists.INSTRUCTIONS[_u(rng.L_INSTRUCT, 1, 4, i, j) - 1],
                      dists.SHIP_MODES[_u(rng.L_MODE, 1, 7, i, j) - 1], _u(rng.L_COMMENT, 10, 43, i, 2 * j)))
    status = "F" if shipped == n else ("O" if shipped == 0 else "P")
    key = (i >> 3 << 5) + (i & 7)
    order = (key, c, status, f"{total / 100:.2f}", day(od), dists.PRIORITIES[_u(rng.O_PRIORITY, 1, 5, i) - 1],
             f"Clerk#{_u(rng.O_CLERK, 1, max(int(sf * 1000), 1000), i):09d}", _u(rng.O_COMMENT, 19, 78, i, 2))
    return order, lines


@pytest.mark.parametrize("sf", [1, 0.01])
def test_parts_follow_the_rules(spark, sf):
    got = gen.gen_chunk(spark, "part", sf, 100, 1).orderBy("p_partkey").limit(20).collect()
    for r in got:
        want = model_part(r.p_partkey)
        have = (r.p_partkey, r.p_name, r.p_mfgr, r.p_brand, r.p_type, r.p_size, r.p_container,
                f"{r.p_retailprice:.2f}", len(r.p_comment))
        assert have == want


def test_orders_and_lines_follow_the_rules(spark):
    sf = 0.01
    orders, lines = gen.gen_orders_and_lines(spark, sf, 1, 40)
    by_key = {}
    for r in lines.collect():
        by_key.setdefault(r.l_orderkey, []).append(r)
    for o in orders.collect():
        index = (o.o_orderkey >> 5 << 3) + (o.o_orderkey & 7)
        want_order, want_lines = model_order(index, sf)
        assert (o.o_orderkey, o.o_custkey, o.o_orderstatus, f"{o.o_totalprice:.2f}", o.o_orderdate,
                o.o_orderpriority, o.o_clerk, len(o.o_comment)) == want_order
        have = sorted(
            (r.l_linenumber, r.l_partkey, r.l_suppkey, int(r.l_quantity), f"{r.l_extendedprice:.2f}",
             f"{r.l_discount:.2f}", f"{r.l_tax:.2f}", r.l_returnflag, r.l_linestatus, r.l_shipdate,
             r.l_commitdate, r.l_receiptdate, r.l_shipinstruct, r.l_shipmode, len(r.l_comment))
            for r in by_key[o.o_orderkey]
        )
        assert have == want_lines


def test_published_row_counts(spark):
    t = gen.generate_warehouse(spark, 0.01)
    counts = {name: df.count() for name, df in t.items()}
    assert counts == {
        "region": 5, "nation": 25, "supplier": 100, "part": 2000, "partsupp": 8000,
        "customer": 1500, "orders": 15000, "lineitem": 60175,
    }


def test_chunks_and_task_counts_agree(spark, tmp_path):
    found = gen.check_reproducible(
        spark, 0.002, str(tmp_path), tables=("partsupp", "lineitem"), parallelisms=(1, 5)
    ).collect()
    assert len(found) == 6
    for table in ("partsupp", "lineitem"):
        runs = {(r.row_count, r.checksum, r.last_row) for r in found if r.table_name == table}
        assert len(runs) == 1


def test_checked_task_counts_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gen, "ROWS_PER_CHECK", 150)
    found = gen.check_reproducible(spark, 0.002, str(tmp_path), tables=("part",), parallelisms=(1, 2), chunks=2).collect()
    assert sorted(r.run for r in found) == ["2 chunks", "3 tasks", "6 tasks"]
    assert len({(r.row_count, r.checksum, r.last_row) for r in found}) == 1


def test_lines_share_their_powers(spark):
    """Drawing each column from the start takes most of a run's time."""
    _, lines = gen.gen_orders_and_lines(spark, 0.01)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at([1,16807,") <= 2


def test_supplier_remarks_are_planted(spark):
    suppliers = gen.gen_supplier(spark, 1, 1, 10000)
    planted = suppliers.filter(F.col("s_comment").like("%Customer %Complaints%") | F.col("s_comment").like("%Customer %Recommends%"))
    assert 0 < planted.count() < 40
    assert suppliers.filter(F.length("s_comment") > 101).count() == 0


def test_refresh_batch_keys(spark):
    orders, lines, deletes = gen.gen_refresh_batch(spark, 1, 75)
    assert orders.agg(F.min("o_orderkey")).first()[0] == 444009
    assert deletes.agg(F.min("o_orderkey")).first()[0] == 444001
    assert orders.count() == 1500 and deletes.count() == 1500
    assert lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti").count() == 0
