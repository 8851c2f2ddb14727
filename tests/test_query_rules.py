"""Queries on small tables made up for the tests, with expected rows worked out
by hand. They hold ties, repeated rows, nulls and near misses."""

import datetime as dt
from decimal import Decimal

import pytest

from wholesail import schema
from wholesail.operators.joins import filter_by_few
from wholesail.plans import queries, variants

DAY = dt.date(1995, 6, 10)


def rows(spark, table, *given):
    """Rows of a table; columns that aren't given are null."""
    names = schema.column_names(table)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in given], schema.struct_type(table))


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def line(order, supplier, late, part=1, quantity=10, price=100, **more):
    return {
        "l_orderkey": order, "l_suppkey": supplier, "l_partkey": part, "l_linenumber": 1, "l_quantity": money(quantity),
        "l_extendedprice": money(price), "l_discount": money(0), "l_tax": money(0), "l_shipdate": DAY, "l_commitdate": DAY,
        "l_receiptdate": None if late is None else DAY + dt.timedelta(days=int(late)), **more,
    }


@pytest.fixture(scope="module")
def nations(spark):
    return {
        "region": rows(spark, "region", {"r_regionkey": 3, "r_name": "EUROPE"}, {"r_regionkey": 1, "r_name": "ASIA"}),
        "nation": rows(
            spark, "nation", {"n_nationkey": 1, "n_name": "GALMERE", "n_regionkey": 3},
            {"n_nationkey": 2, "n_name": "OSTERMARK", "n_regionkey": 3}, {"n_nationkey": 3, "n_name": "ESTRAVIA", "n_regionkey": 1},
        ),
    }


def test_minimum_cost_keeps_ties_and_ignores_other_regions(spark, nations):
    supplier = lambda k, nation, balance: {"s_suppkey": k, "s_name": f"s{k}", "s_nationkey": nation, "s_acctbal": money(balance)}
    offer = lambda part, k, cost: {"ps_partkey": part, "ps_suppkey": k, "ps_supplycost": None if cost is None else money(cost)}
    t = nations | {
        "part": rows(
            spark, "part", {"p_partkey": 1, "p_size": 15, "p_type": "LARGE BRASS"}, {"p_partkey": 2, "p_size": 15, "p_type": "BRASS PLATED"},
            {"p_partkey": 3, "p_size": 14, "p_type": "BRASS"},
        ),
        "supplier": rows(spark, "supplier", supplier(1, 1, 5), supplier(2, 2, 9), supplier(3, 3, 99), supplier(4, 1, 7)),
        "partsupp": rows(spark, "partsupp", offer(1, 1, 10), offer(1, 2, 10), offer(1, 3, 1), offer(1, 4, None), offer(2, 1, 1), offer(3, 1, 1)),
    }
    assert [(r.s_name, r.p_partkey) for r in queries.minimum_cost_supplier(t).collect()] == [("s2", 1), ("s1", 1)]


def test_small_quantity_revenue(spark):
    t = {
        "part": rows(
            spark, "part", {"p_partkey": 1, "p_brand": "Brand#23", "p_container": "MED BOX"}, {"p_partkey": 2, "p_brand": "Brand#23", "p_container": "MED BAG"},
        ),
        # The mean is (1 + 1 + 2 + 36) / 4 = 10; a fifth of it is 2, which isn't below itself.
        "lineitem": rows(
            spark, "lineitem", line(1, 1, 0, quantity=1, price=70), line(2, 1, 0, quantity=1, price=7), line(3, 1, 0, quantity=2, price=999),
            line(4, 1, 0, quantity=36, price=999), line(5, 1, 0, part=2, quantity=1, price=999), line(6, 1, 0, quantity=36) | {"l_quantity": None},
        ),
    }
    assert queries.small_quantity_order_revenue(t).collect()[0][0] == pytest.approx(11.0)


def test_suppliers_kept_orders_waiting(spark, nations):
    t = nations | {
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_name": f"s{k}", "s_nationkey": 3 if k < 3 else 1} for k in (1, 2, 3))),
        "orders": rows(spark, "orders", *({"o_orderkey": k, "o_orderstatus": "O" if k == 5 else "F"} for k in (1, 2, 3, 4, 5, 6, 6))),
        "lineitem": rows(
            spark, "lineitem",
            line(1, 1, 1), line(1, 1, 2), line(1, 3, 0),  # two late lines, other supplier in time
            line(2, 1, 1), line(2, 2, 1),  # both late
            line(3, 1, 1), line(3, 1, 1),  # no other supplier
            line(4, 3, 1), line(4, 1, 0),  # late, but of another nation
            line(5, 1, 1), line(5, 3, 0),  # not finished
            line(6, 2, 1), line(6, 3, None),  # the order is there twice
        ),
    }
    assert [tuple(r) for r in queries.suppliers_kept_orders_waiting(t).collect()] == [("s1", 2), ("s2", 2)]


def test_volume_shipping_in_both_directions(spark, nations):
    t = nations | {
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_nationkey": k} for k in (1, 2, 3))),
        "customer": rows(spark, "customer", *({"c_custkey": k, "c_nationkey": k} for k in (1, 2, 3))),
        "orders": rows(spark, "orders", *({"o_orderkey": k, "o_custkey": k} for k in (1, 2, 3))),
        "lineitem": rows(
            spark, "lineitem", line(1, 2, 0, price=10), line(1, 2, 0, price=10), line(2, 1, 0, price=5), line(1, 1, 0), line(3, 1, 0), line(2, 3, 0),
            line(2, 1, 0, l_shipdate=dt.date(1997, 1, 1)),
        ),
    }
    got = [(r.supp_nation, r.cust_nation, r.l_year, r.revenue) for r in queries.volume_shipping(t).collect()]
    assert got == [("GALMERE", "OSTERMARK", 1995, 5), ("OSTERMARK", "GALMERE", 1995, 20)]


@pytest.mark.parametrize("query", [queries.top_supplier, variants.top_supplier_cte])
def test_top_suppliers_tie(spark, query):
    t = {
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_name": f"s{k}"} for k in (1, 2, 3, 4))),
        "lineitem": rows(
            spark, "lineitem", *(line(k, s, 0, price=p, l_shipdate=d) for k, (s, p, d) in enumerate([
                (1, 60, dt.date(1996, 1, 1)), (1, 40, dt.date(1996, 3, 31)), (2, 100, dt.date(1996, 2, 1)), (3, 99, dt.date(1996, 2, 1)),
                (4, 999, dt.date(1996, 4, 1)),
            ])),
        ),
    }
    assert [(r.s_suppkey, r.total_revenue) for r in query(t).collect()] == [(1, 100), (2, 100)]


def test_pricing_summary_up_to_the_cutoff(spark):
    last, flags = dt.date(1998, 9, 2), {"l_returnflag": "N", "l_linestatus": "O"}
    same = line(1, 1, 0, quantity=10, price=100, **flags) | {"l_shipdate": last, "l_discount": money(0.1), "l_tax": money(0.05)}
    t = {"lineitem": rows(
        spark, "lineitem", same, same, line(2, 1, 0, quantity=1, price=1, l_returnflag="A", l_linestatus="F"),
        same | {"l_shipdate": last + dt.timedelta(days=1)}, same | {"l_shipdate": None},
    )}
    a, n = queries.pricing_summary(t).collect()
    assert (a.l_returnflag, a.count_order, n.l_returnflag, n.count_order) == ("A", 1, "N", 2)
    assert (n.sum_qty, n.sum_base_price, n.sum_disc_price, n.sum_charge) == (20, 200, 180, 189)
    assert (n.avg_qty, n.avg_price, n.avg_disc) == (10, 100, pytest.approx(0.1))


def test_shipping_priority(spark):
    date = dt.date(1995, 3, 15)
    order = lambda k, customer, days: {"o_orderkey": k, "o_custkey": customer, "o_orderdate": date + dt.timedelta(days=days), "o_shippriority": 0}
    shipped = lambda k, price, days: line(k, 1, 0, price=price) | {"l_shipdate": date + dt.timedelta(days=days)}
    t = {
        "customer": rows(spark, "customer", {"c_custkey": 1, "c_mktsegment": "BUILDING"}, {"c_custkey": 2, "c_mktsegment": "building"}, {"c_custkey": 3}),
        "orders": rows(spark, "orders", order(1, 1, -1), order(2, 1, -2), order(3, 1, 0), order(4, 2, -1), order(5, 3, -1), order(6, 1, -1)),
        "lineitem": rows(spark, "lineitem", shipped(1, 10, 1), shipped(1, 5, 1), shipped(1, 99, 0), shipped(2, 15, 1), *(shipped(k, 50, 1) for k in (3, 4, 5)), shipped(6, 50, 0)),
    }
    assert [(r.l_orderkey, r.revenue) for r in queries.shipping_priority(t).collect()] == [(2, 15), (1, 15)]


def test_order_priority_checking(spark):
    order = lambda k, day, priority: {"o_orderkey": k, "o_orderdate": dt.date(1993, *day), "o_orderpriority": priority}
    t = {
        "orders": rows(
            spark, "orders", order(1, (7, 1), "5-LOW"), order(1, (7, 1), "5-LOW"), order(2, (9, 30), None), order(3, (10, 1), "5-LOW"),
            order(4, (8, 1), "1-URGENT"), order(5, (8, 1), "1-URGENT"),
        ),
        "lineitem": rows(spark, "lineitem", line(1, 1, 1), line(1, 1, 2), line(2, 1, 1), line(3, 1, 1), line(4, 1, 0), line(5, 1, None)),
    }
    assert [tuple(r) for r in queries.order_priority_checking(t).collect()] == [("5-LOW", 2), (None, 1)]


def test_forecast_revenue_takes_exact_discount_bounds(spark):
    sold = lambda discount, quantity=23, day=(1994, 1, 1): line(1, 1, 0, quantity=quantity, price=100) | {
        "l_discount": money(discount), "l_shipdate": dt.date(*day)}
    given = [sold(0.05), sold(0.07), sold(0.07), sold(0.04), sold(0.08), sold(0.06, 24), sold(0.06, day=(1995, 1, 1)), sold(0.06) | {"l_quantity": None}]
    assert queries.forecast_revenue_change({"lineitem": rows(spark, "lineitem", *given)}).collect()[0][0] == 19
    assert queries.forecast_revenue_change({"lineitem": rows(spark, "lineitem", sold(0.04))}).collect()[0][0] is None


def test_shipping_modes_and_null_priorities(spark):
    day = dt.date(1994, 1, 1)
    late = lambda k, mode, ship=-2, commit=-1, receipt=0: {
        "l_orderkey": k, "l_shipmode": mode, **{f"l_{n}date": day + dt.timedelta(days=d) for n, d in (("ship", ship), ("commit", commit), ("receipt", receipt))}}
    t = {
        "orders": rows(spark, "orders", *({"o_orderkey": k, "o_orderpriority": p} for k, p in ((1, "2-HIGH"), (2, "3-MEDIUM"), (3, None)))),
        "lineitem": rows(
            spark, "lineitem", late(1, "MAIL"), late(1, "MAIL"), late(2, "MAIL"), late(3, "MAIL"), late(3, "SHIP"), late(1, "mail"), late(1, "AIR"),
            late(1, "MAIL", receipt=-1), late(1, "MAIL", ship=-1), late(1, "MAIL", receipt=365), late(9, "SHIP"),
        ),
    }
    assert [tuple(r) for r in queries.shipping_modes_priority(t).collect()] == [("MAIL", 2, 1), ("SHIP", 0, 0)]
    assert [tuple(r) for r in variants.shipping_modes_decode(t).collect()] == [("MAIL", 2, 2), ("SHIP", 0, 1)]


def test_promotion_effect(spark):
    sold = lambda part, price, day=30: line(1, 1, 0, part=part, price=price) | {"l_shipdate": dt.date(1995, 9, 1) + dt.timedelta(days=day - 1)}
    part = rows(spark, "part", *({"p_partkey": k, "p_type": x} for k, x in ((1, "PROMO TIN"), (2, "STANDARD PROMO"), (3, "promo tin"))))
    lines = [sold(1, 10), sold(1, 10, 1), sold(2, 30), sold(3, 30), sold(1, 99, 31), sold(1, 99, 0), sold(9, 99)]
    for query in (queries.promotion_effect, variants.promotion_effect_decode):
        assert query({"part": part, "lineitem": rows(spark, "lineitem", *lines)}).collect()[0][0] == pytest.approx(25)
        assert query({"part": part, "lineitem": rows(spark, "lineitem", sold(9, 1))}).collect()[0][0] is None


def test_large_orders_need_more_than_the_bound(spark):
    order = lambda k, price, day=1: {"o_orderkey": k, "o_custkey": 1, "o_totalprice": money(price), "o_orderdate": dt.date(1996, 1, day)}
    t = {
        "customer": rows(spark, "customer", {"c_custkey": 1, "c_name": "c1"}),
        "orders": rows(spark, "orders", order(1, 10), order(2, 20, 2), order(3, 20, 1), order(4, 5), order(4, 5)),
        "lineitem": rows(
            spark, "lineitem", line(1, 1, 0, quantity=300), line(2, 1, 0, quantity=301), line(3, 1, 0, quantity=151), line(3, 1, 0, quantity=150),
            line(4, 1, 0, quantity=400), line(5, 1, 0, quantity=400),
        ),
    }
    found = [(r.o_orderkey, r.sum_qty) for r in queries.large_volume_customer(t).collect()]
    assert found == [(3, 301), (2, 301), (4, 800)]


def test_discounted_revenue_bands(spark):
    part = lambda k, brand, container, size: {"p_partkey": k, "p_brand": f"Brand#{brand}", "p_container": container, "p_size": size}
    sold = lambda k, quantity, price, mode="AIR", how="DELIVER IN PERSON": line(1, 1, 0, part=k, quantity=quantity, price=price, l_shipmode=mode, l_shipinstruct=how)
    t = {
        "part": rows(spark, "part", part(1, 12, "SM PKG", 5), part(2, 23, "MED BAG", 10), part(3, 34, "LG CASE", 15), part(4, 12, "SM PKG", 6), part(5, 12, "MED BAG", 1), part(6, 12, "SM BOX", 0)),
        "lineitem": rows(
            spark, "lineitem", sold(1, 1, 1), sold(1, 11, 2), sold(1, 11, 2), sold(2, 10, 4, "AIR REG"), sold(2, 20, 8), sold(3, 30, 16),
            # None of these is in a band, is flown or is handed over.
            sold(1, 12, 99), sold(2, 9, 99), sold(3, 31, 99), sold(4, 5, 99), sold(5, 5, 99), sold(6, 5, 99), sold(1, 5, 99, "REG AIR"), sold(1, 5, 99, None), sold(1, 5, 99, how="NONE"),
        ),
    }
    assert queries.discounted_revenue(t).collect()[0][0] == 33


def test_promotion_needs_shipments_and_more_than_half_of_them(spark):
    offer = lambda part, k, stock: {"ps_partkey": part, "ps_suppkey": k, "ps_availqty": stock}
    sold = lambda part, k, quantity, year=1994: line(1, k, 0, part=part, quantity=quantity) | {"l_shipdate": dt.date(year, 1, 1)}
    t = {
        "nation": rows(spark, "nation", {"n_nationkey": 1, "n_name": "DORNVALE"}, {"n_nationkey": 2, "n_name": "GALMERE"}),
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_name": f"s{k}", "s_address": f"a{k}", "s_nationkey": 2 if k == 6 else 1} for k in range(1, 7))),
        "part": rows(spark, "part", {"p_partkey": 1, "p_name": "forest green"}, {"p_partkey": 2, "p_name": "dark forest"}, {"p_partkey": 3, "p_name": "forest"}),
        "partsupp": rows(
            spark, "partsupp", offer(1, 1, 6), offer(3, 1, 9), offer(1, 2, 5), offer(1, 3, 99), offer(2, 4, 99), offer(1, 5, 99), offer(1, 6, 99),
        ),
        # Supplier 1 has more than half of 11, supplier 2 exactly half of 10; 3 ships nothing, 5 only later.
        "lineitem": rows(spark, "lineitem", sold(1, 1, 10), sold(1, 1, 1), sold(3, 1, 1), sold(1, 2, 10), sold(2, 4, 1), sold(1, 5, 1, 1995), sold(1, 6, 1)),
    }
    assert [tuple(r) for r in queries.potential_part_promotion(t).collect()] == [("s1", "a1")]


def test_sales_opportunity(spark):
    customer = lambda k, phone, balance: {"c_custkey": k, "c_phone": phone, "c_acctbal": money(balance)}
    t = {
        # The mean of positive balances is (1 + 3 + 5 + 3) / 4 = 3.
        "customer": rows(
            spark, "customer", customer(1, "13-1", 1), customer(2, "13-2", 3), customer(3, "31-1", 5), customer(4, "31-2", -50),
            customer(5, "99-1", 99), customer(6, None, 99), customer(7, "13-3", 3),
        ),
        "orders": rows(spark, "orders", {"o_orderkey": 1, "o_custkey": 2}, {"o_orderkey": 2}),
    }
    assert [tuple(r) for r in queries.global_sales_opportunity(t).collect()] == [("31", 1, 5)]


def test_local_supplier_volume(spark, nations):
    order = lambda k, customer, day: {"o_orderkey": k, "o_custkey": customer, "o_orderdate": day}
    t = nations | {
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_nationkey": k} for k in (1, 2, 3)), {"s_suppkey": 4, "s_nationkey": None}),
        "customer": rows(spark, "customer", *({"c_custkey": k, "c_nationkey": k} for k in (1, 2, 3))),
        "orders": rows(
            spark, "orders", order(1, 1, dt.date(1994, 1, 1)), order(2, 2, dt.date(1994, 12, 31)), order(3, 1, dt.date(1995, 1, 1)),
            order(4, 3, dt.date(1994, 5, 5)), order(5, 1, None),
        ),
        "lineitem": rows(
            spark, "lineitem", line(1, 1, 0, price=10, l_discount=money("0.1")), line(1, 1, 0, price=10, l_discount=money("0.1")),
            line(1, 2, 0), line(1, 4, 0),  # the supplier is of another nation, or of none
            line(2, 2, 0, price=30), line(3, 1, 0), line(5, 1, 0),  # the second and third outside the year
            line(4, 3, 0),  # another region
        ),
    }
    expected = [("OSTERMARK", 30), ("GALMERE", 18)]
    assert [tuple(r) for r in queries.local_supplier_volume(t, region="EUROPE").collect()] == expected


def test_lines_are_filtered_by_few_keys_only(spark):
    lines = rows(spark, "lineitem", line(1, 1, 0), line(1, 2, 0), line(1, 2, 0), line(1, None, 0))
    keys = spark.createDataFrame([(2,), (2,), (3,)], "k long")
    assert filter_by_few(lines, "l_suppkey", keys).count() == 2
    assert filter_by_few(lines, "l_suppkey", keys, most=2).count() == 4


@pytest.mark.parametrize("query", [queries.national_market_share, variants.market_share_decode])
def test_market_share(spark, nations, query):
    steel = "ECONOMY ANODIZED STEEL"
    order = lambda k, customer, day: {"o_orderkey": k, "o_custkey": customer, "o_orderdate": day}
    t = nations | {
        "part": rows(spark, "part", {"p_partkey": 1, "p_type": steel}, {"p_partkey": 2, "p_type": steel + " PLATED"}),
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_nationkey": k} for k in (1, 2, 3))),
        "customer": rows(spark, "customer", *({"c_custkey": k, "c_nationkey": k} for k in (1, 3))),
        "orders": rows(
            spark, "orders", order(1, 1, dt.date(1995, 1, 1)), order(2, 1, dt.date(1996, 12, 31)), order(3, 1, dt.date(1997, 1, 1)),
            order(4, 3, dt.date(1995, 5, 5)),
        ),
        "lineitem": rows(
            spark, "lineitem",
            line(1, 1, 0, price=10), line(1, 1, 0, price=10), line(1, 3, 0, price=60),  # suppliers of any region count
            line(1, 1, 0, part=2), line(4, 1, 0), line(3, 1, 0),  # another type, region and year
            line(2, 2, 0, price=5),
        ),
    }
    found = [(r.o_year, float(r.mkt_share)) for r in query(t, nation="GALMERE", region="EUROPE", part_type=steel).collect()]
    assert found == [(1995, 0.25), (1996, 0.0)]


def test_product_type_profit(spark, nations):
    order = lambda k, day: {"o_orderkey": k, "o_orderdate": day}
    offer = lambda part, supplier, cost: {"ps_partkey": part, "ps_suppkey": supplier, "ps_supplycost": money(cost)}
    t = nations | {
        "part": rows(spark, "part", {"p_partkey": 1, "p_name": "dark greenish"}, {"p_partkey": 2, "p_name": "Green"}, {"p_partkey": 3, "p_name": None}),
        "supplier": rows(spark, "supplier", {"s_suppkey": 1, "s_nationkey": 1}, {"s_suppkey": 2, "s_nationkey": 2}),
        # The second supplier's offer is there twice, so its line counts twice.
        "partsupp": rows(spark, "partsupp", offer(1, 1, 3), offer(1, 2, 1), offer(1, 2, 1), offer(2, 1, 1), offer(3, 1, 1)),
        "orders": rows(spark, "orders", order(1, dt.date(1995, 12, 31)), order(2, dt.date(1996, 1, 1))),
        "lineitem": rows(
            spark, "lineitem", line(1, 1, 0, quantity=2, price=10), line(2, 1, 0, quantity=5, price=10), line(2, 2, 0, quantity=4, price=10),
            line(1, 1, 0, part=2), line(1, 1, 0, part=3), line(1, 3, 0),  # other names, and no offer
        ),
    }
    assert [tuple(r) for r in queries.product_type_profit(t).collect()] == [("GALMERE", 1996, -5), ("GALMERE", 1995, 4), ("OSTERMARK", 1996, 12)]


def test_returned_items(spark, nations):
    order = lambda k, customer, day: {"o_orderkey": k, "o_custkey": customer, "o_orderdate": day}
    back = {"l_returnflag": "R"}
    t = nations | {
        "customer": rows(spark, "customer", *({"c_custkey": k, "c_name": f"c{k}", "c_nationkey": 1} for k in range(1, 26))),
        "orders": rows(
            spark, "orders", *(order(k, k, dt.date(1993, 10, 1)) for k in range(1, 24)), order(24, 24, dt.date(1994, 1, 1)),
            order(25, 25, dt.date(1993, 12, 31)),
        ),
        "lineitem": rows(
            spark, "lineitem", *(line(k, 1, 0, price=5, **back) for k in range(1, 25)), line(25, 1, 0, price=4, **back), line(25, 1, 0, price=4, **back),
            line(3, 1, 0, price=99, l_returnflag="A"), line(3, 1, 0, price=99),
        ),
    }
    found = [(r.c_custkey, r.revenue) for r in queries.returned_item_reporting(t).collect()]
    assert found == [(25, 8)] + [(k, 5) for k in range(1, 20)]  # ties by key, up to twenty rows


def test_important_stock(spark, nations):
    offer = lambda part, supplier, cost, available: {
        "ps_partkey": part, "ps_suppkey": supplier, "ps_supplycost": None if cost is None else money(cost), "ps_availqty": available,
    }
    t = nations | {
        "supplier": rows(spark, "supplier", *({"s_suppkey": k, "s_nationkey": 2 if k == 3 else 1} for k in (1, 2, 3))),
        "partsupp": rows(
            spark, "partsupp", offer(1, 1, 10, 3), offer(1, 2, 10, 3), offer(2, 1, 10, 2), offer(2, 1, 10, 1), offer(3, 1, 10, 1),
            offer(4, 3, 10, 99), offer(5, 1, None, 9),
        ),
    }
    # A tenth of 100 is 10, which part 3 has but doesn't exceed.
    assert [tuple(r) for r in queries.important_stock(t, fraction="0.1").collect()] == [(1, 60), (2, 30)]
