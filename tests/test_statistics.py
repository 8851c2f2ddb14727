"""The most frequent keys, on rows made up for the test."""

import datetime as dt

from wholesail import schema
from wholesail.operators import statistics


def test_hot_keys(spark):
    def table(name, **columns):
        size = len(next(iter(columns.values()), []))
        rows = [tuple(columns[c][i] if c in columns else None for c in schema.column_names(name)) for i in range(size)]
        return spark.createDataFrame(rows, schema.struct_type(name))

    day = dt.date(1995, 1, 2)
    t = {
        "supplier": table("supplier", s_nationkey=[2, 1, 3, 3, None]), "customer": table("customer"), "partsupp": table("partsupp"),
        "lineitem": table("lineitem"), "orders": table("orders", o_custkey=[*range(12), 11], o_orderdate=[day] * 12 + [None]),
    }
    found = {}
    for r in statistics.find_hot_keys(t).collect():
        found.setdefault(r.column_name, []).append((r.position, r.key_value, r.n_rows, r.share))
    assert sorted(found["s_nationkey"]) == [(1, "3", 2, 0.4), (2, "1", 1, 0.2), (3, "2", 1, 0.2)]
    assert [k for _, k, _, _ in sorted(found["o_custkey"])] == ["11", *map(str, range(9))]
    assert found["o_orderdate"] == [(1, "1995-01-02", 12, 12 / 13)]
    assert found.keys() == {"s_nationkey", "o_custkey", "o_orderdate"}
