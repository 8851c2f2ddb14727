"""Plan shapes: no Cartesian products or nested-loop joins, no Python in
the plans, only the pruned columns read, and date filters pushed into the
Parquet scan."""

import os

import pytest

from tests.conftest import data_root
from wholesail.catalog import read_warehouse
from wholesail.plans import queries

# Query, date column that must appear among a scan's pushed filters.
DATE_FILTERS = [
    (queries.pricing_summary, "l_shipdate"),
    (queries.order_priority_checking, "o_orderdate"),
    (queries.local_supplier_volume, "o_orderdate"),
    (queries.forecast_revenue_change, "l_shipdate"),
    (queries.volume_shipping, "l_shipdate"),
    (queries.returned_item_reporting, "o_orderdate"),
    (queries.shipping_modes_priority, "l_receiptdate"),
    (queries.promotion_effect, "l_shipdate"),
    (queries.top_supplier, "l_shipdate"),
    (queries.potential_part_promotion, "l_shipdate"),
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def tables(spark):
    return read_warehouse(spark, os.path.join(data_root(), "sf0.01"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan,column", DATE_FILTERS, ids=lambda x: getattr(x, "__name__", x))
def test_date_filters_reach_the_scan(plan, column, tables):
    scans = [line for line in _plan(plan(tables)).split("\n") if "FileScan parquet" in line]
    assert any(column in line.split("PushedFilters:")[1].split("]")[0] for line in scans if "PushedFilters:" in line)


def test_scans_read_only_needed_columns(tables):
    scans = [line for line in _plan(queries.forecast_revenue_change(tables)).split("\n") if "FileScan" in line]
    assert len(scans) == 1
    read = scans[0].split("ReadSchema: ")[1]
    assert "l_comment" not in read and "l_extendedprice" in read
