"""Tolerance classes at, inside and outside their bounds, and pairwise
system comparison, on results made up for the test."""

from decimal import Decimal

from wholesail.operators import compare


def _verdicts(spark, cls, left, right):
    a = spark.createDataFrame([(1, left)], "k int, v decimal(20,4)")
    b = spark.createDataFrame([(1, right)], "k int, v decimal(20,4)")
    out = compare.compare_results(a, b, key=["k"], classes={"v": cls}).collect()
    return out[0].verdict


def test_classes(spark):
    D = Decimal
    assert _verdicts(spark, "num", D("1.004"), D("1.0001")) == "accepted"
    assert _verdicts(spark, "num", D("1.01"), D("1.02")) == "violation"
    assert _verdicts(spark, "sum", D("1000.00"), D("1100.00")) == "accepted"
    assert _verdicts(spark, "sum", D("1000.00"), D("1100.01")) == "violation"
    assert _verdicts(spark, "avg", D("200.00"), D("202.00")) == "accepted"
    assert _verdicts(spark, "avg", D("200.00"), D("202.01")) == "violation"
    assert _verdicts(spark, "avg", D("0.00"), D("0.00")) == "equal"
    assert _verdicts(spark, "avg", D("0.00"), D("0.01")) == "violation"
    assert _verdicts(spark, "rat", D("50.00"), D("50.40")) == "accepted"
    assert _verdicts(spark, "rat", D("50.00"), D("51.00")) == "violation"
    assert _verdicts(spark, "cnt", D("3"), D("4")) == "violation"


def test_text_and_missing_rows(spark):
    a = spark.createDataFrame([(1, "abc  "), (2, "x")], "k int, s string")
    b = spark.createDataFrame([(1, "abc"), (3, "y")], "k int, s string")
    got = {r.row_key: r.verdict for r in compare.compare_results(a, b, key=["k"]).collect()}
    assert got == {"1": "accepted", "2": "missing_right", "3": "missing_left"}


def test_result_sets_pairs(spark):
    rows = [
        ("sys_a", "q1", "1", "v", "10.00", Decimal("10.00"), True, "num"),
        ("sys_b", "q1", "1", "v", "10.00", Decimal("10.00"), True, "num"),
        ("sys_c", "q1", "1", "v", "11.00", Decimal("11.00"), True, "num"),
        ("sys_a", "q1", "2", "v", "5.00", Decimal("5.00"), True, "num"),
        ("sys_b", "q1", "2", "v", "5.00", Decimal("5.00"), True, "num"),
    ]
    cells = spark.createDataFrame(
        rows,
        "system string, query string, row_key string, column_name string, text string, "
        "number decimal(38,10), present boolean, class string",
    )
    got = {(r.left_system, r.right_system): r.mismatches for r in compare.compare_result_sets(cells).collect()}
    assert got == {("sys_a", "sys_b"): 0, ("sys_a", "sys_c"): 2, ("sys_b", "sys_c"): 2}
