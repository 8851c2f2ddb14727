"""Comparing query results cell by cell under tolerance classes.

A result becomes long-form cells ``row_key, column_name, value``; two
results are joined on ``(row_key, column_name)`` with a full outer join, so
missing and extra rows show up as cells present on one side only. Each
column has a tolerance class:

=====  ==============================================================
str    equal after trimming the right end (dates compare as text)
cnt    numerically equal
int    numerically equal
num    equal once both are rounded to two decimals
sum    within 100 once both are rounded to two decimals
avg    within 1% of the first value once both are rounded to two
       decimals; a zero first value needs an equal second value
rat    as ``avg``; with ``loose_ratio`` any difference up to 1 passes
=====  ==============================================================
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = ("str", "cnt", "int", "num", "sum", "avg", "rat")


def default_class(name: str, dtype: T.DataType) -> str:
    """A column's class from its output expression: counts, keys and years
    are exact, money sums get the sum tolerance, means and shares the
    relative one."""
    if isinstance(dtype, (T.StringType, T.DateType)):
        return "str"
    lowered = name.lower()
    if "count" in lowered or lowered.startswith(("num", "cust", "n_")) or lowered.endswith("_cnt"):
        return "cnt"
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return "int"
    if lowered.startswith("avg") or "share" in lowered or "promo" in lowered:
        return "avg" if lowered.startswith("avg") else "rat"
    if lowered.startswith("sum") or "revenue" in lowered or "value" in lowered or "profit" in lowered:
        return "sum"
    return "num"


def cells(df: DataFrame, key: list[str] | None, position: str | None = None) -> DataFrame:
    """Long-form cells ``row_key, column_name, text, number, present`` of a
    result.

    Rows are identified by their key columns, or by ``position`` (a column
    that orders the rows) for results without a key."""
    ident = key or [position]
    values = [c for c in df.columns if c not in ident and c != position]
    # Key text compares like the str class: trailing blanks do not count.
    row_key = F.concat_ws("|", *[F.coalesce(F.rtrim(F.col(k).cast("string")), F.lit("∅")) for k in ident])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("text"),
            F.col(c).cast("decimal(38,10)").alias("number")
            if isinstance(df.schema[c].dataType, T.NumericType)
            else F.lit(None).cast("decimal(38,10)").alias("number"),
        )
        for c in values
    ]
    return df.select(row_key.alias("row_key"), F.inline(F.array(*structs))).withColumn(
        "present", F.lit(True)
    )


def _accepted(cls: Column, a_text, b_text, a_num, b_num, loose_ratio: bool) -> Column:
    ra, rb = F.round(a_num, 2), F.round(b_num, 2)
    diff = F.abs(ra - rb)
    rel = F.when(ra == 0, diff == 0).otherwise(diff <= F.abs(ra) * F.lit(0.01))
    ratio_ok = (diff <= F.lit(1)) if loose_ratio else rel
    return (
        F.when(cls == "str", F.rtrim(a_text) == F.rtrim(b_text))
        .when(cls.isin("cnt", "int"), a_num == b_num)
        .when(cls == "num", diff == 0)
        .when(cls == "sum", diff <= F.lit(100))
        .when(cls == "avg", rel)
        .when(cls == "rat", ratio_ok)
        .otherwise(F.lit(False))
    )


def compare_cells(left: DataFrame, right: DataFrame, classes: dict[str, str], loose_ratio: bool = False) -> DataFrame:
    """Verdict per cell: ``row_key, column_name, left, right, class,
    verdict`` with verdict equal, accepted, violation, missing_left or
    missing_right."""
    cls = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in classes.items() for x in kv]), F.col("column_name")),
        F.lit("str"),
    ) if classes else F.lit("str")
    j = left.alias("a").join(right.alias("b"), ["row_key", "column_name"], "full_outer")
    a_text, b_text = F.col("a.text"), F.col("b.text")
    a_num, b_num = F.col("a.number"), F.col("b.number")
    verdict = (
        F.when(F.col("a.present").isNull(), "missing_left")
        .when(F.col("b.present").isNull(), "missing_right")
        .when(a_text.eqNullSafe(b_text), "equal")
        .when(a_text.isNull() | b_text.isNull(), "violation")
        .when(_accepted(F.col("class"), a_text, b_text, a_num, b_num, loose_ratio), "accepted")
        .otherwise("violation")
    )
    return j.withColumn("class", cls).select(
        "row_key",
        "column_name",
        a_text.alias("left"),
        b_text.alias("right"),
        "class",
        verdict.alias("verdict"),
    )


def compare_results(
    left: DataFrame,
    right: DataFrame,
    key: list[str] | None = None,
    classes: dict[str, str] | None = None,
    position: str | None = None,
    loose_ratio: bool = False,
) -> DataFrame:
    """Compare two results; rows by key, or by ``position`` when the
    results have no key. Classes default from the column names and types."""
    if classes is None:
        classes = {f.name: default_class(f.name, f.dataType) for f in left.schema.fields}
    return compare_cells(cells(left, key, position), cells(right, key, position), classes, loose_ratio)


def compare_result_sets(result_cells: DataFrame, loose_ratio: bool = False) -> DataFrame:
    """Mismatch counts for every query and every pair of systems.

    ``result_cells`` holds ``system, query, row_key, column_name, text,
    number, present, class``, a row per cell. The cells of all systems (a handful,
    listed from the data) are brought together once, by query, row and column, and
    compared there. Returns ``query, left_system, right_system, cells,
    mismatches``.
    """
    systems = sorted(r.system for r in result_cells.select("system").distinct().collect())
    value = F.struct("text", "number", "class")
    cells = result_cells.groupBy("query", "row_key", "column_name").agg(
        *(F.max(F.when(F.col("system") == s, value)).alias(f"cell_{k}") for k, s in enumerate(systems))
    )
    pairs, sums = [], []
    for i, j in combinations(range(len(systems)), 2):
        a, b = F.col(f"cell_{i}"), F.col(f"cell_{j}")
        same = a["text"].eqNullSafe(b["text"]) | _accepted(
            F.coalesce(a["class"], F.lit("str")), a["text"], b["text"], a["number"], b["number"], loose_ratio
        )
        there = a.isNotNull() | b.isNotNull()
        mismatch = there & (a.isNull() | b.isNull() | ~F.coalesce(same, F.lit(False)))
        sums += [F.count_if(there).alias(f"cells_{i}_{j}"), F.count_if(mismatch).alias(f"mismatches_{i}_{j}")]
        pairs.append(F.struct(
            F.lit(systems[i]).alias("left_system"), F.lit(systems[j]).alias("right_system"),
            F.col(f"cells_{i}_{j}").alias("cells"), F.col(f"mismatches_{i}_{j}").alias("mismatches"),
        ))
    if not pairs:
        return cells.select("query", *(F.lit(None).cast(t).alias(n) for n, t in (
            ("left_system", "string"), ("right_system", "string"), ("cells", "bigint"), ("mismatches", "bigint")))).limit(0)
    found = cells.groupBy("query").agg(*sums).select("query", F.inline(F.array(*pairs)))
    return found.filter("cells > 0").orderBy("query", "left_system", "right_system")
