"""The pricing summary after every refresh batch.

A line counts from the batch that brings it up to the first later delete of its
order. So each line is read once, whatever the number of batches: its amounts
are added at its first batch and taken off at its last, and a running total over
the batches gives every state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.functions.money import charge, revenue
from wholesail.operators.refresh import LINE_KEY, first_per_key, present_keys
from wholesail.sources.refresh_files import ParsedRefresh

GROUP = ["l_returnflag", "l_linestatus"]
TYPES = {
    "sum_qty": "decimal(38,2)",
    "sum_base_price": "decimal(38,2)",
    "sum_disc_price": "decimal(38,4)",
    "sum_charge": "decimal(38,6)",
    "count_order": "bigint",
}


def line_spans(lineitem: DataFrame, parsed: ParsedRefresh) -> DataFrame:
    """Every line that the table holds at some time, with ``since``, the batch
    that brought it (0: there before), and ``until``, the batch that deletes it
    (null: stays)."""
    columns = schema.column_names("lineitem")
    # At most one entry per batch.
    deletes = parsed.deletes.groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.collect_set("batch").alias("deleted"))
    old = lineitem.join(deletes, "l_orderkey", "left").select(
        *columns, F.lit(0).alias("since"), F.array_min("deleted").alias("until")
    )
    # A deleted key is free again: of the lines between two deletes the first is taken.
    brought = parsed.lines.join(deletes, "l_orderkey", "left").withColumn(
        "deletes_before", F.coalesce(F.size(F.filter("deleted", lambda d: d < F.col("batch"))), F.lit(0))
    ).withColumn("deletes_before", F.greatest("deletes_before", F.lit(0)))
    first = first_per_key(brought, [*LINE_KEY, "deletes_before"])
    held = present_keys(lineitem, first, LINE_KEY).withColumn("deletes_before", F.lit(0))
    new = first.join(held, [*LINE_KEY, "deletes_before"], "left_anti").select(
        *columns, F.col("batch").alias("since"), F.array_min(F.filter("deleted", lambda d: d >= F.col("batch"))).alias("until")
    )
    return old.unionByName(new)


def track_pricing_summary(lineitem: DataFrame, parsed: ParsedRefresh, delta: int = 90) -> DataFrame:
    """Sums of the lines shipped up to 1998-12-01 minus ``delta`` days, per
    ``batch, l_returnflag, l_linestatus``: before any batch (0) and after each.

    Batches apply in ascending order, new lines before deletes."""
    cutoff = dt.date(1998, 12, 1) - dt.timedelta(days=delta)
    sums = {
        "sum_qty": F.sum("l_quantity"),
        "sum_base_price": F.sum("l_extendedprice"),
        "sum_disc_price": F.sum(revenue()),
        "sum_charge": F.sum(charge()),
        "count_order": F.count("*"),
    }
    spans = (
        line_spans(lineitem, parsed)
        .filter(F.col("l_shipdate") <= F.lit(cutoff))
        .groupBy(*GROUP, "since", "until")
        .agg(*[sums[c].cast(kind).alias(c) for c, kind in TYPES.items()])
    )
    # One number per batch.
    batches = [r.batch for r in parsed.per_file.select("batch").filter("batch is not null").distinct().collect()]
    added = spans.select("*", F.col("since").alias("batch"))
    taken = spans.filter("until is not null").select(
        *GROUP, "since", "until", *[(-F.col(c)).cast(kind).alias(c) for c, kind in TYPES.items()], F.col("until").alias("batch")
    )
    unchanged = spans.select(*GROUP).distinct().select(
        *GROUP, *[F.lit(0).cast(kind).alias(c) for c, kind in TYPES.items()],
        F.explode(F.array(*map(F.lit, [0, *batches]))).alias("batch"),
    )
    changes = added.unionByName(taken).drop("since", "until").unionByName(unchanged)
    per_batch = changes.groupBy("batch", *GROUP).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in TYPES.items()])
    so_far = Window.partitionBy(*GROUP).orderBy("batch")
    return per_batch.select(
        "batch", *GROUP, *[F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in TYPES.items()]
    ).filter("count_order > 0")
