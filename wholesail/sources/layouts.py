"""Physical layouts: per-column datasets, a copy of lineitem clustered by order,
and copies that filters on any of several columns can skip most of."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.sources.text_formats import field_text


def column_cells(df: DataFrame, table: str) -> DataFrame:
    """One row per row and non-key column: the key, ``column_name`` and
    ``column_value``, the value as text (null stays null)."""
    keys = list(schema.PRIMARY_KEYS[table])
    values = [c for c in schema.COLUMNS[table] if c.name not in keys]
    texts = df.select(*keys, *[field_text(c).alias(c.name) for c in values])
    return texts.unpivot(keys, [c.name for c in values], "column_name", "column_value")


def split_columns(df: DataFrame, table: str, path: str) -> str:
    """Write each non-key column as its own dataset, ``column_name=<c>``
    under ``path``, every row carrying the table key."""
    column_cells(df, table).write.mode("errorifexists").partitionBy("column_name").parquet(path)
    return path


ROWS_PER_BUCKET = 4_000_000


# Spark allows 100,000; larger tables get larger buckets of several files.
MAX_BUCKETS = 50_000


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: a few hundred megabytes each."""
    return min(MAX_BUCKETS, max(1, -(-rows // ROWS_PER_BUCKET)))


def write_clustered(df: DataFrame, path: str, buckets: int, key: str = "l_orderkey", sort: str = "l_shipdate") -> DataFrame:
    """Store ``df`` bucketed by ``key`` and sorted by ``sort`` in each file.

    All rows of one key land in one bucket (one file group), so a later
    join or aggregation on the key with the same bucket count needs no
    shuffle; sorted files let Parquet min/max statistics skip row groups
    outside a date range. Rebalancing on the key first gives a writing task
    whole buckets where they are small, and deals a large one, such as that of
    a key with very many rows, to several tasks with a file each. Returns the
    stored copy, read back.
    """
    spark = df.sparkSession
    name = f"clustered_{uuid.uuid4().hex[:12]}"
    (
        df.hint("rebalance", buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(sort)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)


def write_column_tables(df: DataFrame, table: str, path: str, buckets: int) -> dict[str, DataFrame]:
    """Store each non-key column with its type as a table of its own beside the
    key, under ``path``. All are bucketed and sorted by the key in the same way,
    so that :func:`join_columns` needs no shuffle. Keys must be unique and not
    null, as a load leaves them. Returns the tables by column."""
    keys, spark, tag = list(schema.PRIMARY_KEYS[table]), df.sparkSession, uuid.uuid4().hex[:12]
    found = {}
    for column in (c for c in schema.column_names(table) if c not in keys):
        name = f"{column}_{tag}"
        (
            df.select(*keys, column).repartition(buckets, *keys)
            .write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
            .option("path", f"{path}/{column}").saveAsTable(name)
        )
        found[column] = spark.table(name)
    return found


def join_columns(stored: dict[str, DataFrame], table: str, columns: list[str]) -> DataFrame:
    """The key and the chosen ``columns`` of a table stored by
    :func:`write_column_tables`; only their datasets are read. Buckets are merged
    where they lie."""
    keys = list(schema.PRIMARY_KEYS[table])
    return reduce(lambda left, right: left.join(right.hint("merge"), keys), (stored[c] for c in columns)).select(*keys, *columns)


RANK_BITS = 8


def key_ranks(df: DataFrame, keys: list[str]) -> dict[str, Column]:
    """For each column, which of 256 parts with about equally many rows a value
    lies in. Values that fill several parts get the last, nulls the first."""
    number = {k: F.unix_date(k) if df.schema[k].dataType.typeName() == "date" else F.col(k) for k in keys}
    parts = 1 << RANK_BITS
    bounds = df.agg(*(F.percentile_approx(c, [i / parts for i in range(1, parts)], 10_000).alias(k) for k, c in number.items())).first()
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(RANK_BITS))))

    def rank(k: str) -> Column:
        if bounds[k] is None:
            return F.lit(0)
        sorted_bounds = F.array(*(F.lit(b) for b in bounds[k]))
        # Binary search: a step is taken if the bound it leads to isn't above the value.
        further = lambda at, step: F.when(F.element_at(sorted_bounds, at + step) <= number[k], at + step).otherwise(at)
        return F.aggregate(steps, F.lit(0), further)

    return {k: rank(k) for k in keys}


def curve_position(ranks: list[Column]) -> Column:
    """The place on a space-filling curve (Z-order): the bits of all ranks in
    turn, so that near places are near in every column."""
    n = len(ranks)
    bits = (F.shiftleft(F.shiftright(r, b).bitwiseAND(1).cast("long"), b * n + k) for k, r in enumerate(ranks) for b in range(RANK_BITS))
    position = next(bits)
    for bit in bits:
        position = position + bit
    return position


def write_along_curve(df: DataFrame, path: str, keys: list[str], files: int) -> DataFrame:
    """Store ``df`` in about ``files`` files along a curve through ``keys``, so
    that each file has a narrow range of every one of them. A filter on any
    single column then skips most files by their minimum and maximum values. Ranks
    even out hot values, whose rows are parted by the other columns. Returns
    the stored copy."""
    place = curve_position(list(key_ranks(df, keys).values()))
    (
        df.withColumn("_place", place).repartitionByRange(files, "_place", *keys)
        .sortWithinPartitions("_place", *keys).drop("_place").write.parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def skipping_report(stored: DataFrame, keys: list[str]) -> DataFrame:
    """``column_name, files, share_read``: the share of a table's files that a
    filter on one value of the column has to read, on average over all ranks."""
    ranks = key_ranks(stored, keys)
    ranges = stored.select(F.col("_metadata.file_path").alias("file"), *(r.alias(k) for k, r in ranks.items()))
    widths = ranges.groupBy("file").agg(*((F.max(k) - F.min(k) + 1).alias(k) for k in keys))
    shares = widths.agg(F.count("*").alias("files"), *((F.avg(k) / (1 << RANK_BITS)).alias(k) for k in keys))
    return shares.unpivot("files", keys, "column_name", "share_read").select("column_name", "files", "share_read")
