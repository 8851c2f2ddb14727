"""Query answer files: one header line, then padded ``|``-separated fields.

Numbers carry two decimals, text and dates are padded to the column width,
and there is no trailing separator. Writing keeps row order across part
files by range-partitioning on the row position; reading restores it from
each line's file and offset, so no step gathers a whole answer into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, (T.DecimalType,)):
        return F.round(c, 2).cast("decimal(38,2)").cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.format_string("%.2f", c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def answer_lines(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """``position, line`` rows of an answer: the header at position 0 and
    the rows from position 1, in ``order`` or, without one, in the order
    the result is planned in. Fields are padded to the widest value of
    their column."""
    order = order or []
    fields = df.select(
        *[F.coalesce(_field(f.name, f.dataType), F.lit("")).alias(f.name) for f in df.schema.fields],
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
    )
    widths = fields.agg(*[F.max(F.length(c)).alias(c) for c in df.columns]).first()
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}

    def pad(name: str, value: Column) -> Column:
        width = max(widths[name] or 0, len(name))
        return F.lpad(value, width, " ") if name in numeric else F.rpad(value, width, " ")

    # After a global sort the ids grow with the sort order across
    # partitions, which is all a position needs; no single-task window.
    ordered = fields.orderBy(*[F.col(f"_o{i}") for i in range(len(order))]) if order else fields
    body = ordered.select(
        (F.monotonically_increasing_id() + 1).alias("position"),
        F.concat_ws("|", *[pad(c, F.col(c)) for c in df.columns]).alias("line"),
    )
    header_text = "|".join(
        c.rjust(max(widths[c] or 0, len(c))) if c in numeric else c.ljust(max(widths[c] or 0, len(c)))
        for c in df.columns
    )
    header = df.sparkSession.createDataFrame([(0, header_text)], "position bigint, line string")
    return header.unionByName(body)


def write_answer(df: DataFrame, order: list[Column] | None, path: str, parts: int = 1) -> str:
    """Write an answer file (a folder of ``parts`` text files in order)."""
    lines = answer_lines(df, order).repartitionByRange(parts, "position").sortWithinPartitions("position")
    lines.select("line").write.mode("errorifexists").text(path)
    return path


def _unpad(field: Column, dtype: T.DataType) -> Column:
    """Text is left-aligned, so only its right end holds padding; numbers
    are right-aligned."""
    return F.rtrim(field) if isinstance(dtype, T.StringType) else F.trim(field)


def read_answer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an answer file: skip the header and blank lines, strip padding,
    bind fields to ``schema`` by position and keep the file's row order
    (column ``position``)."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    where = F.struct("_file", "_start", "_id")
    first = raw.agg(F.min(where)).scalar()
    body = raw.filter((where != first) & (F.trim(F.col("line")) != ""))
    parts = F.split(F.col("line"), r"\|", -1)
    typed = body.select(
        where.alias("position"),
        *[
            _unpad(F.element_at(parts, i + 1), f.dataType).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )
    return typed.orderBy("position")
