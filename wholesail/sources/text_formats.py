"""Writing tables as pipe-separated text and as INSERT statements.

Both formats are rendered by one projection per row (``concat`` of typed
field renderings), so writing is a map-only stage followed by the text
writer. A requested number of chunks is a range repartition on the table's
key; without one, rows are written as they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wholesail import schema


def field_text(col: schema.Column) -> Column:
    """A column rendered as delimited text; null gives null.

    Integers in plain decimal, money and rates with two decimals, the
    quantity without decimals when whole, dates as ``yyyy-MM-dd``, text as
    stored."""
    c = F.col(col.name)
    if isinstance(col.dtype, T.DecimalType):
        two = c.cast("decimal(38,2)").cast("string")
        if col.name == "l_quantity":
            return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(two)
        return two
    if isinstance(col.dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def delimited_lines(df: DataFrame, table: str, trailing: bool = True) -> DataFrame:
    """One ``line`` per row: every column followed by ``|`` (the last one
    optionally not); a null is an empty field."""
    cols = schema.COLUMNS[table]
    parts = []
    for i, col in enumerate(cols):
        parts.append(F.coalesce(field_text(col), F.lit("")))
        if trailing or i < len(cols) - 1:
            parts.append(F.lit("|"))
    return df.select(F.concat(*parts).alias("line"))


def _in_chunks(df: DataFrame, table: str, chunks: int | None) -> DataFrame:
    """``df`` as read, or in ``chunks`` contiguous ranges of the primary key
    with rows in key order."""
    if chunks is None:
        return df
    keys = list(schema.PRIMARY_KEYS[table])
    return df.repartitionByRange(chunks, *keys).sortWithinPartitions(*keys)


def write_delimited(df: DataFrame, table: str, path: str, chunks: int | None = None, trailing: bool = True) -> str:
    """Write ``table`` rows as pipe-separated text without a header: a file for
    each task of ``df``, or ``chunks`` files in key order. A line break inside
    a text would split its row in two."""
    delimited_lines(_in_chunks(df, table, chunks), table, trailing).write.mode("errorifexists").text(path)
    return path


def sql_value(col: schema.Column) -> Column:
    """A column as an SQL literal: numbers bare, text and dates quoted with
    any ``'`` doubled, a null as ``NULL``."""
    text = field_text(col)
    if col.is_text or isinstance(col.dtype, T.DateType):
        text = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str) -> DataFrame:
    """The table's key columns and ``statement``, one INSERT per row."""
    cols = schema.COLUMNS[table]
    head = f"INSERT INTO {table.upper()} ({', '.join(c.name.upper() for c in cols)}) VALUES ("
    values = []
    for i, col in enumerate(cols):
        if i:
            values.append(F.lit(", "))
        values.append(sql_value(col))
    statement = F.concat(F.lit(head), *values, F.lit(");"))
    return df.select(*schema.PRIMARY_KEYS[table], statement.alias("statement"))


def write_insert_dump(df: DataFrame, table: str, path: str, chunks: int | None = None) -> str:
    """Write one INSERT statement per row as text files: one for each task of
    ``df``, or ``chunks`` files in key order."""
    insert_statements(_in_chunks(df, table, chunks), table).select("statement").write.mode("errorifexists").text(path)
    return path


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of text files as ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))
