"""Small table helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.catalog import fresh_folder

# Rows a join side may have to be sent to every executor. Joined sides are a
# few short columns wide, so this is some tens of megabytes at most.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later stages restart from files that every
    executor can reach, so a lost executor costs its running tasks only.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored join side for broadcast if a count shows that it is
    small; otherwise leave the join to shuffle and split skewed keys."""
    few = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if few else df


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows Python workers get a few megabytes at a time, however
    long its texts are. Holds for the session's later jobs too."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words_in(text: str | Column) -> Column:
    """Number of words in a text: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
