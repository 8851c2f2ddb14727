"""Opening the warehouse tables and the shared work folder.

A warehouse is a plain mapping from table name (``lineitem``, ``orders`` ...)
to a DataFrame. Queries take that mapping, so they work the same on tables
read from Parquet, parsed from text files, or generated in memory.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wholesail import schema

Warehouse = dict[str, DataFrame]

RAW_SCHEMAS = {"refresh_files": "file_name string, line_no int, line string"}


def read_warehouse(spark: SparkSession, folder: str, prefix: str = "wh_") -> Warehouse:
    """Open the eight tables stored as ``<folder>/<prefix><table>.parquet``.

    Reads are lazy: each query prunes columns and pushes its filters down
    to the Parquet scan, so only what a query needs is read.
    """
    return {t: read_table(spark, folder, t, prefix) for t in schema.TABLES}


def read_table(spark: SparkSession, folder: str, table: str, prefix: str = "wh_") -> DataFrame:
    """One table, read with its declared schema: no footer has to be read on
    the driver to infer it, and a file in another layout fails loudly."""
    path = f"{folder.rstrip('/')}/{prefix}{table}.parquet"
    return spark.read.schema(schema.struct_type(table)).parquet(path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open any other table of the folder, such as ``refresh_files``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    known = RAW_SCHEMAS.get(name)
    return spark.read.schema(known).parquet(path) if known else spark.read.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables to.

    This is the session's checkpoint folder, set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``, which names storage every executor can reach. Only a
    local session may leave it unset; it then gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(id(sc))
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _LOCAL_ROOTS[id(sc)] = tempfile.mkdtemp(prefix="wholesail-")
    return root.rstrip("/")


_LOCAL_ROOTS: dict[int, str] = {}


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
