"""Loading the eight tables from their text files.

Files arrive as rows ``file_name, line_no, line``. A file named
``<table>.tbl.<chunk>`` holds rows of that table, pipe-separated with a trailing
pipe or as one INSERT statement a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.sources.refresh_files import MAY_BE_EMPTY, parse_delimited, parse_insert_dump
from wholesail.sources.warehouse import load_warehouse

FILE_NAME = rf"^({'|'.join(schema.TABLES)})\.tbl\.[^.]+$"


def parse_table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Lines with their ``form`` (row or statement) as rows of ``table``, with
    ``problem``, which is null where a line parsed.

    Numbers and dates must have a value, but for those of MAY_BE_EMPTY."""
    rows = parse_delimited(lines.filter("form = 'row'"), table)
    statements = parse_insert_dump(lines.filter("form = 'statement'"), table)
    empty = [
        F.when(F.col(c.name).isNull(), F.lit(f"bad {c.name}"))
        for c in schema.COLUMNS[table]
        if not c.is_text and c.name not in MAY_BE_EMPTY
    ]
    return rows.unionByName(statements).withColumn("problem", F.coalesce("problem", *empty))


def lines_of(files: DataFrame, table: str) -> DataFrame:
    """The lines of one table's files, with their ``form``. The beginning of the
    file name is a filter of its own, which lets the scan skip other files' rows."""
    name = F.col("file_name")
    return files.filter(name.startswith(f"{table}.tbl.") & name.rlike(FILE_NAME)).select(
        "file_name", "line_no", "line", F.when(F.col("line").startswith("INSERT INTO "), "statement").otherwise("row").alias("form")
    )


def load_table_files(files: DataFrame, dest: str) -> DataFrame:
    """Load the tables from ``files`` into ``dest/tables``, one row per primary
    key, parents first. Lines that don't parse, or whose file name is unknown,
    go to ``dest/quarantine`` with the reason.

    Each line is written once before it is loaded, as the row it parsed to or as
    it came, and counted on the way. The writes have no shuffle, so a task that
    is run again counts once. Returns ``table_name, lines, rejected,
    duplicates_skipped, rows_loaded`` for all eight tables.
    """
    spark = files.sparkSession
    source = ["file_name", "line_no", "line"]
    unknown = ~F.coalesce(F.col("file_name").rlike(FILE_NAME), F.lit(False))
    rejected = [files.filter(unknown).select(*source, F.lit("unknown file name").alias("problem"))]
    good, counts = {}, []
    for name in schema.TABLES:
        path, seen = f"{dest}/parsed/{name}", Observation()
        parsed = (
            parse_table_lines(lines_of(files, name), name).drop("form")
            .withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
            .observe(seen, F.count(F.lit(1)).alias("lines"), F.count("problem").alias("rejected"))
        )
        parsed.write.parquet(path)
        stored = spark.read.schema(parsed.schema).parquet(path)
        good[name] = stored.filter("problem is null").select(*schema.column_names(name))
        rejected.append(stored.filter("problem is not null").select(*source, "problem"))
        counts.append((schema.upper_name(name), seen.get.get("lines", 0), seen.get.get("rejected", 0)))
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{dest}/quarantine")
    loaded, _ = load_warehouse(good, f"{dest}/tables")
    return spark.createDataFrame(counts, "table_name string, lines bigint, rejected bigint").join(loaded, "table_name").select(
        "table_name", "lines", "rejected", "duplicates_skipped", "rows_loaded"
    )
