"""Runnable jobs: each takes a Spark session and the folder holding the
warehouse tables (``wh_<table>.parquet`` and ``refresh_files.parquet``),
runs one query, check, load or sink with its default parameters and returns
the result as a DataFrame.

Jobs whose work is to store something (findings, loaded tables, snapshots,
text files) write it to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back from
there, which also cuts the lineage of the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail import schema
from wholesail.catalog import fresh_folder, read_raw, read_warehouse
from wholesail.functions.text import key_text
from wholesail.operators import compare, constraints, pricing_history, recheck, refresh, snapshots, statistics, validate, versions
from wholesail.plans import queries, reports, runs, variants
from wholesail.sources import answers, layouts, refresh_files, table_files, text_formats, warehouse
from wholesail.streaming import arrivals
from wholesail.streaming.refresh_stream import apply_refresh_stream as _stream


def _stored(spark: SparkSession, df: DataFrame, job: str, *order) -> DataFrame:
    path = fresh_folder(spark, job)
    df.write.parquet(path)
    back = spark.read.parquet(path)
    return back.orderBy(*order) if order else back


# The 22 decision-support queries and their variants.

def pricing_summary(spark, folder):
    return queries.pricing_summary(read_warehouse(spark, folder))


def minimum_cost_supplier(spark, folder):
    return queries.minimum_cost_supplier(read_warehouse(spark, folder))


def shipping_priority(spark, folder):
    return queries.shipping_priority(read_warehouse(spark, folder))


def order_priority_checking(spark, folder):
    return queries.order_priority_checking(read_warehouse(spark, folder))


def local_supplier_volume(spark, folder):
    return queries.local_supplier_volume(read_warehouse(spark, folder))


def forecast_revenue_change(spark, folder):
    return queries.forecast_revenue_change(read_warehouse(spark, folder))


def volume_shipping(spark, folder):
    return queries.volume_shipping(read_warehouse(spark, folder))


def national_market_share(spark, folder):
    return queries.national_market_share(read_warehouse(spark, folder))


def product_type_profit(spark, folder):
    return queries.product_type_profit(read_warehouse(spark, folder))


def returned_item_reporting(spark, folder):
    return queries.returned_item_reporting(read_warehouse(spark, folder))


def important_stock(spark, folder):
    return queries.important_stock(read_warehouse(spark, folder))


def shipping_modes_priority(spark, folder):
    return queries.shipping_modes_priority(read_warehouse(spark, folder))


def customer_distribution(spark, folder):
    return queries.customer_distribution(read_warehouse(spark, folder))


def promotion_effect(spark, folder):
    return queries.promotion_effect(read_warehouse(spark, folder))


def top_supplier(spark, folder):
    return queries.top_supplier(read_warehouse(spark, folder))


def parts_supplier_relationship(spark, folder):
    return queries.parts_supplier_relationship(read_warehouse(spark, folder))


def small_quantity_order_revenue(spark, folder):
    return queries.small_quantity_order_revenue(read_warehouse(spark, folder))


def large_volume_customer(spark, folder):
    return queries.large_volume_customer(read_warehouse(spark, folder))


def discounted_revenue(spark, folder):
    return queries.discounted_revenue(read_warehouse(spark, folder))


def potential_part_promotion(spark, folder):
    return queries.potential_part_promotion(read_warehouse(spark, folder))


def suppliers_kept_orders_waiting(spark, folder):
    return queries.suppliers_kept_orders_waiting(read_warehouse(spark, folder))


def global_sales_opportunity(spark, folder):
    return queries.global_sales_opportunity(read_warehouse(spark, folder))


def market_share_decode(spark, folder):
    return variants.market_share_decode(read_warehouse(spark, folder))


def shipping_modes_decode(spark, folder):
    return variants.shipping_modes_decode(read_warehouse(spark, folder))


def customer_distribution_view(spark, folder):
    return variants.customer_distribution_view(read_warehouse(spark, folder))


def promotion_effect_decode(spark, folder):
    return variants.promotion_effect_decode(read_warehouse(spark, folder))


def top_supplier_cte(spark, folder):
    return variants.top_supplier_cte(read_warehouse(spark, folder))


# Reports.

def table_counts(spark, folder):
    return reports.table_counts(read_warehouse(spark, folder))


def customers_by_region(spark, folder):
    return reports.customers_by_region(read_warehouse(spark, folder))


def suppliers_by_region(spark, folder):
    return reports.suppliers_by_region(read_warehouse(spark, folder))


def order_status_summary(spark, folder):
    return reports.order_status_summary(read_warehouse(spark, folder))


def segment_summary(spark, folder):
    return reports.segment_summary(read_warehouse(spark, folder))


def pricing_brief(spark, folder):
    return reports.pricing_brief(read_warehouse(spark, folder))


def report_run(spark, folder):
    return runs.report_run(read_warehouse(spark, folder), fresh_folder(spark, "report_run"))


def power_run(spark, folder):
    return runs.power_run(read_warehouse(spark, folder), fresh_folder(spark, "power_run"))


def power_run_timings(spark, folder):
    """The seconds that each query of a power run took."""
    root = fresh_folder(spark, "power_run")
    runs.power_run(read_warehouse(spark, folder), root)
    return spark.read.parquet(f"{root}/timings").select("query", F.col("seconds").alias("elapsed_seconds")).orderBy("query")


def throughput_run(spark, folder):
    return runs.throughput_run(read_warehouse(spark, folder), fresh_folder(spark, "throughput_run"))


# Checks.

def column_statistics(spark, folder):
    return _stored(spark, statistics.column_statistics(read_warehouse(spark, folder)), "column_statistics")


def find_hot_keys(spark, folder):
    return _stored(spark, statistics.find_hot_keys(read_warehouse(spark, folder)), "hot_keys", "column_name", "position")


def check_primary_keys(spark, folder):
    return _stored(spark, validate.check_primary_keys(read_warehouse(spark, folder)), "primary_keys")


def check_foreign_keys(spark, folder):
    return _stored(spark, validate.check_foreign_keys(read_warehouse(spark, folder)), "foreign_keys")


def check_columns(spark, folder):
    return _stored(spark, validate.check_columns(read_warehouse(spark, folder)), "columns")


def check_order_derivations(spark, folder):
    return _stored(
        spark, validate.check_order_derivations(read_warehouse(spark, folder)), "order_derivations"
    )


def validate_warehouse(spark, folder):
    summary, details = validate.validate_warehouse(read_warehouse(spark, folder))
    root = fresh_folder(spark, "validate_warehouse")
    for name, df in details.items():
        df.write.parquet(f"{root}/{name}")
    summary.withColumn("ordinal", F.monotonically_increasing_id()).write.parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary").orderBy("ordinal").drop("ordinal")


def _parsed(spark, folder, job):
    """The refresh files parsed once and stored under the job's folder."""
    return refresh_files.parse_refresh(
        read_raw(spark, folder, "refresh_files"), store=fresh_folder(spark, f"{job}_parsed")
    )


def check_refresh_batches(spark, folder):
    t = read_warehouse(spark, folder)
    parsed = _parsed(spark, folder, "refresh_findings")
    return _stored(spark, refresh.check_refresh_batches(t, parsed), "refresh_findings")


def check_answers(spark, folder):
    """The earlier run answers from the tables as they are once loaded, this
    one from the tables as delivered."""
    t = read_warehouse(spark, folder)
    root = fresh_folder(spark, "check_answers")
    warehouse.load_warehouse(t, f"{root}/loaded")
    runs.save_answers(warehouse.loaded_tables(spark, f"{root}/loaded"), f"{root}/saved")
    return runs.check_answers(t, f"{root}/saved", f"{root}/check")


def compare_result_sets(spark, folder):
    """Result sets of several systems, given as text lines."""
    cells = runs.result_file_cells(read_raw(spark, folder, "result_files"), read_raw(spark, folder, "result_classes"))
    path = fresh_folder(spark, "result_cells")
    cells.write.parquet(path)
    return compare.compare_result_sets(spark.read.parquet(path))


# Loads and readers.

def load_warehouse(spark, folder):
    report, _ = warehouse.load_warehouse(read_warehouse(spark, folder), fresh_folder(spark, "warehouse"))
    return report


def enforce_constraints(spark, folder):
    return constraints.enforce_constraints(read_warehouse(spark, folder), fresh_folder(spark, "constraints"))


def load_table_files(spark, folder):
    return table_files.load_table_files(read_raw(spark, folder, "table_files"), fresh_folder(spark, "table_files"))


def load_refresh_files(spark, folder):
    parsed = _parsed(spark, folder, "refresh_load")
    root = fresh_folder(spark, "refresh_load")
    parsed.orders.write.parquet(f"{root}/orders")
    parsed.lines.write.parquet(f"{root}/lineitem")
    parsed.deletes.write.parquet(f"{root}/deletes")
    parsed.rejected.write.parquet(f"{root}/quarantine")
    parsed.per_file.write.parquet(f"{root}/per_file")
    return spark.read.parquet(f"{root}/per_file").orderBy("file_name")


def read_delimited_orders(spark, folder):
    return refresh_files.read_delimited_orders(read_raw(spark, folder, "refresh_files"))


def read_delimited_lines(spark, folder):
    return refresh_files.read_delimited_lines(read_raw(spark, folder, "refresh_files"))


def read_insert_dump(spark, folder):
    return refresh_files.read_insert_dump(read_raw(spark, folder, "refresh_files"))


def read_delete_keys(spark, folder):
    return refresh_files.read_delete_keys(read_raw(spark, folder, "refresh_files"))


def read_answer_file(spark, folder):
    """Writes the pricing summary of the tables as an answer file and
    reads it back."""
    result = queries.pricing_summary(read_warehouse(spark, folder))
    path = answers.write_answer(
        result, [F.col("l_returnflag"), F.col("l_linestatus")], fresh_folder(spark, "answer")
    )
    return answers.read_answer(spark, path, result.schema)


# Sinks.

def write_delimited_lines(spark, folder):
    t = read_warehouse(spark, folder)
    path = text_formats.write_delimited(t["lineitem"], "lineitem", fresh_folder(spark, "lineitem_tbl"))
    return text_formats.read_text_lines(spark, path)


def write_insert_dump(spark, folder):
    t = read_warehouse(spark, folder)
    path = fresh_folder(spark, "supplier_sql")
    statements = text_formats.insert_statements(t["supplier"], "supplier")
    statements.write.parquet(path)
    text_formats.write_insert_dump(t["supplier"], "supplier", path + "_text")
    return spark.read.parquet(path)


def split_columns(spark, folder):
    t = read_warehouse(spark, folder)
    path = layouts.split_columns(t["part"], "part", fresh_folder(spark, "part_columns"))
    return spark.read.parquet(path).select("p_partkey", "column_name", "column_value")


def join_part_columns(spark, folder):
    """Brand, type, size and price of every part, put together from a dataset
    for each column; the other columns aren't read."""
    part = read_warehouse(spark, folder)["part"]
    stored = layouts.write_column_tables(part, "part", fresh_folder(spark, "part_column_tables"), layouts.bucket_count(part.count()))
    return layouts.join_columns(stored, "part", ["p_brand", "p_type", "p_size", "p_retailprice"])


def write_clustered_lineitem(spark, folder):
    t = read_warehouse(spark, folder)
    buckets = layouts.bucket_count(t["lineitem"].count())
    stored = layouts.write_clustered(t["lineitem"], fresh_folder(spark, "lineitem_clustered"), buckets)
    return stored.select(*schema.column_names("lineitem"))


LINE_FILTERS = ["l_partkey", "l_suppkey", "l_shipdate"]


def cluster_lineitem_for_filters(spark, folder):
    """Lineitem stored for filters on part, supplier or ship date, and the share
    of its files that such a filter reads."""
    lines = read_warehouse(spark, folder)["lineitem"]
    # With 64 files, each of the three columns is parted in about four.
    files = max(64, layouts.bucket_count(lines.count()))
    stored = layouts.write_along_curve(lines, fresh_folder(spark, "lineitem_curve"), LINE_FILTERS, files)
    return layouts.skipping_report(stored, LINE_FILTERS)


# Refresh batches.

def apply_refresh_inserts(spark, folder):
    t = read_warehouse(spark, folder)
    parsed = _parsed(spark, folder, "refresh_inserts")
    root = fresh_folder(spark, "refresh_inserts")
    parsed.rejected.write.parquet(f"{root}/quarantine")
    # The new rows are worked out once; counts and tables are read from there.
    planned = refresh.plan_inserts(t["orders"], t["lineitem"], parsed)
    planned.orders.write.parquet(f"{root}/new_orders")
    planned.lines.write.parquet(f"{root}/new_lines")
    new = refresh.Inserted(spark.read.parquet(f"{root}/new_orders"), spark.read.parquet(f"{root}/new_lines"))
    none = spark.createDataFrame([], "o_orderkey bigint")
    snapshots.publish_changes(spark, root, 0, new.orders, new.lines, none, step="inserts")
    refresh.count_inserts(new, parsed).write.parquet(f"{root}/per_batch")
    return spark.read.parquet(f"{root}/per_batch").orderBy("batch")


def apply_refresh_deletes(spark, folder):
    t = read_warehouse(spark, folder)
    parsed = _parsed(spark, folder, "refresh_deletes")
    root = fresh_folder(spark, "refresh_deletes")
    parsed.rejected.write.parquet(f"{root}/quarantine")
    refresh.count_deletes(t, parsed).write.parquet(f"{root}/per_batch")
    snapshots.publish_changes(
        spark, root, 0, t["orders"].limit(0), t["lineitem"].limit(0), refresh.delete_keys(parsed), step="deletes"
    )
    return spark.read.parquet(f"{root}/per_batch").orderBy("batch")


def apply_refresh_stream(spark, folder):
    t = read_warehouse(spark, folder)
    return _stream(spark, t, f"{folder.rstrip('/')}/refresh_files.parquet", fresh_folder(spark, "refresh_stream"))


def _refreshed(spark, t, folder, root):
    """The version log of the tables after all refresh batches."""
    _stream(spark, t, f"{folder.rstrip('/')}/refresh_files.parquet", root)
    return snapshots.history(spark, root)


def compare_refresh_versions(spark, folder):
    """Orders and lines that differ between the tables as given and as the
    refresh batches leave them."""
    t = read_warehouse(spark, folder)
    root = fresh_folder(spark, "refresh_versions")
    after = snapshots.open_tables(spark, t, _refreshed(spark, t, folder, root))
    found = []
    for table, key in snapshots.KEYS.items():
        trees = [versions.checksum_tree(v[table], key, f"{root}/checksums/{table}-{k}", versions.FEW_LEAF_KEYS) for k, v in enumerate((t, after))]
        versions.differing_ranges(*trees).write.parquet(f"{root}/ranges/{table}")
        keys = list(schema.PRIMARY_KEYS[table])
        ranges = spark.read.parquet(f"{root}/ranges/{table}")
        changes = versions.compare_versions(t[table], after[table], keys, ranges, versions.FEW_LEAF_KEYS)
        name = F.lit(schema.upper_name(table)).alias("table_name")
        found.append(changes.select(name, key_text(*keys).alias("key_value"), "change", "rows_before", "rows_after"))
    return _stored(spark, found[0].union(found[1]), "version_changes")


def check_keys_after_refresh(spark, folder):
    t = read_warehouse(spark, folder)
    root = fresh_folder(spark, "refreshed_keys")
    records = _refreshed(spark, t, folder, root)
    before = _stored(spark, validate.check_foreign_keys(t), "foreign_keys")
    after = t | snapshots.open_tables(spark, t, records)
    # Every relationship looks these up, so they are picked out once.
    changed = {name: _stored(spark, rows, f"changed_{name}") for name, rows in snapshots.changed_rows(spark, t, records).items()}
    return _stored(spark, recheck.recheck_foreign_keys(before, after, changed), "refreshed_keys")


def stage_refresh_arrivals(spark, folder):
    source = f"{folder.rstrip('/')}/refresh_arrivals.parquet"
    return arrivals.stage_refresh_arrivals(spark, source, fresh_folder(spark, "arrivals"))


def track_pricing_summary(spark, folder):
    parsed = _parsed(spark, folder, "pricing_history")
    parsed.rejected.write.parquet(fresh_folder(spark, "pricing_history_quarantine"))
    lineitem = read_warehouse(spark, folder)["lineitem"]
    return _stored(spark, pricing_history.track_pricing_summary(lineitem, parsed), "pricing_history")


# Generation. The scale is the one the given tables are at (their order
# count over the orders per unit of scale), so the work grows with them.

def _scale(spark, folder) -> float:
    from wholesail.generate import dists

    return read_warehouse(spark, folder)["orders"].count() / dists.BASE_ROWS["orders"]


def generate_warehouse(spark, folder):
    from wholesail.generate import tables as gen

    root = fresh_folder(spark, "generated")
    for name, df in gen.generate_warehouse(spark, _scale(spark, folder)).items():
        df.write.parquet(f"{root}/wh_{name}.parquet")
    return reports.table_counts(read_warehouse(spark, root))


def generate_table_chunk(spark, folder):
    """Chunk 2 of 4 of orders, stored and read back."""
    from wholesail.generate import tables as gen

    chunk = gen.gen_chunk(spark, "orders", _scale(spark, folder), 4, 2)
    return _stored(spark, chunk, "orders_chunk", "o_orderkey")


def generate_text_column(spark, folder):
    """A generated comment for every part of the given tables."""
    from wholesail.generate import prose

    parts = read_warehouse(spark, folder)["part"].select("p_partkey")
    return prose.with_text(parts, "p_partkey", "generated_comment", 5, 22)


def generate_refresh_batch(spark, folder):
    """Refresh batch 1 at the tables' scale: new orders with their line
    counts; lines and delete keys are stored beside them."""
    from wholesail.generate import tables as gen

    orders, lines, deletes = gen.gen_refresh_batch(spark, _scale(spark, folder), 1)
    root = fresh_folder(spark, "refresh_batch")
    lines.write.parquet(f"{root}/lineitem")
    deletes.write.parquet(f"{root}/deletes")
    orders.write.parquet(f"{root}/orders")
    counts = spark.read.parquet(f"{root}/lineitem").groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n_lines"))
    return spark.read.parquet(f"{root}/orders").join(
        counts, F.col("o_orderkey") == F.col("l_orderkey"), "left"
    ).drop("l_orderkey")


def check_reproducible(spark, folder):
    from wholesail.generate import tables as gen

    root = fresh_folder(spark, "reproducible")
    found = gen.check_reproducible(spark, _scale(spark, folder), f"{root}/runs", tables=("part", "lineitem"))
    return _stored(spark, found, "reproducible_found", "table_name", "run")
