"""Warehouse operations built from DataFrame joins, aggregations and windows:
key and column checks, result comparison, refresh batches and snapshots."""
