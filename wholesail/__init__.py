"""wholesail: a PySpark engine for an eight-table wholesale order and supply warehouse.

The package holds the warehouse's decision-support queries and reports,
its loaders and sinks, refresh batches, checks and a distributed table
generator, all as DataFrame-in, DataFrame-out functions.
"""
