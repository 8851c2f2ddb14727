"""Distributed generation of the warehouse tables and refresh batches."""
