"""Column expressions shared by the queries, checks and sinks."""
