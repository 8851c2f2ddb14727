"""Sources and sinks: refresh-file parsing, delimited text, INSERT dumps,
answer files, per-column datasets, clustered layouts and table loads."""
