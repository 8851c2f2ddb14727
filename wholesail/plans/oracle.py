"""Reference SQL for the queries, kept beside them as ``sql/<name>.sql``.

Each file states in plain SQL, with correlated subqueries where the
benchmark has them, what one query returns with its default parameters.
The SQL runs unchanged on DuckDB over the same tables, and the tests
compare every DataFrame plan with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("wholesail.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("wholesail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
