"""Reference SQL for the ready-made queries.

Each ``sql/<query>.sql`` file states, in DuckDB's dialect over the stored
tables (one view per table name), what the query of the same name returns.
The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("hostgauge.plans").joinpath("sql")
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("hostgauge.plans").joinpath("sql", f"{name}.sql").read_text()
