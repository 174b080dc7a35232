"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file runs over views named after the stored tables and is
used by the tests to check the Spark job. Accepted usage is spelled out in
each file so that every statement stands alone.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
