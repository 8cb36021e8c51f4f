"""Reference SQL (DuckDB dialect) stating what a job returns.

Each ``<job>.sql`` computes the job's result directly from the raw tables,
registered as views under their table names. Tests run it with DuckDB and compare
it with the Spark job; it is a statement of the result, not how the job runs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files(__package__).joinpath(f"{job}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
