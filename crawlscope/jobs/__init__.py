"""Runnable jobs: each takes `(spark, folder)` and returns a DataFrame.

`folder` holds the site's tables as `<name>.parquet`. Jobs fix the report
parameters (the reporting instant, windows and limits) and call the library
operators. Where a job's result can also be stated in SQL, the statement sits
beside the job as `<job>.sql` and `reference_sql(name)` returns it; the tests
compare the two with DuckDB over the same tables.
"""

from __future__ import annotations

from importlib import resources

# Reporting instant of the bundled log export (the day after its last row).
REPORT_AS_OF = "2026-09-01 00:00:00"


def reference_sql(name: str) -> str | None:
    """The SQL statement stating what job `name` returns, if there is one."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def sql_names() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
