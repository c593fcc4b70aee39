"""Runnable jobs: each reads a folder of tables and returns its result.

A job function takes ``(spark, tables_dir)`` plus keyword parameters with
the defaults a dashboard or a nightly run uses. Jobs that store tables write
them under the session's shared folder (see ``dwell.session.shared_root``).
Reference SQL for checking a job lives beside it in ``sql/<name>.sql``;
it runs on DuckDB over the same tables registered as views.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    return resources.files("dwell.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("dwell.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
