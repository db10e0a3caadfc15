"""DuckDB statements that state what some jobs return, over the stored tables as views by name.

Each ``<job>.sql`` file here describes the job of the same name in ``plans.jobs``; the tests run
both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
