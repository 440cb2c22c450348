"""Jobs of (spark, tables_dir) and the expected-result SQL of the queries SQL can state.

Each ``<query>.sql`` file beside these modules states, over the tables
registered as views under their own names, what the job of that name
returns. Tests run it in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Expected-result SQL of each query that has one, by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
