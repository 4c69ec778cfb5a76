"""DuckDB reference SQL for the analyses, used to test the Spark plans.

Each file in ``sql/`` states what one analysis returns, as plain SQL over
views named after the ten ride tables (repeats included). The Spark plans are
written independently; the test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stated for analysis ``name``."""
    return resources.files("ridelens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("ridelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
