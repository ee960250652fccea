"""Reference SQL of the analyses, for testing them against another engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect) what the
job of the same name returns, over views named after the lending tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of the analysis ``name``."""
    return resources.files("loanlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all analyses that have reference SQL."""
    folder = resources.files("loanlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
