"""Reference SQL (DuckDB dialect) stating what each table job returns.

Each ``<name>.sql`` reads the tables as views named like the tables and
returns the rows its job must return. The test suite compares every job
with its statement.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
