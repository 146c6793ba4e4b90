"""Unoptimized DuckDB reference statements in ``sql/`` that define the expected results of the exact queries.

Each table in the data directory must be registered as a view. Where a query may number ties in any order, its
statement uses the same tie-breaker as this library.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """List the queries that have a reference statement for their full result."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Render a query's SQL, replacing each ``$part`` with another query's SQL or a fragment from ``sql/parts/``."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    query_names = list_statement_names()
    parts = {
        part: statement(part if part in query_names else f"parts/{part}")
        for part in template.get_identifiers()
    }
    return template.substitute(parts).strip()
