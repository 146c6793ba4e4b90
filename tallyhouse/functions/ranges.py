"""Bucket timestamps into ranges defined by a list of boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def yearly_boundaries(first_year: int, last_year: int) -> list[datetime]:
    """Return the start of every year from ``first_year`` to ``last_year``, inclusive."""
    return [datetime(year, 1, 1) for year in range(first_year, last_year + 1)]


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret ``timestamp`` in the system time zone."""
    return F.expr(_sql_literal(timestamp))


def range_number(column: str, boundaries: Sequence[datetime] | Sequence[int]) -> Column:
    """Return the value's 1-based range number, treating the sorted ``boundaries`` as inclusive lower bounds.

    Values before the first boundary fall in range 1, and nulls return null. The expression is a binary search:
    six comparisons for 55 boundaries.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low + 1)
        mid = (low + high) // 2
        return f"if(`{column}` < {_sql_literal(boundaries[mid])}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.when(
        F.col(column).isNotNull(), F.expr(build_search_sql(0, len(boundaries)))
    )


def _sql_literal(value: datetime | int) -> str:
    return (
        f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        if isinstance(value, datetime)
        else f"{value:d}L"
    )
