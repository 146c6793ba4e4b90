"""Shared helpers for reports on the count fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_positive_counts(facts: DataFrame) -> DataFrame:
    """Return fact rows with a positive count. Zero and negative counts are stored but excluded from all reports."""
    return facts.filter("name_count >= 1")


def with_first_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``first_name`` right after its id; null if missing from the dimension. Call last, after reducing the rows."""
    insert_index = df.columns.index("first_name_id") + 1
    joined = df.join(
        names.select("first_name_id", "first_name"), "first_name_id", "left"
    )
    return joined.select(
        *df.columns[:insert_index], "first_name", *df.columns[insert_index:]
    )
