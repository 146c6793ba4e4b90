"""Set operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a year."""
    return sorted(df.agg(F.collect_set(column)).first()[0])
