"""Integrity constraints as queries. Parquet does not enforce constraints, so each check returns the violating rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import id_bitmap_agg, id_block
from tallyhouse.functions.text import text_length
from tallyhouse.operators.sets import union_all


class ConstraintError(ValueError):
    """Raised when integrity constraints are violated. ``violations`` counts the offending rows or keys per rule."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{rule}: {count} violations"
                for rule, count in sorted(violations.items())
            )
        )
        self.violations = dict(violations)


def require_no_violations(rules: Mapping[str, DataFrame]) -> None:
    """Count the violations of all ``rules`` in one Spark action and raise if there are any."""
    if not rules:
        return
    all_violations = union_all(
        violations.select(F.lit(rule).alias("rule"))
        for rule, violations in rules.items()
    )
    violation_counts = dict(all_violations.groupBy("rule").count().collect())
    if violation_counts:
        raise ConstraintError(violation_counts)


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(column).isNull() for column in columns))


def any_exceeds_width(widths: Mapping[str, int]) -> Column:
    """Check whether any string column exceeds its declared width, ignoring trailing spaces."""
    return reduce(
        or_,
        (text_length(column) > width for column, width in widths.items()),
        F.lit(False),
    )


def null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns alphabetically in ``null_columns``."""
    null_column_names = [
        F.when(F.col(column).isNull(), column) for column in sorted(required_columns)
    ]
    return df.filter(any_null(required_columns)).withColumn(
        "null_columns", F.concat_ws(",", *null_column_names)
    )


def predicate_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Return rows where ``predicate`` is false. A null result is not a violation."""
    return df.filter(~predicate)


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return one row per column and distinct value that exceeds the column's declared width."""
    column_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
            text_length(column).alias("value_length"),
            F.lit(width).alias("declared_width"),
        )
        for column, width in widths.items()
    ]
    values = (
        df.filter(any_exceeds_width(widths))
        .select(F.inline(F.array(*column_structs)))
        .filter("value_length > declared_width")
    )
    return values.groupBy(*values.columns).agg(F.count("*").alias("row_count"))


def duplicate_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per duplicate ``key``, with its ``row_count`` and any ``extra_aggs``."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .filter("row_count > 1")
    )


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter((F.col("row_count") > 1) | any_null(key))
    )


def orphans(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null values of ``column`` that are missing from ``parent``, with row counts in ``orphan_rows``.

    The child is aggregated first, so the join processes only one row per distinct value.
    """
    key_counts = (
        child.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return key_counts.join(parent.select(column), column, "left_anti")


def aggregate_id_blocks(
    df: DataFrame,
    id_column: str,
    group_by: Sequence[Column | str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``row_count`` and exact ``distinct_ids`` per ``group_by`` key and ``id_block`` of 64 consecutive ids.

    Each block's ids are encoded as a 64-bit bitmap. For ids stored in order, map-side aggregation reduces the shuffled
    rows by up to 64x, whereas a plain distinct count would shuffle every row.
    """
    return df.groupBy(*group_by, id_block(id_column).alias("id_block")).agg(
        F.count("*").alias("row_count"),
        F.bit_count(id_bitmap_agg(id_column)).alias("distinct_ids"),
        *extra_aggs,
    )


def require_unique_ids(df: DataFrame, id_column: str, *extra_key_columns: str) -> int:
    """Raise unless the id combined with ``extra_key_columns`` is unique and the id is non-null. Return the row count.

    The full key is checked only if the cheaper distinct id count differs from the row count.
    """
    row_count, distinct_ids = (
        aggregate_id_blocks(df, id_column)
        .agg(F.sum("row_count"), F.sum("distinct_ids"))
        .first()
    )
    if row_count != distinct_ids:
        key = [id_column, *extra_key_columns]
        require_no_violations(
            {f"unique ({', '.join(key)})": find_primary_key_violations(df, key)}
        )
    return row_count or 0
