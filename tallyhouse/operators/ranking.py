"""Ranking within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit in every input partition before the shuffle, so a group's task receives ``limit`` rows
    per partition regardless of group size. This optimization applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def build_count_histogram(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct ``count_col``, which must be non-negative.

    The columns added are ``tied_rows`` (rows with this count), ``rows_above`` and ``total_above`` (the number and
    sum of the larger counts), and ``group_rows`` and ``group_total``. The rank is ``rows_above + 1``. Only the
    histogram is sorted, and it stays small: counts that sum to T have at most about sqrt(2T) distinct values.
    """
    histogram_df = df.groupBy(*group_cols, count_col).agg(
        F.count("*").alias("tied_rows")
    )
    tied_total = F.col("tied_rows") * F.col(count_col)
    cumulative_window = Window.partitionBy(*group_cols).orderBy(F.desc(count_col))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.select(
        "*",
        (F.sum("tied_rows").over(cumulative_window) - F.col("tied_rows")).alias(
            "rows_above"
        ),
        (F.sum(tied_total).over(cumulative_window) - tied_total).alias("total_above"),
        F.sum("tied_rows").over(group_window).alias("group_rows"),
        F.sum(tied_total).over(group_window).alias("group_total"),
    )


def add_report_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number, ascending by ``order_by``. Runs in one task, so the report size must be bounded."""
    sortable_row = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    collected_df = df.agg(F.sort_array(F.collect_list(sortable_row)).alias("lines"))
    return collected_df.select(F.posexplode("lines.row")).select(
        "col.*", (F.col("pos") + 1).alias(output_col)
    )
