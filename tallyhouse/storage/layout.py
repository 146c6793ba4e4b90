"""Repartitioning strategies that keep each task within its memory limit during writes and aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.session import (
    estimate_size_bytes,
    get_initial_shuffle_partitions,
    clone_session,
)

# A task sorts its rows in memory, where even a narrow row takes over 100 bytes.
MAX_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 50_000

# Aggregations and window functions that share a shuffle each buffer the task's rows at the same time.
GROUPING_OVERHEAD_FACTOR = 4


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for ``rows`` narrow rows, enough to use the available cores and cap rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, ceil(rows / MAX_ROWS_PER_TASK))


def estimate_grouping_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a chain of aggregations and window functions over ``rows`` narrow rows."""
    return estimate_task_count(spark, rows * GROUPING_OVERHEAD_FACTOR)


def repartition_by_group(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Hash-partition by the ``group`` columns. Triggers a count to choose the number of partitions."""
    num_tasks = estimate_grouping_task_count(rows.sparkSession, rows.count())
    return (
        rows.repartition(num_tasks, *group)
        if num_tasks > 1
        else rows.repartition(*group)
    )


def repartition_by_key_range(
    rows: DataFrame, order: Sequence[str], sliced: bool = False
) -> DataFrame:
    """Range-partition by the ``order`` columns, so that output files have non-overlapping key ranges.

    A large table partition spans multiple ranges. The input partition ID breaks ties, so that even rows with the
    same key can be split across tasks.
    """
    keys = [*order, F.spark_partition_id()]
    if not sliced:
        return rows.repartitionByRange(*keys)
    # AQE coalesces by byte size only, which would leave one task writing many small table partitions sequentially.
    spark = rows.sparkSession
    row_count, partition_count = rows.agg(
        F.count("*"), F.size(F.collect_set(order[0]))
    ).first()
    num_tasks = max(
        estimate_task_count(spark, row_count),
        min(partition_count, spark.sparkContext.defaultParallelism),
    )
    return rows.repartitionByRange(num_tasks, *keys)


def create_row_sized_session(table_df: DataFrame, row_count: int) -> SparkSession:
    """Create a session with scan and shuffle partitions sized by the row count of ``table_df``.

    Spark sizes both by compressed bytes, and sorted narrow rows compress to little more than one byte each.
    """
    spark = table_df.sparkSession
    num_tasks = estimate_task_count(spark, row_count)
    split_bytes = max(1, estimate_size_bytes(table_df) // num_tasks)
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        # Files generated from one very large count are tiny but contain many rows, so each needs its own task.
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.shuffle.partitions": max(
            num_tasks, get_initial_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return clone_session(spark, conf_overrides)


def get_read_session(table_df: DataFrame, row_count: int | None = None) -> SparkSession:
    """Return a session for re-reading a stored table with a bounded number of rows per task.

    Triggers a count unless ``row_count`` is provided.
    """
    row_count = table_df.count() if row_count is None else row_count
    return (
        create_row_sized_session(table_df, row_count)
        if row_count > MAX_ROWS_PER_TASK
        else table_df.sparkSession
    )


def repartition_by_dense_id(
    rows: DataFrame, id_column: str, first_id: int, row_count: int
) -> DataFrame:
    """Repartition into equal ranges of consecutive IDs. Computing the ranges directly avoids a sampling pass."""
    num_tasks = estimate_task_count(rows.sparkSession, row_count)
    ids_per_task = max(1, ceil(row_count / num_tasks))
    partition_id = integer_divide(F.col(id_column) - first_id, ids_per_task)
    return rows.repartitionById(num_tasks, partition_id.cast("int"))
