"""Summary queries for verifying job output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.model import NAMES, STATE_FACTS, YEAR_FACTS
from tallyhouse.operators.constraints import aggregate_id_blocks
from tallyhouse.plans.names import with_name_key
from tallyhouse.storage.ranges import get_range_boundaries, read_range_partitions
from tallyhouse.storage.warehouse import Warehouse


def facts_with_name_keys(warehouse: Warehouse, fact_name: str) -> DataFrame:
    """Join a fact table to the name dimension to add ``name_key``."""
    name_keys = with_name_key(warehouse.read(NAMES.name)).select(
        "first_name_id", "name_key"
    )
    return warehouse.read(fact_name).join(name_keys, "first_name_id")


def facts_per_name(warehouse: Warehouse) -> DataFrame:
    """Return the name dimension with per-name row counts and totals from the national and state facts, if present."""
    names = warehouse.read(NAMES.name)
    for level, table in (("national", YEAR_FACTS), ("state", STATE_FACTS)):
        if warehouse.has(table.name):
            rows_col = f"{level}_rows"
            total_col = f"{level}_total"
            by_name = warehouse.read(table.name).groupBy("first_name_id")
            stats = by_name.agg(
                F.count("*").alias(rows_col), F.sum("name_count").alias(total_col)
            )
            names = names.join(stats, "first_name_id", "left").fillna(
                0, [rows_col, total_col]
            )
    return names


def births_per_range(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the row count, distinct names and min/max timestamps and ids per range partition, including empty ones."""
    name_ids = F.count_distinct("first_name_id").alias("name_ids")
    stats = (
        read_range_partitions(warehouse, name)
        .groupBy("partition_id")
        .agg(_row_count(), name_ids, *_birth_spans())
    )
    range_count = len(get_range_boundaries(warehouse.table(name))) + 1
    all_ranges = warehouse.spark.range(1, range_count + 1).select(
        F.col("id").cast("int").alias("partition_id")
    )
    return all_ranges.join(stats, "partition_id", "left").fillna(
        0, ["row_count", "name_ids"]
    )


def spans_per_range(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the row count and min/max timestamps and ids for each non-empty range partition of a detail table."""
    return (
        read_range_partitions(warehouse, name)
        .groupBy("partition_id")
        .agg(_row_count(), *_birth_spans())
    )


def births_per_report_year(births: DataFrame) -> DataFrame:
    """Summarize each report year to detect missing, duplicate or misnumbered births, and count later-year births."""
    overflow_count = F.count_if(F.year("birth_stamp") > F.col("report_year")).alias(
        "spilled_rows"
    )
    blocks = aggregate_id_blocks(
        births, "birth_id", ["report_year"], *_birth_spans(), overflow_count
    )
    return blocks.groupBy("report_year").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_ids").alias("distinct_ids"),
        F.min("first_birth_id").alias("first_birth_id"),
        F.max("last_birth_id").alias("last_birth_id"),
        F.max("last_stamp").alias("last_stamp"),
        F.sum("spilled_rows").alias("spilled_rows"),
    )


def births_per_group(births: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the birth count, distinct name count and latest timestamp for each group."""
    return births.groupBy(*group).agg(
        F.count("*").alias("births"),
        F.count_distinct("first_name_id").alias("distinct_names"),
        F.max("birth_stamp").alias("last_stamp"),
    )


def ids_per_group(births: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct birth ids in each group as ``distinct_ids``."""
    return (
        aggregate_id_blocks(births, "birth_id", group)
        .groupBy(*group)
        .agg(F.sum("distinct_ids").alias("distinct_ids"))
    )


def numbers_per_block(numbers: DataFrame, block_size: int = 10_000) -> DataFrame:
    """Return control totals for the numbers table, per block of consecutive numbers."""
    block_no = (
        integer_divide(F.col("num") - 1, block_size).cast("int").alias("block_no")
    )
    aggregates = [
        F.min("num").alias("first_num"),
        F.max("num").alias("last_num"),
        F.sum("num").alias("num_total"),
    ]
    return (
        aggregate_id_blocks(numbers, "num", [block_no], *aggregates)
        .groupBy("block_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_ids").alias("distinct_count"),
            F.min("first_num").alias("first_num"),
            F.max("last_num").alias("last_num"),
            F.sum("num_total").alias("num_total"),
        )
    )


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _birth_spans() -> list[Column]:
    return [
        F.min("birth_stamp").alias("first_stamp"),
        F.max("birth_stamp").alias("last_stamp"),
        F.min("birth_id").alias("first_birth_id"),
        F.max("birth_id").alias("last_birth_id"),
    ]
