"""Warehouse inventory reports: table sizes, year coverage, partitions and data files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import FIRST_YEAR, LAST_YEAR
from tallyhouse.operators.ranking import add_report_row_number
from tallyhouse.operators.sets import union_all
from tallyhouse.session import create_local_dataframe
from tallyhouse.storage import ranges
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

BYTES_PER_MB = 1024 * 1024


def rows_per_year(warehouse: Warehouse, name: str) -> DataFrame:
    """Count a fact table's ``rows`` per ``report_year``. The table is scanned eagerly, not when the result is read."""
    fact = warehouse.read(name)
    year_counts = fact.groupBy("report_year").count().collect()
    warehouse.remember_row_count(name, fact, sum(count for _, count in year_counts))
    return create_local_dataframe(
        warehouse.spark, year_counts, "report_year int, rows bigint"
    )


def storage_report(
    warehouse: Warehouse,
    names: Sequence[str] | None = None,
    year_counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the row count and size in MB of each non-empty partition, ranked largest first. No data columns are read.

    ``partition_id`` is the range number for range-partitioned tables, the partition value for other partitioned tables,
    and 1 otherwise. A fact table is not scanned if its ``rows_per_year`` result is passed in ``year_counts``.
    """
    year_counts = year_counts or {}
    stats = union_all(
        _get_partition_stats(warehouse, name, year_counts.get(name))
        for name in names or warehouse.names()
    )
    size_mb = (F.sum("bytes").cast("decimal(19,0)") / BYTES_PER_MB).cast(
        "decimal(18,6)"
    )
    partitions = stats.groupBy("table_name", "partition_id").agg(
        F.sum("rows").alias("row_count"), size_mb.alias("size_mb")
    )
    return add_report_row_number(
        partitions.filter("row_count > 0"), [-F.col("size_mb")], "size_rank"
    )


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-table control totals for reconciling warehouse copies: rows, distinct name ids and sum of counts."""

    def compute_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        zero = F.lit(0).cast("long")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                F.count_distinct("first_name_id")
                if "first_name_id" in df.columns
                else zero
            ).alias("name_ids"),
            (
                F.coalesce(F.sum("name_count"), zero)
                if "name_count" in df.columns
                else zero
            ).alias("total_count"),
        )

    return union_all(map(compute_totals, warehouse.names()))


def year_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's first year, last year and distinct year count. The bounds are null if it has no years."""

    def compute_coverage(name: str, df: DataFrame) -> DataFrame:
        years = df.select(_year_column(df).alias("year")).distinct()
        return years.agg(
            F.lit(name).alias("table_name"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("year").alias("year_count"),
        )

    summary = F.concat(
        "table_name", F.lit(": "), "first_year", F.lit(" to "), "last_year"
    )
    return union_all(
        compute_coverage(name, df) for name, df in tables.items()
    ).withColumn("summary", summary)


def slice_presence(
    national_df: DataFrame,
    state_df: DataFrame,
    states: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count the staging rows for every expected year, both nationally and for each listed state."""
    national = F.lit("national_counts").alias("table_name")
    state = F.lit("state_counts").alias("table_name")
    empty_state = F.lit("").alias("state_code")
    regions = (
        states.sparkSession.range(1)
        .select(national, empty_state)
        .union(states.select(state, "state_code"))
    )
    expected = regions.withColumn(
        "report_year",
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year), F.lit(1))),
    )
    combined = national_df.select(national, empty_state, "report_year").union(
        state_df.select(state, "state_code", "birth_year")
    )
    in_range = combined.filter(F.col("report_year").between(first_year, last_year))
    actual = in_range.groupBy(*expected.columns).agg(F.count("*").alias("row_count"))
    return (
        expected.join(actual, expected.columns, "left")
        .fillna(0)
        .withColumn("is_present", F.col("row_count") > 0)
    )


def read_with_file_numbers(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an unpartitioned table and add ``file_no``, the 1-based index of each row's data file in write order."""
    df = warehouse.spark.read.schema(warehouse.table(name).schema).parquet(
        warehouse.path(name)
    )
    file_names = sorted(
        (path.rpartition("/")[2] for path in df.inputFiles()), key=_parse_write_order
    )
    files = create_local_dataframe(
        warehouse.spark,
        list(enumerate(file_names, start=1)),
        "file_no int, _file string",
    )
    return (
        df.withColumn("_file", F.col("_metadata.file_name"))
        .join(files, "_file")
        .drop("_file")
    )


def _parse_write_order(file_name: str) -> tuple[int, int]:
    """Parse the task number and per-task file index from a Spark part file name."""
    task, file_index = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", file_name).groups()
    return int(task), int(file_index)


def _year_column(df: DataFrame) -> Column:
    for column in ("report_year", "birth_year"):
        if column in df.columns:
            return F.col(column)
    return F.year("birth_stamp")


def _partition_id_column(table: Table) -> Column:
    if table.slice_by == ranges.RANGE_START:
        return ranges.partition_id(table)
    return (F.col(table.slice_by).cast("int") if table.slice_by else F.lit(1)).alias(
        "partition_id"
    )


def _get_partition_stats(
    warehouse: Warehouse, name: str, year_counts: DataFrame | None
) -> DataFrame:
    """Return partial row counts (``rows``) and per-file sizes (``bytes``), to be summed by partition."""
    table = warehouse.table(name)
    group_cols = [F.lit(name).alias("table_name"), _partition_id_column(table)]
    files = warehouse.spark.read.format("binaryFile").load(warehouse.path(name))
    if year_counts is None:
        counts = (
            warehouse.read(name).groupBy(*group_cols).agg(F.count("*").alias("rows"))
        )
    else:
        counts = year_counts.select(*group_cols, "rows")
    if table.slice_by and table.slice_by not in files.columns:
        return counts.withColumn("bytes", F.lit(0))
    return union_all(
        [counts, files.select(*group_cols, F.col("length").alias("bytes"))]
    )
