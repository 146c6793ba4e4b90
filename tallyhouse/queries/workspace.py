"""Isolated warehouses and source directories for queries that write data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sets import union_all
from tallyhouse.plans.intake import ExpectedFiles
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.lines import filter_by_file_names, write_lines
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import ScratchDir, new_scratch_path
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage. It is retained because the query result reads from it."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_with_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse with working copies of the given tables from ``data_dir``."""
    warehouse = create_warehouse(spark)
    warehouse.write_all(
        [(table, read_table(spark, data_dir, table.name)) for table in tables]
    )
    return warehouse


def read_line_archives(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    """Read the table of raw source file lines for each feed."""
    return {
        feed: read_table(spark, data_dir, f"{feed.file_kind}_file_lines")
        for feed in feeds
    }


@contextmanager
def source_files(
    spark: SparkSession, data_dir: str, expected_files: ExpectedFiles
) -> Iterator[str]:
    """Yield a temporary directory with the expected source files, extracted from the line archives in ``data_dir``."""
    archives = read_line_archives(spark, data_dir, *expected_files)
    lines = union_all(
        filter_by_file_names(archives[feed], file_names)
        for feed, file_names in expected_files.items()
    )
    with ScratchDir(spark) as scratch_dir:
        source_dir = f"{scratch_dir.path}/source"
        write_lines(lines, source_dir, ["line_id"])
        yield source_dir
