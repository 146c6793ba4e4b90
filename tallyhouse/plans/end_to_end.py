"""Logged end-to-end pipelines that build the range-partitioned births from source files or a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    BIRTH_PARTITION_BOUNDARIES,
    FIRST_DETAIL_YEAR,
    FIRST_YEAR,
    LAST_DETAIL_YEAR,
    LAST_YEAR,
    LOAD_LOG,
    STATE_FACTS,
    detail_table,
)
from tallyhouse.plans.detail import COPY_STEP, write_partitioned_births, write_detail
from tallyhouse.plans.intake import Strictness
from tallyhouse.plans.run_log import LOAD_VERSION, RunLog
from tallyhouse.plans.star import load_star_from_files
from tallyhouse.storage.layout import create_row_sized_session
from tallyhouse.storage.snapshots import restore_snapshot
from tallyhouse.storage.warehouse import Warehouse

DETAIL_YEARS = (FIRST_DETAIL_YEAR, LAST_DETAIL_YEAR)


def files_to_partitions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    *,
    file_years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
    detail_years: tuple[int, int] = DETAIL_YEARS,
    states: DataFrame | None = None,
    slice_by_year: bool = False,
    strict: Strictness | None = None,
    version: str = LOAD_VERSION,
) -> Warehouse:
    """Load source files into a star schema, expand it into births and partition them. Each run is a full refresh."""
    warehouse = Warehouse(spark, warehouse_dir)
    with RunLog(warehouse, version) as log:
        load_star_from_files(
            warehouse, log, source_dir, *file_years, states, slice_by_year, strict
        )
        _expand_and_partition(warehouse, log, *detail_years)
    return warehouse


def restore_expand_partition(
    spark: SparkSession,
    snapshot_dir: str,
    warehouse_dir: str,
    *,
    detail_years: tuple[int, int] = DETAIL_YEARS,
    version: str = LOAD_VERSION,
) -> Warehouse:
    """Restore a star schema snapshot, expand it into births and partition them. Each run is a full refresh."""
    warehouse = Warehouse(spark, warehouse_dir)
    with RunLog(warehouse, version) as log:
        log.step("restore", snapshot_dir)
        restore_snapshot(snapshot_dir, warehouse, keep=[LOAD_LOG.name])
        _expand_and_partition(warehouse, log, *detail_years)
    return warehouse


def restore_warehouse(
    warehouse: Warehouse, snapshot_dir: str, version: str = LOAD_VERSION
) -> None:
    """Restore all tables from a snapshot, except the load log, which is preserved and records the restore."""
    with RunLog(warehouse, version) as log:
        restored_tables = restore_snapshot(
            snapshot_dir, warehouse, keep=[LOAD_LOG.name]
        )
        log.step("restore")
        log.wrote(
            sum(warehouse.read(table_name).count() for table_name in restored_tables)
        )


def _expand_and_partition(
    warehouse: Warehouse, log: RunLog, first_year: int, last_year: int
) -> None:
    birth_count = write_detail(
        warehouse, log, warehouse.read(STATE_FACTS.name), first_year, last_year
    )
    log.step(COPY_STEP)
    # Id order closely follows timestamp order, so each detail file maps to few partitions and no shuffle is needed.
    table_name = detail_table(first_year, last_year).name
    sized_warehouse = Warehouse(
        create_row_sized_session(warehouse.read(table_name), birth_count),
        warehouse.folder.path,
    )
    write_partitioned_births(
        warehouse,
        log,
        sized_warehouse.read(table_name),
        BIRTH_PARTITION_BOUNDARIES,
        shuffle=False,
    )
