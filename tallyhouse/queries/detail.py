"""Queries that expand counts into birth detail rows and partition them by time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    FIRST_DETAIL_YEAR,
    LAST_DETAIL_YEAR,
    LAST_YEAR,
    NAME_IDS,
    TIMESTAMPED_BIRTHS,
    STATE_FACTS,
    STATES,
    YEAR_FACTS,
    detail_table,
)
from tallyhouse.plans import (
    detail,
    detail_revisions,
    detail_slices,
    end_to_end,
    summaries,
)
from tallyhouse.plans.intake import get_expected_files
from tallyhouse.plans.publishing import write_report
from tallyhouse.queries.workspace import (
    create_warehouse,
    source_files,
    create_warehouse_with_tables,
)
from tallyhouse.sources.tables import read_table, read_table_sized_by_rows
from tallyhouse.storage.ranges import read_range_partitions
from tallyhouse.storage.scratch import ScratchDir, new_scratch_path
from tallyhouse.storage.snapshots import write_snapshot
from tallyhouse.storage.warehouse import Warehouse


def load_birth_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the state counts for 1966 to 2015 into one row per birth, with a timestamp and a sequential ID."""
    births = detail.load_birth_detail(
        create_warehouse(spark), read_table(spark, data_dir, "stored_state_facts")
    )
    return births.select(*STATE_FACTS.key, "birth_stamp", "birth_year", "birth_id")


def preview_detail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the expansion of each year from 1966 to 2015 without generating any detail rows."""
    state_facts = read_table(spark, data_dir, "stored_state_facts")
    in_year_range = F.col("report_year").between(FIRST_DETAIL_YEAR, LAST_DETAIL_YEAR)
    return detail.preview_expansion(state_facts.filter(in_year_range))


def append_detail_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the 2016 and 2017 births, continuing the stored ID sequence; return the new ID range per timestamp."""
    warehouse = create_warehouse(spark)
    table = detail_table(FIRST_DETAIL_YEAR, LAST_YEAR)
    detail_slices.import_existing_births(
        warehouse, table, read_table(spark, data_dir, "stored_births")
    )
    state_facts = read_table(spark, data_dir, "stored_state_facts")
    loaded_years = detail_slices.load_detail_years(
        warehouse, table, state_facts, LAST_DETAIL_YEAR + 1, LAST_YEAR
    )
    appended_df = warehouse.read(table.name).filter(
        F.col("report_year").isin(loaded_years)
    )
    return appended_df.groupBy("report_year", "birth_stamp").agg(
        F.count("*").alias("row_count"),
        F.min("birth_id").alias("first_birth_id"),
        F.max("birth_id").alias("last_birth_id"),
    )


def partition_birth_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored births into yearly range partitions, preserving their IDs."""
    births = read_range_partitions(
        _build_partitioned_warehouse(spark, data_dir), TIMESTAMPED_BIRTHS.name
    )
    columns = [
        "birth_id",
        "birth_stamp",
        "birth_year",
        "state_code",
        "first_name_id",
        "gender",
        "partition_id",
    ]
    return births.select(*columns)


def read_birth_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(1987, 7, 1),
    end: datetime = datetime(1991, 1, 1),
) -> DataFrame:
    """Read the births from ``start`` up to ``end`` from the detail table, using partition pruning."""
    return read_range_partitions(
        _build_partitioned_warehouse(spark, data_dir),
        TIMESTAMPED_BIRTHS.name,
        start,
        end,
    ).drop("birth_year")


def slide_partition_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions before 1976 and add yearly ones up to 2030; summarize each archived and live partition."""
    warehouse = _build_partitioned_warehouse(spark, data_dir)
    archive_name = detail.slide_birth_window(warehouse, first_year=1976, last_year=2030)
    archive_df = summaries.spans_per_range(warehouse, archive_name).select(
        F.lit("archive").alias("place"), "*"
    )
    live_df = summaries.spans_per_range(warehouse, TIMESTAMPED_BIRTHS.name).select(
        F.lit("live").alias("place"), "*"
    )
    return archive_df.union(live_df)


def restore_expand_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a star schema snapshot, expand its counts and partition the births; summarize each partition."""
    tables = (STATES, NAME_IDS, YEAR_FACTS, STATE_FACTS)
    star_tables = [
        (table, read_table_sized_by_rows(spark, data_dir, table.name))
        for table in tables
    ]
    with ScratchDir(spark) as snapshot_dir:
        write_snapshot(spark, star_tables, snapshot_dir.path)
        warehouse = end_to_end.restore_expand_partition(
            spark, snapshot_dir.path, new_scratch_path(spark, "warehouse")
        )
    partition_stats = summaries.births_per_range(
        warehouse.sized_for(TIMESTAMPED_BIRTHS.name), TIMESTAMPED_BIRTHS.name
    )
    return write_report(warehouse, "births_per_range", partition_stats)


def files_to_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from source files to partitioned births; return counts by partition, state and gender."""
    states = read_table(spark, data_dir, "state_list")
    with source_files(spark, data_dir, get_expected_files(states)) as source_dir:
        warehouse = end_to_end.files_to_partitions(
            spark, source_dir, new_scratch_path(spark, "warehouse"), states=states
        )
    births = read_range_partitions(
        warehouse.sized_for(TIMESTAMPED_BIRTHS.name), TIMESTAMPED_BIRTHS.name
    )
    group_stats = summaries.births_per_group(
        births, ["partition_id", "state_code", "gender"]
    )
    return write_report(warehouse, "births_per_group", group_stats)


def collapse_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the state fact table by aggregating the stored births."""
    return detail.rebuild_state_facts(
        create_warehouse(spark), read_table(spark, data_dir, "stored_births")
    )


def numbers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one number per pair of national fact rows, capped at ten million; return control totals per block."""
    row_count = detail.get_numbers_table_size(
        read_table(spark, data_dir, "stored_year_facts")
    )
    return summaries.numbers_per_block(
        detail.write_numbers_table(create_warehouse(spark), row_count)
    )


def revise_birth_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the birth detail for 1966 to 2015 and apply the revision feed; return the deleted and inserted rows."""
    warehouse = create_warehouse_with_tables(spark, data_dir, NAME_IDS)
    detail.load_birth_detail(
        warehouse, read_table(spark, data_dir, "stored_state_facts"), slice_by_year=True
    )
    return detail_revisions.revise_births(
        warehouse, read_table(spark, data_dir, "count_revisions")
    )


def _build_partitioned_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    detail.partition_births(warehouse, read_table(spark, data_dir, "stored_births"))
    return warehouse
