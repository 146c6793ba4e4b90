"""Streaming jobs, each run to completion over a stored table replayed in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.publishing import write_report
from tallyhouse.plans.summaries import births_per_group, ids_per_group
from tallyhouse.queries.workspace import create_warehouse
from tallyhouse.sources.tables import TABLES, read_tables, table_path
from tallyhouse.streaming.births import (
    DAILY_BIRTHS,
    LIVE_BIRTHS,
    start_daily_births_stream,
    start_state_counts_stream,
)
from tallyhouse.streaming.files import (
    LIVE_NAMES,
    LIVE_STATE_FACTS,
    start_state_files_stream,
    start_year_files_stream,
)
from tallyhouse.streaming.inbox import replay_table
from tallyhouse.streaming.revisions import LIVE_REVISIONS, start_revisions_stream
from tallyhouse.streaming.sinks import BATCH_ID


def stream_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each name's year range and total as national files arrive."""
    warehouse = create_warehouse(spark)
    lines = _replay_input_table(spark, data_dir, "year_file_lines")
    start_year_files_stream(warehouse, lines).awaitTermination()
    return warehouse.read(LIVE_NAMES.name).drop(BATCH_ID)


def stream_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream state files into a state fact table, looking up names in the stored dimension."""
    warehouse = create_warehouse(spark)
    lines = _replay_input_table(spark, data_dir, "state_file_lines")
    start_state_files_stream(
        warehouse, lines, *read_tables(spark, data_dir, "state_list", "stored_names")
    ).awaitTermination()
    return warehouse.read(LIVE_STATE_FACTS.name).drop(BATCH_ID)


def stream_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest revision of each state count from a feed with late and duplicate events."""
    warehouse = create_warehouse(spark)
    start_revisions_stream(
        warehouse, _replay_input_table(spark, data_dir, "count_revisions")
    ).awaitTermination()
    return warehouse.read(LIVE_REVISIONS.name).drop(BATCH_ID)


def stream_expand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand incoming state counts into birth detail rows; return totals by year, state and gender."""
    warehouse = create_warehouse(spark)
    start_state_counts_stream(
        warehouse, _replay_input_table(spark, data_dir, "stored_state_facts")
    ).awaitTermination()
    births = warehouse.sized_for(LIVE_BIRTHS.name).read(LIVE_BIRTHS.name)
    group_cols = ["birth_year", "state_code", "gender"]
    totals = births_per_group(births, group_cols).join(
        ids_per_group(births, group_cols), group_cols
    )
    totals = totals.select(
        *group_cols, "births", "distinct_ids", "distinct_names", "last_stamp"
    )
    return write_report(warehouse, "live_births", totals)


def stream_daily_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily birth counts as records arrive in load order, some of them years late."""
    warehouse = create_warehouse(spark)
    start_daily_births_stream(
        warehouse, _replay_input_table(spark, data_dir, "stored_births")
    ).awaitTermination()
    return warehouse.read(DAILY_BIRTHS.name).drop(BATCH_ID)


def _replay_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, name), TABLES[name].schema)
