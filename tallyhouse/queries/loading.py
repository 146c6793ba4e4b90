"""Queries that load source files and staging rows into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import NAMES, STATE_FACTS, YEAR_FACTS
from tallyhouse.plans import export, intake, staging, star
from tallyhouse.plans.names import with_name_key
from tallyhouse.plans.summaries import facts_per_name, facts_with_name_keys
from tallyhouse.queries.workspace import (
    read_line_archives,
    create_warehouse,
    source_files,
)
from tallyhouse.sources.feeds import NATIONAL, STATE, state_file_names, year_file_names
from tallyhouse.sources.lines import list_files
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.scratch import new_scratch_path


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the source files; return each name with its fact row counts and totals."""
    states = read_table(spark, data_dir, "state_list")
    with source_files(spark, data_dir, intake.get_expected_files(states)) as source_dir:
        warehouse = star.build_warehouse(
            spark, source_dir, new_scratch_path(spark, "warehouse"), states=states
        )
    attribute_cols = [
        "name_length",
        "first_report_year",
        "last_report_year",
        "total_name_count",
    ]
    return facts_per_name(warehouse).select(
        "first_name",
        "first_name_id",
        *attribute_cols,
        "national_rows",
        "state_rows",
        "state_total",
    )


def load_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national files into one typed staging table, deriving each row's year from its file name."""
    with source_files(spark, data_dir, {NATIONAL: year_file_names()}) as source_dir:
        return staging.load_year_files(create_warehouse(spark), source_dir)


def load_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file for each listed state into one typed staging table."""
    states = read_table(spark, data_dir, "state_list")
    with source_files(spark, data_dir, {STATE: state_file_names(states)}) as source_dir:
        return staging.load_state_files(create_warehouse(spark), source_dir, states)


def load_name_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the name dimension from the national staging rows."""
    name_dim = star.load_name_dimension(
        create_warehouse(spark), read_table(spark, data_dir, "national_counts")
    )
    return with_name_key(name_dim).select("name_key", *NAMES.columns)


def load_national_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national fact table from staging, replacing names with surrogate keys."""
    warehouse = create_warehouse(spark)
    star.load_star_from_rows(warehouse, read_table(spark, data_dir, "national_counts"))
    facts = facts_with_name_keys(warehouse, YEAR_FACTS.name)
    return facts.select(
        "report_year", "name_key", "gender", "first_name_id", "name_count"
    )


def load_state_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state fact table from staging, dropping names missing from the national rows."""
    warehouse = create_warehouse(spark)
    staging_tables = read_tables(spark, data_dir, "national_counts", "state_counts")
    star.load_star_from_rows(warehouse, *staging_tables, national_fact=False)
    facts = facts_with_name_keys(warehouse, STATE_FACTS.name)
    return facts.select(
        "report_year", "state_code", "name_key", "gender", "first_name_id", "name_count"
    )


def export_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored national fact table as yearly source files and read them back in strict mode."""
    export_dir = new_scratch_path(spark, "export")
    year_facts, name_dim = read_tables(
        spark, data_dir, "stored_year_facts", "stored_names"
    )
    export.export_year_files(create_warehouse(spark), year_facts, name_dim, export_dir)
    return NATIONAL.read_strictly(spark, export_dir, list_files(spark, export_dir))


def import_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every expected source file before a strict load."""
    expected_files = intake.get_expected_files(
        read_table(spark, data_dir, "state_list")
    )
    with source_files(spark, data_dir, expected_files) as source_dir:
        return intake.validate_source_files(
            create_warehouse(spark), source_dir, expected_files
        ).verdicts


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid source line with its location and rejection reason."""
    expected_files = intake.get_expected_files(
        read_table(spark, data_dir, "state_list")
    )
    return intake.quarantine_bad_lines(
        create_warehouse(spark),
        read_line_archives(spark, data_dir, *expected_files),
        expected_files,
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingestion audit log, with one entry per expected file."""
    expected_files = intake.get_expected_files(
        read_table(spark, data_dir, "state_list")
    )
    return intake.write_audit_log(
        create_warehouse(spark),
        read_line_archives(spark, data_dir, *expected_files),
        expected_files,
    )


def backfill_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing years in the national staging rows from their source file names."""
    return staging.backfill_report_year(
        create_warehouse(spark), read_table(spark, data_dir, "national_counts")
    )
