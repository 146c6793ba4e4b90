"""Data quality checks for the staging tables and the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import births, quality, spellings, withheld
from tallyhouse.plans.intake import get_expected_files
from tallyhouse.queries.workspace import read_line_archives
from tallyhouse.sources.feeds import NATIONAL, STATE
from tallyhouse.sources.lines import filter_by_file_names
from tallyhouse.sources.tables import read_table, read_tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging rows with a null in a required column."""
    return quality.find_null_rows(
        *read_tables(spark, data_dir, "national_counts", "state_counts")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the staging tables."""
    return quality.find_duplicate_staging_keys(
        *read_tables(spark, data_dir, "national_counts", "state_counts")
    )


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging values that exceed their column's maximum length."""
    return quality.find_overlong_values(
        *read_tables(spark, data_dir, "national_counts", "state_counts")
    )


def check_year_matches_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the national staging rows whose year does not match their source file name."""
    return quality.find_file_year_mismatches(
        read_table(spark, data_dir, "national_counts")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned name IDs and state codes in the fact and birth detail tables."""
    table_names = ["stored_year_facts", "stored_state_facts", "stored_births"]
    child_tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return quality.find_orphan_keys(
        child_tables, *read_tables(spark, data_dir, "stored_names", "state_list")
    )


def dropped_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names present in the state rows but missing from the national rows."""
    return quality.find_dropped_state_names(
        *read_tables(spark, data_dir, "national_counts", "state_counts")
    )


def truncated_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state file names that are dropped because they are national names truncated to 15 characters."""
    expected_files = get_expected_files(read_table(spark, data_dir, "state_list"))
    national_df, state_df = (
        feed.judge_lines(filter_by_file_names(lines, expected_files[feed])).filter(
            "reason IS NULL"
        )
        for feed, lines in read_line_archives(spark, data_dir, NATIONAL, STATE).items()
    )
    return quality.truncated_state_names(national_df, state_df)


def spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that a load merges into one name."""
    return spellings.spelling_conflicts(
        *read_tables(spark, data_dir, "national_counts", "state_counts")
    )


def reconcile_state_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each national count with the sum of its state counts."""
    return withheld.reconcile(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_state_facts")
    )


def reconcile_detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored birth detail with the state counts for 1966 to 2015, by year and state."""
    return quality.reconcile_detail_with_facts(
        *read_tables(spark, data_dir, "stored_births", "stored_state_facts")
    )


def detail_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the birth ID sequence."""
    return births.find_id_gaps(read_table(spark, data_dir, "stored_births"))
