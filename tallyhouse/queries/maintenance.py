"""Queries that update an existing warehouse or report on its storage and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    BIRTH_PARTITION_BOUNDARIES,
    BIRTHS,
    FIRST_YEAR,
    LAST_YEAR,
    NAME_IDS,
    STATE_FACTS,
    STATES,
    YEAR_FACTS,
)
from tallyhouse.plans import derived, editions, history, inventory, revisions, star
from tallyhouse.plans.names import with_name_key
from tallyhouse.plans.summaries import facts_per_name, facts_with_name_keys
from tallyhouse.queries.workspace import create_warehouse, create_warehouse_with_tables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.ranges import write_range_partitions
from tallyhouse.storage.table import Table

_SLICED_STATE_FACTS = STATE_FACTS.sliced_by("report_year")


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the state staging rows against the stored fact table, listing added, removed and changed rows."""
    return editions.edition_diff(
        *read_tables(
            spark, data_dir, "state_counts", "stored_state_facts", "stored_names"
        )
    )


def raise_max_year(
    spark: SparkSession, data_dir: str, new_last_year: int = 2019
) -> DataFrame:
    """Load through 2017, then incrementally ingest later years; return each name with its change status."""
    warehouse = create_warehouse(spark)
    staging_df = read_table(spark, data_dir, "national_counts")
    initial_df = staging_df.filter(F.col("report_year").between(FIRST_YEAR, LAST_YEAR))
    star.load_star_from_rows(warehouse, initial_df, slice_by_year=True)
    editions.ingest_missing_years(warehouse, staging_df, new_last_year)
    status = (
        F.when(F.col("first_report_year") > LAST_YEAR, "new")
        .when(F.col("last_report_year") <= LAST_YEAR, "unchanged")
        .otherwise("updated")
    )
    return with_name_key(facts_per_name(warehouse)).select(
        "name_key",
        "first_name_id",
        "first_report_year",
        "last_report_year",
        "total_name_count",
        F.col("national_rows").alias("fact_rows"),
        status.alias("status"),
    )


def merge_name_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the names from national staging into the stored dimension, preserving existing IDs."""
    warehouse = create_warehouse_with_tables(spark, data_dir, NAME_IDS)
    return editions.merge_names(
        warehouse, read_table(spark, data_dir, "national_counts")
    )


def replace_year_slices(
    spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2019
) -> DataFrame:
    """Overwrite the given year partitions of the state fact table from staging; return the full table."""
    warehouse = create_warehouse_with_tables(
        spark, data_dir, NAME_IDS, _SLICED_STATE_FACTS
    )
    editions.reload_state_years(
        warehouse, read_table(spark, data_dir, "state_counts"), first_year, last_year
    )
    return warehouse.read(STATE_FACTS.name)


def apply_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revision feed into the stored state fact table; return the full table."""
    warehouse = create_warehouse_with_tables(
        spark, data_dir, NAME_IDS, _SLICED_STATE_FACTS
    )
    revisions.apply_revisions(warehouse, read_table(spark, data_dir, "count_revisions"))
    return warehouse.read(STATE_FACTS.name)


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each stored state count with its validity period (SCD Type 2)."""
    tables = read_tables(
        spark, data_dir, "stored_state_facts", "stored_names", "count_revisions"
    )
    return history.write_history(create_warehouse(spark), *tables)


def rekey_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rekey the stored names and rewrite both fact tables; return the new state facts."""
    warehouse = create_warehouse(spark)
    tables = read_tables(
        spark, data_dir, "stored_names", "stored_year_facts", "stored_state_facts"
    )
    derived.rekey_warehouse(warehouse, *tables)
    return facts_with_name_keys(warehouse, STATE_FACTS.name).select(
        *STATE_FACTS.key, "name_key", "name_count"
    )


def sample_warehouse(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a sample warehouse with a random ``share`` of the names; return their fact row counts and totals."""
    warehouse = create_warehouse(spark)
    tables = read_tables(
        spark,
        data_dir,
        "state_list",
        "stored_names",
        "stored_year_facts",
        "stored_state_facts",
    )
    derived.sample_warehouse(warehouse, *tables, share=share, seed=seed)
    return facts_per_name(warehouse).select(
        *NAME_IDS.columns, "national_rows", "state_rows", "national_total"
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state staging rows compressed and sorted by key; return each row with its output file number."""
    warehouse = create_warehouse(spark)
    staging_df = read_table(spark, data_dir, "state_counts")
    table = Table.like(
        "staging/state_rows",
        staging_df,
        order=["state_code", "birth_year", "first_name", "gender"],
    )
    warehouse.write(table, staging_df)
    return inventory.read_with_file_numbers(warehouse, table.name).select(
        *table.order, "name_count", "file_no"
    )


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tables, range-partitioning the births, and report each partition's row count and size."""
    warehouse = create_warehouse(spark)
    unpartitioned_tables = [
        (table, read_table(spark, data_dir, table.name))
        for table in (STATES, NAME_IDS, YEAR_FACTS, STATE_FACTS)
    ]
    births = read_table(spark, data_dir, BIRTHS.name).filter(
        F.col("birth_stamp").isNotNull()
    )
    run_concurrently(
        spark,
        lambda: warehouse.write_all(unpartitioned_tables),
        lambda: write_range_partitions(
            warehouse, BIRTHS, births, "birth_stamp", BIRTH_PARTITION_BOUNDARIES
        ),
    )
    return inventory.storage_report(warehouse)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the years that each fact, staging and detail table covers."""
    table_names = [
        "stored_year_facts",
        "stored_state_facts",
        "national_counts",
        "state_counts",
        "stored_births",
    ]
    return inventory.year_coverage(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def slice_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether staging rows exist for each expected year, nationally and per listed state."""
    return inventory.slice_presence(
        *read_tables(spark, data_dir, "national_counts", "state_counts", "state_list")
    )
