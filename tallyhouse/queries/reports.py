"""Exact reports on the fact tables, birth detail and load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import births, lifecycle, load_log, popularity, regions
from tallyhouse.sources.tables import read_table, read_tables


def top_names_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular names of all time."""
    return popularity.top_names_all_time(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_names")
    )


def top_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular names for each year and gender."""
    return popularity.top_names_by_year(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_names")
    )


def name_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's yearly rank, rank change, smoothed count and running total."""
    return popularity.name_rank_history(
        read_table(spark, data_dir, "stored_year_facts")
    )


def name_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report name length and the most common last letter by year and gender."""
    return popularity.name_length_trend(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_names")
    )


def name_life_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's peak, median year, longest streak and longest gap."""
    return lifecycle.name_life_span(read_table(spark, data_dir, "stored_year_facts"))


def name_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a name's popularity spiked."""
    return lifecycle.name_spikes(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_names")
    )


def unisex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names given to both genders and how often their majority gender changed."""
    return lifecycle.unisex_names(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_names")
    )


def name_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and churned names in each year."""
    return lifecycle.name_turnover(read_table(spark, data_dir, "stored_year_facts"))


def top_names_by_state_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular names for each listed state, decade and gender."""
    tables = read_tables(
        spark, data_dir, "stored_state_facts", "stored_names", "state_list"
    )
    return regions.top_names_by_state_decade(*tables)


def births_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births and distinct names by state, decade and gender, with all subtotals."""
    return regions.births_cube(read_table(spark, data_dir, "stored_state_facts"))


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure name diversity by state and year."""
    return regions.name_diversity(read_table(spark, data_dir, "stored_state_facts"))


def state_signature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most over-represented names in each state."""
    return regions.state_signature_names(
        *read_tables(spark, data_dir, "stored_state_facts", "stored_names")
    )


def state_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise similarity of the states' name distributions, per decade."""
    return regions.state_similarity(read_table(spark, data_dir, "stored_state_facts"))


def name_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each name first appeared and how quickly it spread to other states."""
    return regions.name_spread(read_table(spark, data_dir, "stored_state_facts"))


def detail_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate births by state and month, with labels from the name and state dimensions."""
    return births.monthly_births(
        *read_tables(spark, data_dir, "stored_births", "stored_names", "state_list")
    )


def renumber_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new sequential IDs to all births in timestamp order."""
    return births.renumber_births(read_table(spark, data_dir, "stored_births"))


def name_birth_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the births within each name and compute the time since that name's previous birth."""
    return births.name_birth_sequence(read_table(spark, data_dir, "stored_births"))


def render_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the load log as timestamped lines of text."""
    return load_log.render_log(read_table(spark, data_dir, "load_log"))


def load_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load step durations by step type and version."""
    return load_log.step_durations(read_table(spark, data_dir, "load_log"))


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load run, including where incomplete runs stopped."""
    return load_log.run_summary(read_table(spark, data_dir, "load_log"))
