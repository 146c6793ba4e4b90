"""Statistical estimates, approximate aggregations and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    curves,
    enrichment,
    forecast,
    gender,
    profiling,
    spellings,
    withheld,
)
from tallyhouse.sources.tables import read_table, read_tables


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct name count in the birth detail by state and year, with subtotals."""
    return profiling.distinct_names(read_table(spark, data_dir, "stored_births"))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and skew of each year's state counts."""
    return profiling.count_quantiles(read_table(spark, data_dir, "stored_state_facts"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that account for at least 0.2% of all births."""
    return profiling.frequent_names(read_table(spark, data_dir, "stored_births"))


def balanced_partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boundaries that split the births into 56 range partitions of roughly equal size."""
    return profiling.balanced_boundaries(read_table(spark, data_dir, "stored_births"))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names into connected components, linking spellings with an edit distance of one."""
    return spellings.spelling_families(
        *read_tables(spark, data_dir, "stored_names", "stored_year_facts")
    )


def rake_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the state counts so that they sum to the national counts."""
    return withheld.rake_state_counts(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_state_facts")
    )


def estimate_withheld_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the births suppressed in the state files are distributed across states."""
    tables = read_tables(
        spark, data_dir, "stored_year_facts", "stored_state_facts", "state_list"
    )
    return withheld.estimate_withheld_counts(*tables)


def similar_name_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each name to another with a similar popularity curve."""
    return curves.similar_name_curves(read_table(spark, data_dir, "stored_year_facts"))


def cluster_name_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names into eight clusters by their distribution of births across decades."""
    return curves.cluster_name_curves(read_table(spark, data_dir, "stored_year_facts"))


def predict_name_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a name's majority gender from its spelling, training on names first seen before 1970."""
    return gender.predict_name_gender(
        *read_tables(spark, data_dir, "stored_year_facts", "stored_names")
    )


def enrich_births_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored birth with the gender and birth year inferred from its first name."""
    return enrichment.enrich_births(
        *read_tables(spark, data_dir, "stored_births", "stored_year_facts")
    )


def forecast_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the national counts for 2017 from prior years."""
    return forecast.forecast_name_counts(
        read_table(spark, data_dir, "stored_year_facts")
    )
