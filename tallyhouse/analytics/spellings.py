"""Detect and cluster spelling variants of names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.names import with_name_key
from tallyhouse.storage.scratch import materialize


def spelling_conflicts(national_rows: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Find spellings that a load merges into one name because they differ only in case or trailing spaces."""
    occurrences = national_rows.select(
        "first_name", F.lit(True).alias("is_national")
    ).union(state_rows.select("first_name", F.lit(False)))
    spellings = materialize(
        occurrences.filter(F.col("first_name").isNotNull())
        .groupBy("first_name")
        .agg(
            F.count_if("is_national").alias("national_rows"),
            F.count_if(~F.col("is_national")).alias("state_rows"),
        )
        .transform(with_name_key)
    )
    by_key = spellings.groupBy("name_key").agg(
        F.min("first_name").alias("smallest"), F.count("*").alias("spellings")
    )
    is_smallest = (F.col("first_name") == F.col("smallest")).alias("is_smallest")
    conflicts = lookup_join(spellings, by_key.filter("spellings > 1"), ["name_key"])
    return conflicts.select(
        "first_name", "name_key", "national_rows", "state_rows", is_smallest
    )


def spelling_families(names: DataFrame, year_facts: DataFrame) -> DataFrame:
    """Cluster name keys into families and return each key with its family's size and total births.

    A family is a connected component of keys linked at edit distance 1. ``family_key`` is its smallest name key.
    """
    keyed_names = with_name_key(names)
    components = connected_components(
        _single_edit_edges(keyed_names.select("name_key").distinct())
    ).toDF("name_key", "root")
    births_by_id = (
        filter_positive_counts(year_facts)
        .groupBy("first_name_id")
        .agg(F.sum("name_count").alias("births"))
    )
    members = materialize(
        keyed_names.join(births_by_id, "first_name_id", "left")
        .groupBy("name_key")
        .agg(F.sum("births").alias("births"))
        .join(components, "name_key", "left")
        .withColumn("family_key", F.coalesce("root", "name_key"))
    )
    families = members.groupBy("family_key").agg(
        F.count("*").alias("family_size"),
        F.coalesce(F.sum("births"), F.lit(0)).alias("family_births"),
    )
    return lookup_join(members, families, ["family_key"]).select(
        "name_key", *families.columns
    )


def _single_edit_edges(keys: DataFrame) -> DataFrame:
    """Build enough edges to connect all keys that are one insertion, deletion or substitution apart.

    Each key is expanded into every pattern formed by substituting or inserting one wildcard: "ann" yields "?nn",
    "a?n", "an?", "?ann", "a?nn", "an?n" and "ann?". Two keys are one edit apart if and only if they share a pattern,
    so linking each key to the pattern's smallest key is sufficient and avoids pairwise comparisons.
    The number of keys per pattern is bounded by the alphabet size.
    """
    positions = keys.withColumn(
        "before", F.explode(F.sequence(F.lit(0), F.length("name_key")))
    )
    edits = positions.withColumn("blanked", F.explode(F.array(F.lit(0), F.lit(1))))
    remaining_chars = F.overlay(
        "name_key", F.lit(""), F.col("before") + 1, F.col("blanked")
    )
    patterns = edits.filter(
        F.col("before") + F.col("blanked") <= F.length("name_key")
    ).withColumn("rest", remaining_chars)
    min_key = F.min("name_key").over(Window.partitionBy("rest", "before"))
    return patterns.select("name_key", min_key.alias("smallest"))
