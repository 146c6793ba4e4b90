"""Build the name dimension, assign its surrogate keys, and resolve names to ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators.constraints import orphans
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.storage.scratch import ScratchDir


def summarize_names(national_counts: DataFrame) -> DataFrame:
    """Aggregate by ``name_key``: the spelling that sorts first, the first and last year, and the all-gender total."""
    return national_counts.groupBy("name_key").agg(
        F.min("first_name").alias("first_name"),
        F.min("report_year").alias("first_report_year"),
        F.max("report_year").alias("last_report_year"),
        F.sum("name_count").alias("total_name_count"),
    )


def assign_ids(scratch: ScratchDir, names: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign sequential ids to distinct ``name_key`` rows in code point order, so ids are deterministic across runs."""
    return add_global_row_number(
        names, ["name_key"], "first_name_id", first_id, scratch
    )


def get_max_id(names: DataFrame) -> int:
    """Return the highest id in use, or 0 if the dimension is empty."""
    return names.agg(F.coalesce(F.max("first_name_id"), F.lit(0))).first()[0]


def with_name_key(rows: DataFrame) -> DataFrame:
    """Add ``name_key``, the normalized form of ``first_name`` used for matching."""
    return rows.withColumn("name_key", name_key("first_name"))


def build_id_lookup(names: DataFrame) -> DataFrame:
    """Map each ``name_key`` in a stored dimension to one id. Duplicate names resolve to the lowest id."""
    return (
        with_name_key(names)
        .groupBy("name_key")
        .agg(F.min("first_name_id").alias("first_name_id"))
    )


def to_facts(counts: DataFrame, id_lookup: DataFrame) -> DataFrame:
    """Replace ``name_key`` with its id in cleaned counts, dropping rows with no matching id.

    Counts are already deduplicated by key, so join skew is bounded at years x states x genders rows per name.
    """
    facts = counts.join(id_lookup.select("name_key", "first_name_id"), "name_key")
    return facts.withColumnRenamed("birth_year", "report_year").drop(
        "name_key", "first_name", "copies"
    )


def get_rejected_rows(
    scratch: ScratchDir, validated: DataFrame, id_lookup: DataFrame
) -> DataFrame:
    """Return rows excluded from a fact table: those with a rejection ``reason`` and valid rows whose name has no id."""
    is_valid = F.col("reason").isNull()
    valid = with_name_key(validated.filter(is_valid))
    unknown_names = scratch.save(
        orphans(valid, id_lookup, "name_key").select("name_key")
    )
    unmatched = lookup_join(valid, unknown_names, ["name_key"]).withColumn(
        "reason", F.lit("unknown_name")
    )
    return validated.filter(~is_valid).unionByName(unmatched.drop("name_key"))
