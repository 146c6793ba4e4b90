"""Reports on the birth detail table, which may be heavily skewed by name or timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import id_bitmap_agg, id_block
from tallyhouse.functions.stamps import seconds_between
from tallyhouse.operators.ordering import add_global_row_number, add_row_number_and_lag
from tallyhouse.storage.layout import repartition_by_group


def filter_timestamped_births(births: DataFrame) -> DataFrame:
    """Return births with a non-null timestamp."""
    return births.filter(F.col("birth_stamp").isNotNull())


def monthly_births(births: DataFrame, names: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate births, female births, distinct names and the top name by state and month, with dimension labels."""
    group_cols = ["state_code", "birth_year", "birth_month"]
    births_with_month = (
        filter_timestamped_births(births)
        .withColumns(
            {"birth_year": F.year("birth_stamp"), "birth_month": F.month("birth_stamp")}
        )
        .select(
            *group_cols, "first_name_id", (F.col("gender") == "F").alias("is_female")
        )
    )
    # Shuffle first: (state, month, name) is nearly unique, so map-side aggregation would hold a whole split in memory.
    name_counts = (
        repartition_by_group(births_with_month, [*group_cols, "first_name_id"])
        .groupBy(*group_cols, "first_name_id")
        .agg(
            F.count("*").alias("bearers"),
            F.count_if("is_female").alias("female_births"),
        )
    )
    monthly_stats = name_counts.groupBy(*group_cols).agg(
        F.sum("bearers").alias("births"),
        F.sum("female_births").alias("female_births"),
        F.count("*").alias("distinct_names"),
        F.min_by("first_name_id", F.struct(-F.col("bearers"), "first_name_id")).alias(
            "top_name_id"
        ),
    )
    name_lookup = names.select(
        F.col("first_name_id").alias("top_name_id"),
        F.col("first_name").alias("top_name"),
    )
    return (
        monthly_stats.join(states, "state_code", "left")
        .join(name_lookup, "top_name_id", "left")
        .select(
            *group_cols,
            "state_name",
            "births",
            "female_births",
            "distinct_names",
            "top_name_id",
            "top_name",
        )
    )


def renumber_births(births: DataFrame) -> DataFrame:
    """Assign a sequential ``new_birth_id`` starting at 1, ordered by timestamp (nulls last) and then original id."""
    sort_keys = [F.col("birth_stamp").isNull(), "birth_stamp", "birth_id"]
    return add_global_row_number(
        births.select("birth_id", "birth_stamp"), sort_keys, "new_birth_id"
    )


def name_birth_sequence(births: DataFrame) -> DataFrame:
    """Number timestamped births chronologically within each name, and compute the seconds since the previous one."""
    numbered_births = add_row_number_and_lag(
        filter_timestamped_births(births).select(
            "birth_id", "first_name_id", "birth_stamp"
        ),
        ["birth_stamp", "birth_id"],
        group=["first_name_id"],
        position="bearer_no",
        previous=["birth_stamp"],
    )
    gap_seconds = seconds_between(F.col("previous_birth_stamp"), F.col("birth_stamp"))
    return numbered_births.select(
        "birth_id",
        "first_name_id",
        "bearer_no",
        gap_seconds.alias("seconds_since_previous"),
    )


def find_id_gaps(births: DataFrame) -> DataFrame:
    """Find all ranges of missing ids between the minimum and maximum ``birth_id``.

    Ids are packed into 64-bit bitmaps, so only those that start or end a consecutive run within a block are sorted.
    """
    bitmaps = births.groupBy(id_block("birth_id").alias("block")).agg(
        id_bitmap_agg("birth_id").alias("bits")
    )
    is_run_start = F.getbit(F.shiftleft("bits", 1), "bit") == 0
    is_run_end = F.getbit(F.shiftrightunsigned("bits", 1), "bit") == 0
    run_boundaries = (
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter((F.getbit("bits", "bit") == 1) & (is_run_start | is_run_end))
        .select(
            (F.col("block") * 64 + F.col("bit")).alias("id"),
            is_run_start.alias("opens_run"),
        )
    )
    gaps = (
        add_row_number_and_lag(run_boundaries, ["id"], previous=["id"])
        .filter(F.col("opens_run") & (F.col("previous_id") + 1 < F.col("id")))
        .select(
            (F.col("previous_id") + 1).alias("gap_start"),
            (F.col("id") - 1).alias("gap_end"),
        )
    )
    return gaps.withColumn("missing_ids", F.col("gap_end") - F.col("gap_start") + 1)
