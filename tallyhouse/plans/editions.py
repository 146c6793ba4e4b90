"""Merge a new edition of the counts into an existing warehouse, preserving every id that facts already reference.

All jobs here are idempotent and safe to rerun after an interruption. For fact tables partitioned by year, only the
affected partitions are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key, text_length
from tallyhouse.model import FIRST_YEAR, NAMES, STATE_FACTS, YEAR_FACTS
from tallyhouse.operators.sets import collect_distinct_values, union_all
from tallyhouse.plans.names import (
    assign_ids,
    build_id_lookup,
    get_max_id,
    get_rejected_rows,
    summarize_names,
    to_facts,
    with_name_key,
)
from tallyhouse.plans.publishing import (
    check_keys,
    overwrite_year_partitions,
    quarantine,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import NATIONAL, STATE
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse


def edition_diff(
    state_rows: DataFrame, state_facts: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the keys that a new edition of the state counts would add, remove or change, with old and new counts.

    Both sides are unioned and aggregated once, instead of using two aggregations and a full outer join.
    """
    keys = ["report_year", "state_code", "name_key", "gender"]
    old_df = state_facts.join(with_name_key(names), "first_name_id").select(
        *keys, F.col("name_count").alias("old")
    )
    complete_rows = state_rows.dropna(subset=STATE.required).withColumnRenamed(
        "birth_year", "report_year"
    )
    new_df = with_name_key(complete_rows).select(
        *keys, F.col("name_count").cast("long").alias("new")
    )
    counts = (
        union_all([old_df, new_df])
        .groupBy(*keys)
        .agg(F.sum("old").alias("old_count"), F.max("new").alias("new_count"))
    )
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    status = (
        F.when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .otherwise("changed")
    )
    return counts.filter(~old_count.eqNullSafe(new_count)).select(
        *keys, status.alias("status"), old_count, new_count
    )


def merge_names(warehouse: Warehouse, national_rows: DataFrame) -> DataFrame:
    """Insert an edition's new names into the dimension, with the next available ids.

    Returns the merged dimension with each name's ``stored_id`` and its ``status``: ``new``, ``matched`` by the
    edition, or ``absent`` from it.
    """
    warehouse.recover(NAMES.name)
    table = warehouse.table(NAMES.name)
    existing_names = warehouse.read(NAMES.name)
    distinct_names = national_rows.select("first_name").distinct()
    incoming_names = (
        distinct_names.filter(
            text_length("first_name") <= NATIONAL.widths["first_name"]
        )
        .groupBy(name_key("first_name").alias("name_key"))
        .agg(F.min(F.rtrim("first_name")).alias("first_name"))
    )
    max_id = get_max_id(existing_names)
    with ScratchDir(warehouse.spark) as scratch:
        new_names = assign_ids(
            scratch,
            incoming_names.join(with_name_key(existing_names), "name_key", "left_anti"),
            max_id + 1,
        )
        if not new_names.isEmpty():
            validate_and_update(
                warehouse, table, union_all([existing_names, new_names])
            )

    merged_df = with_name_key(warehouse.read(NAMES.name))
    merged_df = merged_df.join(
        incoming_names.select("name_key", F.lit("matched").alias("match")),
        "name_key",
        "left",
    )
    is_new = F.col("first_name_id") > max_id
    return merged_df.select(
        "first_name",
        "first_name_id",
        F.when(~is_new, F.col("first_name_id")).alias("stored_id"),
        F.when(is_new, "new")
        .otherwise(F.coalesce("match", F.lit("absent")))
        .alias("status"),
    )


def ingest_missing_years(
    warehouse: Warehouse, national_rows: DataFrame, last_year: int
) -> list[int]:
    """Load input years up to ``last_year`` that the national fact table lacks, and update the name dimension.

    Years may arrive in any order. The result matches a full rebuild, except that existing names keep their ids and
    spellings and new names get later ids. The dimension is updated first and tracks the years it has counted, so the
    fact table never has orphaned ids and a rerun never double-counts. Rejected rows and duplicate keys are stored by
    year in ``quarantine/added_years`` and ``reports/added_years_repeated_keys``. Returns the years that were added.
    """
    warehouse.recover(NAMES.name)
    warehouse.recover(YEAR_FACTS.name)
    year = F.col("report_year")
    loaded_years = collect_distinct_values(
        warehouse.read(YEAR_FACTS.name), "report_year"
    )
    validated_df = NATIONAL.judge_rows(
        national_rows.filter(
            year.between(FIRST_YEAR, last_year) & ~year.isin(loaded_years)
        )
    )
    incoming_years = collect_distinct_values(validated_df, "report_year")
    if not incoming_years:
        return []
    with ScratchDir(warehouse.spark) as scratch:
        counts = scratch.save(NATIONAL.counts(validated_df))
        added_years, _, _ = run_concurrently(
            warehouse.spark,
            lambda: collect_distinct_values(counts, "report_year"),
            lambda: overwrite_year_partitions(
                warehouse,
                "quarantine/added_years",
                validated_df.filter("reason IS NOT NULL"),
                incoming_years,
            ),
            lambda: overwrite_year_partitions(
                warehouse,
                "reports/added_years_repeated_keys",
                counts.filter("copies > 1"),
                incoming_years,
            ),
        )
        names_table = warehouse.table(NAMES.name)
        counted_years = names_table.properties.get("added_years", [])
        if pending_years := sorted(set(added_years).difference(counted_years)):
            summaries = summarize_names(counts.filter(year.isin(pending_years)))
            _add_to_dimension(
                warehouse,
                scratch,
                names_table.with_properties(added_years=counted_years + pending_years),
                summaries,
            )
        facts = to_facts(counts, build_id_lookup(warehouse.read(NAMES.name)))
        replace_years(warehouse, warehouse.table(YEAR_FACTS.name), facts, added_years)
    return added_years


def reload_state_years(
    warehouse: Warehouse, state_rows: DataFrame, first_year: int, last_year: int
) -> list[int]:
    """Overwrite the state facts for each year in the range for which an edition has valid rows.

    Invalid rows and rows with unknown names are quarantined. Returns the years that were replaced.
    """
    warehouse.recover(STATE_FACTS.name)
    validated_df = STATE.judge_rows(
        state_rows.filter(F.col("birth_year").between(first_year, last_year))
    )
    id_lookup = build_id_lookup(warehouse.read(NAMES.name))
    with ScratchDir(warehouse.spark) as scratch:
        facts, _ = run_concurrently(
            warehouse.spark,
            lambda: scratch.save(to_facts(STATE.counts(validated_df), id_lookup)),
            lambda: quarantine(
                warehouse,
                "reloaded_state_rows",
                get_rejected_rows(scratch, validated_df, id_lookup),
            ),
        )
        years = collect_distinct_values(facts, "report_year")
        replace_years(warehouse, warehouse.table(STATE_FACTS.name), facts, years)
    return years


def replace_years(
    warehouse: Warehouse, table: Table, df: DataFrame, years: Collection[int]
) -> None:
    """Overwrite the given ``years`` of a fact table with ``df``. A table not partitioned by year is fully rewritten."""
    if not years:
        return
    if table.slice_by == "report_year":
        missing_cols = {
            column: F.lit(None) for column in table.columns if column not in df.columns
        }
        validate_and_update(warehouse, table, df.withColumns(missing_cols), years)
    else:
        unchanged_df = warehouse.read(table.name).filter(
            ~F.col("report_year").isin(*years)
        )
        validate_and_update(warehouse, table, union_all([unchanged_df, df]))


def validate_and_update(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    partitions: Collection[int] | None = None,
) -> None:
    """Update a table in place, unless the new rows violate its primary key."""
    warehouse.update(
        table,
        df,
        slices=partitions,
        check=lambda written_df: check_keys([(table, written_df)]),
    )


def _add_to_dimension(
    warehouse: Warehouse, scratch: ScratchDir, table: Table, summaries: DataFrame
) -> None:
    existing_names = warehouse.read(NAMES.name)
    id_lookup = build_id_lookup(existing_names)
    matched_names = summaries.join(id_lookup, "name_key").drop("first_name")
    new_names = assign_ids(
        scratch,
        summaries.join(id_lookup, "name_key", "left_anti"),
        get_max_id(existing_names) + 1,
    )
    merged_df = (
        union_all([existing_names, matched_names, new_names])
        .groupBy("first_name_id")
        .agg(
            F.min("first_name").alias("first_name"),
            F.min("first_report_year").alias("first_report_year"),
            F.max("last_report_year").alias("last_report_year"),
            F.sum("total_name_count").alias("total_name_count"),
        )
    )
    validate_and_update(warehouse, table, merged_df)
