"""Apply revised counts to an expanded birth detail table as row-level inserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp
from tallyhouse.functions.stamps import birth_stamp
from tallyhouse.model import (
    FIRST_DETAIL_YEAR,
    LAST_DETAIL_YEAR,
    MAX_BIRTHS_PER_COUNT,
    STATE_FACTS,
    detail_table,
)
from tallyhouse.operators.constraints import require_unique_ids
from tallyhouse.operators.expansion import expand_range
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.detail import with_load_progress
from tallyhouse.plans.publishing import write_report
from tallyhouse.plans.revisions import APPLIED_REVISIONS, get_revisions_to_apply
from tallyhouse.storage.layout import repartition_by_dense_id, estimate_task_count
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.warehouse import Warehouse

_KEY = list(STATE_FACTS.key)


def revise_births(
    warehouse: Warehouse,
    revisions: DataFrame,
    first_year: int = FIRST_DETAIL_YEAR,
    last_year: int = LAST_DETAIL_YEAR,
    namespace: str = "detail",
) -> DataFrame:
    """Update a year-partitioned detail table to match the revised counts; unaffected births keep their ids.

    A lower count deletes the key's latest births, and a higher count inserts births with ids above any the table has
    ever used. Only changed years are rewritten, so reapplying a feed is idempotent. Returns the births with the
    ``status`` ``removed`` or ``added``, from the table ``reports/revised_births``.
    """
    table_name = detail_table(first_year, last_year, namespace).name
    warehouse.recover(table_name)
    sized_warehouse = warehouse.sized_for(table_name)
    table = warehouse.table(table_name)
    births = sized_warehouse.read(table_name)
    if table.slice_by != "report_year":
        raise ValueError(
            f"{table_name} must be loaded with slice_by_year, or year by year"
        )
    births_by_year = dict(table.properties["complete_years"])
    next_id = table.properties["next_birth_id"]

    with ScratchDir(warehouse.spark) as scratch:
        updates = get_revisions_to_apply(
            warehouse,
            scratch,
            revisions,
            APPLIED_REVISIONS.named(f"{table_name}_revisions"),
        )
        changes = scratch.save(
            _find_changed_counts(
                births, updates.filter(F.col("report_year").isin(list(births_by_year)))
            )
        )
        delta = F.col("wanted") - F.col("held")
        year_deltas = (
            changes.groupBy("report_year")
            .agg(F.sum(delta), F.sum(F.greatest(delta, F.lit(0))))
            .collect()
        )
        changed_years = [year for year, _, _ in year_deltas]
        added_count = sum(count for _, _, count in year_deltas)

        added_df = _build_added_births(scratch, changes, added_count, next_id)
        is_removed = F.coalesce(
            F.col("birth_stamp") > birth_stamp(F.col("report_year"), F.col("wanted")),
            F.lit(False),
        )
        existing_df = sized_warehouse.read(table_name, changed_years).join(
            changes.filter(delta < 0), _KEY, "left"
        )
        births_by_status = {
            "removed": existing_df.filter(is_removed),
            "added": added_df,
        }
        report_df = union_all(
            df.select(*_KEY, "birth_stamp", F.lit(status).alias("status"), "birth_id")
            for status, df in births_by_status.items()
        )
        report_df = write_report(warehouse, "revised_births", report_df)
        if changed_years:
            births_by_year |= {
                year: births_by_year[year] + net_delta
                for year, net_delta, _ in year_deltas
            }
            first_id = (
                warehouse.read(table_name, changed_years)
                .agg(F.coalesce(F.min("birth_id"), F.lit(next_id)))
                .first()[0]
            )
            revised_df = union_all(
                table.conform(df) for df in (existing_df.filter(~is_removed), added_df)
            )
            # New ids exceed all existing ones, so only the rewritten years need checking for duplicates.
            warehouse.update(
                with_load_progress(
                    table, births_by_year, next_id + added_count
                ).with_properties(revised=True),
                repartition_by_dense_id(
                    revised_df, "birth_id", first_id, next_id + added_count - first_id
                ),
                slices=changed_years,
                shuffle=False,
                check=lambda written_df: require_unique_ids(written_df, "birth_id"),
            )
    return report_df


def _find_changed_counts(births: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the revised keys whose current birth count (``held``) differs from the target count (``wanted``)."""
    target_count = clamp(
        F.coalesce("name_count", F.lit(0)), 0, MAX_BIRTHS_PER_COUNT
    ).alias("wanted")
    current_counts = (
        births.groupBy(*_KEY)
        .agg(F.count("*").alias("held"))
        .join(updates, _KEY, "left_semi")
    )
    # A join runs in its left side's session, and the session of ``births`` is sized for that table.
    return (
        current_counts.join(updates.select(*_KEY, target_count), _KEY, "right")
        .fillna({"held": 0})
        .filter("held != wanted")
    )


def _build_added_births(
    scratch: ScratchDir, changes: DataFrame, added_count: int, first_id: int
) -> DataFrame:
    num_tasks = estimate_task_count(changes.sparkSession, added_count)
    expanded_df = expand_range(
        changes, F.col("held") + 1, F.col("wanted"), "number", num_tasks
    )
    births = expanded_df.select(
        *_KEY, birth_stamp(F.col("report_year"), F.col("number")).alias("birth_stamp")
    )
    return add_global_row_number(
        births,
        ["report_year", "birth_stamp", *_KEY[1:]],
        "birth_id",
        first_id,
        scratch,
        num_tasks,
    )
