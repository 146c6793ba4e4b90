"""Incremental, resumable loading of a detail table, one year at a time.

The table has one partition per report year. Its metadata records the next available id and the completed years, in
load order and with their birth counts. A year is committed only once it is recorded there, so partial output from an
interrupted run is replaced by the next run.
"""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import require_unique_ids
from tallyhouse.plans.detail import expand_births, with_load_progress
from tallyhouse.plans.run_log import LOAD_VERSION, RunLog
from tallyhouse.session import running_ahead
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import StagedWrite, Warehouse

MAX_CONCURRENT_YEARS = 6


def import_existing_births(
    warehouse: Warehouse, table: Table, births: DataFrame
) -> None:
    """Initialize the table from births loaded elsewhere. Their report year is null, so no later load replaces them."""
    max_id = births.agg(F.coalesce(F.max("birth_id"), F.lit(0))).first()[0]
    imported_df = births.withColumn("report_year", F.lit(None))
    warehouse.write(
        with_load_progress(table, {}, max_id + 1),
        imported_df,
        shuffle=False,
        check=_check_ids,
    )


def load_detail_years(
    warehouse: Warehouse,
    table: Table,
    state_facts: DataFrame,
    first_year: int,
    last_year: int,
    max_concurrency: int = MAX_CONCURRENT_YEARS,
    version: str = LOAD_VERSION,
) -> list[int]:
    """Expand the missing years in the range, continuing the table's id sequence. Returns the years that were added.

    The counts are ranked once, which determines every year's ids. Each year is then logged and committed separately
    and in order, regardless of size. To keep the cluster busy, up to ``max_concurrency`` years are staged in parallel.
    """
    with RunLog(warehouse, version) as log, ScratchDir(
        warehouse.spark
    ) as scratch, warehouse.drafting() as stage:
        table = _drop_incomplete_years(warehouse, table)
        completed_years = dict(table.properties["complete_years"])
        missing_years = [
            year
            for year in range(first_year, last_year + 1)
            if year not in completed_years
        ]
        if not missing_years:
            return missing_years
        pending_facts = state_facts.filter(F.col("report_year").isin(missing_years))
        expansion = expand_births(
            scratch, pending_facts, table.properties["next_birth_id"]
        )
        expansions_by_year = {year: expansion.of_year(year) for year in missing_years}

        def stage_year(year: int) -> StagedWrite:
            return stage(
                table, expansions_by_year[year].births, shuffle=False, check=_check_ids
            )

        nonempty_years = list(expansion.births_by_year)
        with running_ahead(
            warehouse.spark,
            [partial(stage_year, year) for year in nonempty_years],
            max_concurrency,
        ) as futures:
            for year in missing_years:
                log.step("expand year", year)
                completed_years[year] = expansions_by_year[year].counts.total
                updated_table = with_load_progress(
                    table, completed_years, expansions_by_year[year].next_id
                )
                if year in nonempty_years:
                    warehouse.install(
                        futures[nonempty_years.index(year)]
                        .result()
                        ._replace(table=updated_table),
                        [year],
                    )
                else:
                    warehouse.record(updated_table)
                log.wrote(completed_years[year])
    return missing_years


def invalidate_years(warehouse: Warehouse, table_name: str, from_year: int) -> None:
    """Mark ``from_year`` and all later years for reloading after their counts have been corrected.

    A changed count shifts all subsequent ids, so every year that was loaded later is invalidated too. Their ids are
    reused unless row-level revisions have been applied since, as those may have allocated higher ids.
    """
    warehouse.recover(table_name)
    table = _get_table_with_progress(warehouse, table_name)
    completed_years = table.properties["complete_years"]
    valid_years = list(takewhile(lambda entry: entry[0] < from_year, completed_years))
    freed_id_count = (
        0
        if table.properties.get("revised")
        else sum(count for _, count in completed_years[len(valid_years) :])
    )
    warehouse.record(
        with_load_progress(
            table, dict(valid_years), table.properties["next_birth_id"] - freed_id_count
        )
    )


def _drop_incomplete_years(warehouse: Warehouse, table: Table) -> Table:
    """Delete the rows of incomplete years and return the stored table definition, creating the table if needed."""
    warehouse.recover(table.name)
    if not warehouse.has(table.name):
        warehouse.create(with_load_progress(table, {}, next_id=1))
    table = _get_table_with_progress(warehouse, table.name)
    incomplete_years = set(warehouse.slices(table)).difference(
        dict(table.properties["complete_years"])
    )
    if incomplete_years:
        warehouse.update(
            table, warehouse.read(table.name).limit(0), slices=incomplete_years
        )
    return table


def _get_table_with_progress(warehouse: Warehouse, table_name: str) -> Table:
    table = warehouse.table(table_name)
    if "complete_years" not in table.properties:
        raise ValueError(
            f"{table_name} was not loaded year by year; copy it into a new table with adopt_births"
        )
    return table


def _check_ids(births: DataFrame) -> None:
    require_unique_ids(births, "birth_id")
