"""Build the star schema: the state and name dimensions, and the national and state fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    FIRST_YEAR,
    LAST_YEAR,
    LOAD_LOG,
    NAMES,
    STATE_FACTS,
    STATES,
    YEAR_FACTS,
)
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.intake import DeliveryRefused, Strictness, get_expected_files
from tallyhouse.plans.inventory import rows_per_year, storage_report, year_coverage
from tallyhouse.plans.names import assign_ids, summarize_names, to_facts
from tallyhouse.plans.publishing import publish_tables, write_report
from tallyhouse.plans.run_log import LOAD_VERSION, RunLog
from tallyhouse.plans.staging import get_staging_output_tables, stage_files, stage_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import NATIONAL, STATE
from tallyhouse.sources.states import us_states
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import TableContents, Warehouse


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    last_year: int = LAST_YEAR,
    *,
    first_year: int = FIRST_YEAR,
    states: DataFrame | None = None,
    slice_by_year: bool = False,
    strict: Strictness | None = None,
    version: str = LOAD_VERSION,
) -> Warehouse:
    """Build a warehouse from a directory of national and state files, and write storage and year coverage reports.

    A rerun replaces everything except the log. If a key constraint is violated, the existing star schema is unchanged.

    Args:
        spark: The Spark session.
        source_dir: Directory containing ``yob<year>.txt`` and ``<state_code>.TXT``.
        warehouse_dir: Output directory for the warehouse.
        last_year: Last year of national files to load. State files are loaded in full.
        first_year: First year of national files to load.
        states: States whose files are loaded. Defaults to the US states.
        slice_by_year: Partition the fact tables by year, so later changes rewrite only the affected partitions.
        strict: Validation policy for the delivery. On failure, raise ``DeliveryRefused`` without publishing.
            If omitted, valid records are loaded and the rest are reported.
        version: Version label for this load in the log.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with RunLog(warehouse, version) as log:
        load_star_from_files(
            warehouse,
            log,
            source_dir,
            first_year,
            last_year,
            states,
            slice_by_year,
            strict,
        )
        log.step("report sizes and years")
        fact_names = [YEAR_FACTS.name, STATE_FACTS.name]
        counts = run_concurrently(
            spark, *(partial(rows_per_year, warehouse, name) for name in fact_names)
        )
        year_counts = dict(zip(fact_names, counts, strict=True))
        sizes = storage_report(
            warehouse, [STATES.name, NAMES.name, *fact_names], year_counts
        )
        _, coverage = run_concurrently(
            spark,
            lambda: write_report(warehouse, "storage", sizes),
            lambda: write_report(
                warehouse, "year_coverage", year_coverage(year_counts)
            ).collect(),
        )
        for row in coverage:
            log.remark("years covered", row.summary or f"{row.table_name}: none")
    return warehouse


def load_star_from_files(
    warehouse: Warehouse,
    log: RunLog,
    source_dir: str,
    first_year: int,
    last_year: int,
    states: DataFrame | None,
    slice_by_year: bool = False,
    strict: Strictness | None = None,
) -> None:
    """Run the load steps of ``build_warehouse``, for jobs that manage their own run log."""
    spark = warehouse.spark
    states = us_states(spark) if states is None else states
    expected = get_expected_files(states, first_year, last_year)
    with ScratchDir(spark) as scratch:
        log.step("stage files", source_dir)
        national, state = run_concurrently(
            spark,
            *(
                partial(
                    stage_files, warehouse, scratch, feed, source_dir, expected[feed]
                )
                for feed in expected
            ),
        )
        _log_files(
            log,
            union_all(
                warehouse.read(f"reports/{feed.name}_files") for feed in expected
            ),
        )
        if strict:
            log.step("judge the delivery")
            if any(errors := strict.faults(warehouse)):
                raise DeliveryRefused(errors)

        log.step("number the names")
        contents = _build_star_schema(
            scratch,
            national,
            [(YEAR_FACTS, national), (STATE_FACTS, state)],
            slice_by_year,
        )
        log.step("write and check the star schema")
        # New names shift the surrogate keys, so tables derived from a previous build must also be dropped.
        stale_tables = warehouse.names_except(
            [
                LOAD_LOG.name,
                *get_staging_output_tables(NATIONAL),
                *get_staging_output_tables(STATE),
            ]
        )
        publish_tables(warehouse, [(STATES, states), *contents], stale_tables)


def load_star_from_rows(
    warehouse: Warehouse,
    national_df: DataFrame,
    state_df: DataFrame | None = None,
    *,
    national_fact: bool = True,
    slice_by_year: bool = False,
) -> None:
    """Rebuild the name dimension and, optionally, the national and state facts from typed but unvalidated staging rows.

    Any fact table that is not reloaded is dropped, since its ids would be stale.
    """
    feeds = (
        {NATIONAL: national_df}
        if state_df is None
        else {NATIONAL: national_df, STATE: state_df}
    )
    with ScratchDir(warehouse.spark) as scratch:
        national, *state = run_concurrently(
            warehouse.spark,
            *(
                partial(stage_rows, warehouse, scratch, feed, df)
                for feed, df in feeds.items()
            ),
        )
        facts = [(YEAR_FACTS, national)] * national_fact + [
            (STATE_FACTS, counts) for counts in state
        ]
        publish_tables(
            warehouse, _build_star_schema(scratch, national, facts, slice_by_year)
        )


def load_name_dimension(warehouse: Warehouse, national_df: DataFrame) -> DataFrame:
    """Rebuild only the name dimension, dropping fact tables that reference the old ids."""
    load_star_from_rows(warehouse, national_df, national_fact=False)
    return warehouse.read(NAMES.name)


def _build_star_schema(
    scratch: ScratchDir,
    national: DataFrame,
    facts: Sequence[tuple[Table, DataFrame]],
    slice_by_year: bool,
) -> TableContents:
    """Build the name dimension and fact tables from cleaned counts, dropping names absent from the national counts."""
    names = assign_ids(scratch, summarize_names(national))
    partition_col = "report_year" if slice_by_year else None
    return [
        (NAMES, names),
        *(
            (table.sliced_by(partition_col), to_facts(counts, names))
            for table, counts in facts
        ),
    ]


def _log_files(log: RunLog, file_report: DataFrame) -> None:
    for file in sorted(file_report.collect()):
        if file.is_missing:
            log.remark("missing file", file.file_name)
        else:
            log.remark(
                "read file",
                f"{file.file_name}, {file.line_count} lines, {file.bad_lines} bad",
            )
