"""Publish validated tables, quarantined rows and reports to a warehouse."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import (
    orphans,
    find_primary_key_violations,
    require_no_violations,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import TableContents, Warehouse


def check_keys(contents: TableContents) -> None:
    """Raise on any primary key violation, or any foreign key violation between the given tables."""
    rows_by_table = {table.name: rows for table, rows in contents}
    violations = {}
    for table, rows in contents:
        violations[f"primary key of {table.name}"] = find_primary_key_violations(
            rows, table.key
        )
        for column, parent in table.parents.items():
            if parent in rows_by_table:
                violations[f"{table.name}.{column} in {parent}"] = orphans(
                    rows, rows_by_table[parent], column
                )
    require_no_violations(violations)


def publish_tables(
    warehouse: Warehouse, contents: TableContents, stale_tables: Collection[str] = ()
) -> None:
    """Write related tables as drafts, validate the written keys, and publish them only if all checks pass.

    ``stale_tables`` and tables with a foreign key to a replaced table are dropped before any new table becomes
    visible, so readers never see facts alongside a dimension with mismatched ids.
    """
    with warehouse.drafting() as write_draft:
        drafts = run_concurrently(
            warehouse.spark,
            *(partial(write_draft, table, rows) for table, rows in contents),
        )
        check_keys([(draft.table, draft.rows) for draft in drafts])
        child_tables = warehouse.children_of([table.name for table, _ in contents])
        warehouse.replace_together(drafts, [*child_tables, *stale_tables])


def quarantine(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Write a job's rejected rows to ``quarantine/<name>``, overwriting those from its previous run."""
    _write_auxiliary_table(warehouse, f"quarantine/{name}", rows)


def write_report(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite the table ``reports/<name>`` and read it back."""
    _write_auxiliary_table(warehouse, f"reports/{name}", rows)
    return warehouse.read(f"reports/{name}")


def overwrite_year_partitions(
    warehouse: Warehouse, name: str, rows: DataFrame, years: Collection[int]
) -> None:
    """Overwrite the ``years`` partitions of a quarantine or report table with ``rows``, leaving other years intact."""
    table = Table.like(name, rows, slice_by="report_year")
    warehouse.recover(name)
    if warehouse.has(name):
        warehouse.update(table, rows, slices=years)
    else:
        warehouse.write(table, rows)


def _write_auxiliary_table(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    # Each input split usually contributes only a few rows; rebalance to avoid writing one small file per split.
    warehouse.write(Table.like(name, rows), rows.hint("rebalance"))
