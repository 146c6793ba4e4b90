"""Tables partitioned by timestamp range, with one folder per partition.

Each folder is named after its lower bound, e.g. ``range_start=19760101000000``; the unbounded first partition uses 0.
Partition IDs are derived at read time from the boundaries in the table properties, so boundaries can be added or
removed without rewriting unaffected partitions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.ranges import range_number, timestamp_literal
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import ValidationCheck, Warehouse

RANGE_START = "range_start"


def write_range_partitions(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    column: str,
    boundaries: Sequence[datetime],
    *,
    shuffle: bool = True,
    check: ValidationCheck | None = None,
) -> None:
    """Create or replace ``table``, range-partitioned at ``boundaries`` on ``column``, which must not be null."""
    target = (
        table.with_columns(**{RANGE_START: "bigint"})
        .sliced_by(RANGE_START)
        .with_properties(range_column=column)
    )
    target = _with_boundaries(target, boundaries)
    warehouse.write(
        target, _assign_range_partition(df, target), shuffle=shuffle, check=check
    )


def get_range_boundaries(table: Table) -> list[datetime]:
    """Return the partition boundaries stored in the table properties."""
    return [
        datetime.fromisoformat(boundary) for boundary in table.properties["boundaries"]
    ]


def partition_id(table: Table) -> Column:
    """Return a column with the 1-based range partition ID of each stored row."""
    return range_number(
        RANGE_START, _get_range_starts(get_range_boundaries(table))[1:]
    ).alias("partition_id")


def read_range_partitions(
    warehouse: Warehouse,
    table_name: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the rows from ``start`` (inclusive) to ``end`` (exclusive), with their ``partition_id``.

    Spark cannot prune partitions from the timestamp predicate alone, so an explicit partition filter is added.
    """
    table = warehouse.table(table_name)
    boundaries = get_range_boundaries(table)
    timestamp_col = F.col(table.properties["range_column"])
    range_starts = _get_range_starts(boundaries)
    df = warehouse.read(table_name)
    if start is not None:
        first_partition = range_starts[bisect_right(boundaries, start)]
        df = df.filter(
            (F.col(RANGE_START) >= first_partition)
            & (timestamp_col >= timestamp_literal(start))
        )
    if end is not None:
        last_partition = range_starts[bisect_left(boundaries, end)]
        df = df.filter(
            (F.col(RANGE_START) <= last_partition)
            & (timestamp_col < timestamp_literal(end))
        )
    return df.select("*", partition_id(table)).drop(RANGE_START)


def archive_range_partitions(
    warehouse: Warehouse, table_name: str, cutoff: datetime, archive_name: str
) -> None:
    """Move partitions ending at or before the ``cutoff`` boundary to an archive table, preserving their IDs.

    Partition folders are moved without reading any rows. Each cutoff requires its own archive table. The operation
    is idempotent, and a retry completes an interrupted move.
    """
    warehouse.recover(table_name)
    source_table = warehouse.table(table_name)
    boundaries = get_range_boundaries(source_table)
    if cutoff not in boundaries:
        raise ValueError(f"{cutoff} is not a boundary of {table_name}")
    if not warehouse.has(archive_name):
        warehouse.create(
            source_table.named(archive_name).with_properties(
                retired_before=cutoff.isoformat()
            )
        )
    archive_table = warehouse.table(archive_name)
    if archive_table.properties.get("retired_before") != cutoff.isoformat():
        raise ValueError(f"{archive_name} is already in use")
    for range_start in warehouse.slices(source_table):
        if range_start < _encode_boundary(cutoff):
            warehouse.move_slice(source_table, archive_table, range_start)
    warehouse.record(
        _with_boundaries(
            source_table, [boundary for boundary in boundaries if boundary >= cutoff]
        )
    )


def split_range_partitions(
    warehouse: Warehouse, table_name: str, new_boundaries: Sequence[datetime]
) -> None:
    """Add boundaries, rewriting only the partitions they split. Boundaries that already exist are ignored."""
    warehouse.recover(table_name)
    table = warehouse.table(table_name)
    boundaries = get_range_boundaries(table)
    added_boundaries = set(new_boundaries).difference(boundaries)
    if not added_boundaries:
        return
    range_starts = _get_range_starts(boundaries)
    affected_partitions = {
        range_starts[bisect_right(boundaries, boundary)]
        for boundary in added_boundaries
    }
    updated_table = _with_boundaries(table, sorted(added_boundaries.union(boundaries)))
    df = warehouse.read(table_name).filter(F.col(RANGE_START).isin(affected_partitions))
    warehouse.update(
        updated_table,
        _assign_range_partition(df, updated_table),
        slices=affected_partitions,
    )


def _with_boundaries(table: Table, boundaries: Sequence[datetime]) -> Table:
    if any(boundary.tzinfo or boundary.microsecond for boundary in boundaries):
        raise ValueError("boundaries must be whole seconds without a time zone")
    if not boundaries or list(boundaries) != sorted(set(boundaries)):
        raise ValueError("boundaries must be given in rising order, at least one")
    return table.with_properties(
        boundaries=[boundary.isoformat() for boundary in boundaries]
    )


def _assign_range_partition(df: DataFrame, table: Table) -> DataFrame:
    """Add the partition column. A null timestamp fails the write, since no range query could return that row."""
    boundaries = get_range_boundaries(table)
    column = table.properties["range_column"]
    range_starts = F.expr(
        f"array({', '.join(f'{start}L' for start in _get_range_starts(boundaries))})"
    )
    start = F.element_at(range_starts, range_number(column, boundaries))
    return df.withColumn(
        RANGE_START, F.coalesce(start, F.raise_error(f"{column} must not be null"))
    )


def _get_range_starts(boundaries: Sequence[datetime]) -> list[int]:
    return [0, *map(_encode_boundary, boundaries)]


def _encode_boundary(boundary: datetime) -> int:
    return int(f"{boundary:%Y%m%d%H%M%S}")
