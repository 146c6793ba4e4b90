"""Exactly-once sinks that write micro-batches to warehouse tables.

After a restart, Spark replays the last batch. A table commits its last batch id together with that batch's rows, so
the replay is either skipped or overwrites the partial write.

Parquet does not support row-level updates, so upserts use merge-on-read: each batch is stored as its own partition, and
rows with the same key are merged when the table is read. Write cost thus depends on batch size, not table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import run_concurrently
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

BATCH_ID = "batch_id"

SLICES_PER_MERGE = 8

# PySpark's setup for the first foreachBatch call in a process is not thread-safe.
_SETUP_LOCK = Lock()


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that writes to ``tables`` every ``interval``, or processes the available data and stops if None.

    The tables store their checkpoint location, so restarting the job resumes it. If any table is missing, e.g. after
    a warehouse rebuild, all are recreated empty and the stream is read from the beginning.
    """
    checkpoint = _recover_checkpoint(warehouse, tables) or _initialize_checkpoint(
        warehouse, tables
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.folder.path}/{checkpoint}"
    ).start()


def prepare_table_for_batch(
    warehouse: Warehouse, name: str, batch_id: int
) -> Table | None:
    """Return the table definition to commit with this batch, or None if the batch is already committed."""
    table = warehouse.table(name)
    last_batch = table.properties["last_batch"]
    if batch_id not in (last_batch, last_batch + 1):
        raise RuntimeError(
            f"table {name} is at batch {last_batch}, but its stream is at batch {batch_id}"
        )
    return table.with_properties(last_batch=batch_id) if batch_id > last_batch else None


def upsert_batch(
    warehouse: Warehouse, name: str, batch_id: int, changes: DataFrame
) -> None:
    """Aggregate a batch's ``changes`` by key and upsert them into a table defined with ``as_upsert_table``.

    Once ``SLICES_PER_MERGE`` recent partitions of similar size accumulate, they are compacted into one. Partition
    count and write amplification therefore grow only logarithmically with table size.
    """
    table = prepare_table_for_batch(warehouse, name, batch_id)
    if table is None:
        return
    sizes = _write_batch_partition(warehouse, table, changes, replaced=[])
    to_compact, total_bytes = [], 0
    for partition, size in reversed(sizes):
        if to_compact and size > 2 * total_bytes:
            break
        to_compact = [*to_compact, partition]
        total_bytes = total_bytes + size
    if len(to_compact) >= SLICES_PER_MERGE:
        _write_batch_partition(
            warehouse,
            warehouse.table(name),
            warehouse.read(name, to_compact),
            replaced=to_compact,
        )


def as_upsert_table(table: Table, **combined: str) -> Table:
    """Return the table configured for ``upsert_batch``, given an associative SQL aggregate for each non-key column."""
    return replace(
        as_batch_table(table), combined={**combined, BATCH_ID: f"max({BATCH_ID})"}
    )


def as_batch_table(table: Table) -> Table:
    """Return the table partitioned by batch id, as required by ``append_batch``."""
    return table.with_columns(**{BATCH_ID: "bigint"}).sliced_by(BATCH_ID)


def append_batch(
    warehouse: Warehouse, table: Table, batch_id: int, rows: DataFrame
) -> None:
    """Write ``rows`` to the batch's partition, overwriting any output from an earlier attempt."""
    warehouse.replace_slices(
        table, rows.withColumn(BATCH_ID, F.lit(batch_id)), shuffle=False
    )


def _write_batch_partition(
    warehouse: Warehouse, table: Table, rows: DataFrame, replaced: Sequence[int]
) -> list[tuple[int, int]]:
    """Write ``rows`` to the last batch's partition. Return ``(batch_id, bytes)`` for all partitions, oldest first."""
    batch_id = table.properties["last_batch"]
    with warehouse.drafting() as stage:
        staged = stage(
            table,
            table.combine(rows.withColumn(BATCH_ID, F.lit(batch_id))),
            shuffle=False,
        )
        sizes = [
            (partition, size)
            for partition, size in table.properties.get("slice_bytes", [])
            if partition not in replaced
        ]
        sizes.append((batch_id, warehouse.folder.size(staged.folder)))
        warehouse.install(
            staged._replace(table=table.with_properties(slice_bytes=sizes)),
            [*replaced, batch_id],
        )
    return sizes


def _initialize_checkpoint(warehouse: Warehouse, tables: Sequence[Table]) -> str:
    checkpoint = f"_checkpoints/{uuid4().hex}"
    warehouse.drop(*(table.name for table in tables))
    empty_tables = [
        table.with_properties(checkpoint=checkpoint, last_batch=-1) for table in tables
    ]
    run_concurrently(
        warehouse.spark, *(partial(warehouse.create, table) for table in empty_tables)
    )
    return checkpoint


def _recover_checkpoint(warehouse: Warehouse, tables: Sequence[Table]) -> str | None:
    for table in tables:
        warehouse.recover(table.name)
    if not all(warehouse.has(table.name) for table in tables):
        return None
    progress = warehouse.table(tables[0].name).properties
    if progress["last_batch"] >= 0 and not warehouse.folder.exists(
        progress["checkpoint"]
    ):
        raise RuntimeError(
            f"the checkpoint of {tables[0].name} is gone; drop the table to start its stream over"
        )
    return progress["checkpoint"]
