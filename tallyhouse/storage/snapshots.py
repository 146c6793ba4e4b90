"""Save and restore full warehouse snapshots."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.warehouse import TableContents, Warehouse

_MANIFEST = "_snapshot.json"


def save_snapshot(warehouse: Warehouse, snapshot_dir: str) -> None:
    """Copy every warehouse table to ``snapshot_dir``, preserving its partitions and properties."""
    _require_separate_folder(warehouse, snapshot_dir)
    warehouse.require_settled()
    write_snapshot(
        warehouse.spark, _read_contents(warehouse, warehouse.names()), snapshot_dir
    )


def write_snapshot(
    spark: SparkSession, contents: TableContents, snapshot_dir: str
) -> None:
    """Write compressed tables without a shuffle. The snapshot can only be restored once all writes have completed."""
    snapshot = Warehouse(spark, snapshot_dir)
    if snapshot.names() and not snapshot.folder.exists(_MANIFEST):
        raise FileExistsError(
            f"{snapshot_dir} is a warehouse and not an earlier snapshot"
        )
    snapshot.folder.write_json(_MANIFEST, {"complete": False})
    snapshot.write_all(contents, shuffle=False)
    snapshot.folder.write_json(
        _MANIFEST, {"complete": True, "tables": [table.name for table, _ in contents]}
    )


def restore_snapshot(
    snapshot_dir: str, warehouse: Warehouse, keep: Collection[str] = ()
) -> list[str]:
    """Replace all warehouse tables with those in the snapshot, regardless of the warehouse's current state.

    Each table's partitioning and sort order are restored. Tables listed in ``keep`` and the snapshot itself are left
    unchanged. Returns the names of the restored tables.
    """
    _require_separate_folder(warehouse, snapshot_dir)
    snapshot = Warehouse(warehouse.spark, snapshot_dir)
    manifest = snapshot.folder.read_json(_MANIFEST) or {}
    if not manifest.get("complete"):
        raise FileNotFoundError(f"{snapshot_dir} holds no complete snapshot")
    table_names = [name for name in manifest["tables"] if name not in keep]
    with warehouse.drafting() as stage:
        staged_tables = run_concurrently(
            warehouse.spark,
            *(
                partial(stage, *content)
                for content in _read_contents(snapshot, table_names)
            ),
        )
        warehouse.replace_together(staged_tables, outdated=warehouse.names_except(keep))
    return table_names


def _require_separate_folder(warehouse: Warehouse, snapshot_dir: str) -> None:
    if Folder(warehouse.spark, snapshot_dir).uri == warehouse.folder.uri:
        raise ValueError("a snapshot needs a folder other than its warehouse's")


def _read_contents(warehouse: Warehouse, table_names: list[str]) -> TableContents:
    return [
        (warehouse.table(name), warehouse.sized_for(name).read(name))
        for name in table_names
    ]
