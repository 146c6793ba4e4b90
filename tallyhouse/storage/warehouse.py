"""A directory of Parquet tables, each with a small JSON metadata file that stores its definition and state.

New rows are written once, in their final layout, to a staging directory next to the tables. They are validated there
and then moved into place, so a failed write leaves the existing table unchanged. The metadata adds guarantees that
plain directories lack: a table cannot be read mid-commit, an interrupted commit can be recovered, and a directory that
the warehouse does not manage is never overwritten. Only one job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import (
    to_arrow_table,
    estimate_size_bytes,
    create_local_dataframe,
    run_concurrently,
)
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.layout import repartition_by_key_range, get_read_session
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table

PARQUET_OPTIONS = {
    "compression": "zstd",
    # Version 2 pages delta-encode sorted ids and timestamps.
    "parquet.writer.version": "v2",
    # Encoded rows take a few bits each, so row groups limited only by bytes would be too coarse to split or skip.
    "parquet.block.row.count.limit": "2000000",
    # No _SUCCESS marker is needed: the metadata file records whether a table is complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

READY = "ready"
UPDATING = "updating"
WITHDRAWN = "withdrawn"
DROPPED = "dropped"

ValidationCheck = Callable[[DataFrame], object]
TableContents = Sequence[tuple[Table, DataFrame]]
FileFingerprint = tuple[list[str], int]


class TableNotReadyError(LookupError):
    """The table does not exist, or a write to it has not finished."""


class StagedWrite(NamedTuple):
    """Rows written to a staging ``folder`` in the table's layout but not yet committed."""

    table: Table
    folder: str
    rows: DataFrame


class Warehouse:
    """Manages the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._row_counts: dict[str, tuple[FileFingerprint, int]] = {}

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{_data_folder(name)}"

    def names(self) -> list[str]:
        """Return the names of all readable tables."""
        return [
            name
            for name, metadata in self._notes().items()
            if metadata["state"] == READY
        ]

    def children_of(self, names: Collection[str]) -> list[str]:
        """Return the names of the tables, in any state, that have a foreign key to one of ``names``."""
        catalog = self._notes()
        return [
            name
            for name in catalog
            if set(names).intersection(catalog[name]["table"]["parents"].values())
        ]

    def require_settled(self) -> None:
        """Raise if a job was interrupted while replacing or dropping a table."""
        unfinished = [
            name
            for name, metadata in self._notes().items()
            if metadata["state"] in (UPDATING, WITHDRAWN)
        ]
        if unfinished:
            raise TableNotReadyError(
                f"unfinished writes in {self.folder.path}: {', '.join(unfinished)}"
            )

    def knows(self, name: str) -> bool:
        """Return whether the warehouse has metadata for the table, even if it was dropped."""
        return self.folder.exists(_metadata_file(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists and its last write has finished."""
        return self._note(name).get("state") == READY

    def table(self, name: str) -> Table:
        """Return the stored definition of a readable table."""
        metadata = self._note(name)
        if metadata.get("state") != READY:
            raise TableNotReadyError(
                f"table {name} in {self.folder.path} is {metadata.get('state', 'missing')}"
            )
        return Table(**metadata["table"])

    def read(self, name: str, slices: Collection[int] | None = None) -> DataFrame:
        """Read a table, or only the partitions in ``slices``, using its stored schema.

        Raises ``TableNotReadyError`` if the table is not readable.
        """
        table = self.table(name)
        df = self._scan(table, _data_folder(name))
        return table.combine(
            df if slices is None else df.filter(df[table.slice_by].isin(list(slices)))
        )

    def sized_for(self, name: str) -> Warehouse:
        """Return this warehouse in a session whose parallelism is tuned to the table's row count."""
        stored_df = self._scan(self.table(name), _data_folder(name))
        return type(self)(
            get_read_session(stored_df, self._count(name, stored_df)), self.folder.path
        )

    def row_count(self, name: str) -> int:
        """Return the number of rows stored in a readable table. The count is cached until its files change."""
        return self._count(name, self._scan(self.table(name), _data_folder(name)))

    def remember_row_count(
        self, name: str, stored_df: DataFrame, row_count: int
    ) -> None:
        """Cache a table's row count on this instance, valid for as long as the table consists of the counted files.

        ``stored_df`` must be a full scan of the table or of its staged write.
        """
        self._row_counts[name] = _get_file_fingerprint(stored_df), row_count

    def create_views(self) -> None:
        """Register every table as a temporary view, replacing the ``/`` after a namespace with ``_``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(f"`{name.replace('/', '_')}`")

    def slices(self, table: Table) -> list[int]:
        """Return the partition values that have a directory, excluding the null partition."""
        return self._slices_in(table, _data_folder(table.name))

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        shuffle: bool = True,
        check: ValidationCheck | None = None,
    ) -> None:
        """Create or replace a table, compressed and sorted in its storage order.

        Pass ``shuffle=False`` if ``rows`` is already partitioned to match the desired files. If ``check`` raises on the
        staged data, nothing is replaced.
        """
        with self.drafting() as stage:
            self.install(stage(table, rows, shuffle=shuffle, check=check))

    def write_all(self, contents: TableContents, *, shuffle: bool = True) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.write, table, df, shuffle=shuffle)
                for table, df in contents
            ),
        )

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing one."""
        self.write(
            table, create_local_dataframe(self.spark, [], table.schema), shuffle=False
        )

    def update(
        self,
        table: Table,
        rows: DataFrame,
        *,
        slices: Collection[int] | None = None,
        shuffle: bool = True,
        check: ValidationCheck | None = None,
    ) -> None:
        """Overwrite an existing table, or the partitions in ``slices``, with ``rows``, which may be derived from it."""
        self._require_same_slices(table, sliced=slices is not None)
        with self.drafting() as stage:
            self.install(stage(table, rows, shuffle=shuffle, check=check), slices)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without a shuffle, creating the table if needed. Not idempotent, unlike ``replace_slices``."""
        if self.has(table.name):
            self._save(
                table, rows, _data_folder(table.name), shuffle=False, mode="append"
            )
        else:
            self.write(table, rows, shuffle=False)

    def replace_slices(
        self, table: Table, rows: DataFrame, *, shuffle: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite). Idempotent."""
        self._require_same_slices(table, sliced=True)
        self._save(table, rows, _data_folder(table.name), shuffle, mode="overwrite")

    def put_file(self, table: Table, file_name: str, rows: Sequence[Sequence]) -> None:
        """Atomically write a small list of rows as one file of an unpartitioned table, without a Spark job."""
        if not self.has(table.name):
            self._require_own(table.name)
            self.drop(table.name)
            self.record(table)
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table(rows, table.schema), buffer)
        self.folder.write_bytes(
            f"{_data_folder(table.name)}/{file_name}", buffer.getvalue().to_pybytes()
        )

    @contextmanager
    def drafting(self) -> Iterator[Callable[..., StagedWrite]]:
        """Yield a staging function that takes the arguments of ``write``. Unused staged data is removed on exit."""
        staging_dir = ScratchDir(self.spark, parent=f"{self.folder.path}/_pending")
        staged_names = set()

        def stage(
            table: Table,
            rows: DataFrame,
            *,
            shuffle: bool = True,
            check: ValidationCheck | None = None,
        ) -> StagedWrite:
            self._require_own(table.name)
            staged_names.add(table.name)
            folder = f"_pending/{staging_dir.name}/{uuid4().hex}"
            self._save(table, rows, folder, shuffle, mode="error")
            staged_df = self._scan(table, folder)
            if check:
                check(staged_df)
            return StagedWrite(table, folder, staged_df)

        try:
            yield stage
        finally:
            if not any(
                staging_dir.name in self._note(name).get("draft", "")
                for name in staged_names
            ):
                staging_dir.discard()

    def install(
        self, staged: StagedWrite, slices: Collection[int] | None = None
    ) -> None:
        """Commit a staged write, replacing its table or only the partitions in ``slices`` and those it has rows for.

        The staging path is recorded together with the table's new properties. From then on the commit happens exactly
        once: if it is interrupted, ``recover`` completes it.
        """
        table = staged.table
        if slices is None:
            has_existing_data = self.folder.exists(_data_folder(table.name))
        else:
            affected = {*slices, *self._slices_in(table, staged.folder)}
            slices = sorted(
                value
                for value in affected
                if self.folder.exists(_partition_folder(table, value))
            )
            has_existing_data = bool(slices)
        self._set_note(
            table,
            UPDATING,
            draft=staged.folder,
            slices=slices,
            holds_old_rows=has_existing_data,
        )
        self.recover(table.name)

    def recover(self, name: str) -> None:
        """Complete the table's pending commit, if it has one."""
        metadata = self._note(name)
        if metadata.get("state") != UPDATING:
            return
        table = Table(**metadata["table"])
        if metadata["holds_old_rows"]:
            self._empty(table, metadata["slices"])
            self._set_note(
                table, UPDATING, draft=metadata["draft"], holds_old_rows=False
            )
        self.folder.merge(metadata["draft"], _data_folder(name))
        self.record(table)

    def move_slice(self, source: Table, target: Table, partition_value: int) -> None:
        """Move a partition to another table with the same layout, without rewriting it."""
        self.folder.move(
            _partition_folder(source, partition_value),
            _partition_folder(target, partition_value),
        )

    def record(self, table: Table) -> None:
        """Save the table's definition and properties, and mark it readable."""
        self._set_note(table, READY)

    def withdraw(self, *names: str) -> list[Table]:
        """Mark tables unreadable before they are replaced, and return those that may still contain rows."""
        entries = filter(None, map(self._note, dict.fromkeys(names)))
        tables = [
            Table(**metadata["table"])
            for metadata in entries
            if metadata["state"] != DROPPED
        ]
        for table in tables:
            self._set_note(table, WITHDRAWN)
        return tables

    def drop(self, *names: str) -> None:
        """Drop tables from the warehouse and truncate them, so that external readers do not see stale rows."""

        def drop_table(table: Table) -> None:
            create_local_dataframe(self.spark, [], table.schema).write.parquet(
                self.path(table.name), mode="overwrite"
            )
            self._set_note(table, DROPPED)

        run_concurrently(
            self.spark, *(partial(drop_table, table) for table in self.withdraw(*names))
        )

    def names_except(self, excluded: Collection[str]) -> list[str]:
        """Return the names of all tables, in any state, that are not in ``excluded``."""
        return [name for name in self._notes() if name not in excluded]

    def replace_together(
        self, staged_writes: Sequence[StagedWrite], outdated: Collection[str] = ()
    ) -> None:
        """Commit a group of related staged writes and drop the ``outdated`` tables.

        All old tables are marked unreadable first, so a failure can leave tables missing but never a mix of old and
        new ones.
        """
        replaced = [staged.table.name for staged in staged_writes]
        self.withdraw(*outdated, *replaced)
        self.drop(*(name for name in outdated if name not in replaced))
        run_concurrently(
            self.spark, *(partial(self.install, staged) for staged in staged_writes)
        )

    def _require_own(self, name: str) -> None:
        if self.folder.exists(_data_folder(name)) and not self.knows(name):
            raise FileExistsError(
                f"{self.path(name)} exists but is not a table of this warehouse"
            )

    def _require_same_slices(self, table: Table, sliced: bool) -> None:
        if self.table(table.name).slice_by != table.slice_by:
            raise ValueError(f"table {table.name} is stored in another layout")
        if sliced and not table.slice_by:
            raise ValueError(f"table {table.name} is not sliced")

    def _slices_in(self, table: Table, folder: str) -> list[int]:
        prefix = f"{table.slice_by}="
        values = [
            entry.removeprefix(prefix)
            for entry in self.folder.children(folder)
            if entry.startswith(prefix)
        ]
        return sorted(int(value) for value in values if value.lstrip("-").isdigit())

    def _scan(self, table: Table, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(f"{self.folder.path}/{folder}")
            .select(*table.columns)
        )

    def _count(self, name: str, stored_df: DataFrame) -> int:
        cached_fingerprint, row_count = self._row_counts.get(name, (None, 0))
        if cached_fingerprint != _get_file_fingerprint(stored_df):
            row_count = stored_df.count()
            self.remember_row_count(name, stored_df, row_count)
        return row_count

    def _save(
        self, table: Table, rows: DataFrame, folder: str, shuffle: bool, mode: str
    ) -> None:
        rows = table.conform(rows)
        sort_columns = table.storage_order
        if sort_columns and shuffle:
            rows = repartition_by_key_range(
                rows, sort_columns, sliced=bool(table.slice_by)
            )
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)
        writer = rows.write.options(**PARQUET_OPTIONS)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            f"{self.folder.path}/{folder}", mode=mode, partitionBy=table.slice_by
        )

    def _empty(self, table: Table, slices: Sequence[int] | None) -> None:
        """Truncate a whole table, or the partitions in ``slices``, in a single job.

        Dynamic partition overwrite only replaces partitions that receive a row. Each therefore gets a blank placeholder
        line, whose file is then renamed so that readers ignore it.
        """
        column = table.slice_by or "slice"
        mode = "static" if slices is None else "dynamic"
        placeholder_df = create_local_dataframe(
            self.spark,
            [(value, "") for value in slices or ()],
            f"`{column}` bigint, _line string",
        )
        writer = (
            placeholder_df.write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(column)
        )
        writer.text(self.path(table.name))
        for value in slices or ():
            folder = _partition_folder(table, value)
            placeholder_file = next(
                name
                for name in self.folder.children(folder)
                if name.startswith("part-")
            )
            self.folder.move(f"{folder}/{placeholder_file}", f"{folder}/_REPLACED")

    def _notes(self) -> dict[str, dict]:
        entries = self.folder.children("_tables")
        names = [
            unquote(entry.removesuffix(".json"))
            for entry in entries
            if entry.endswith(".json")
        ]
        return {name: self._note(name) for name in names}

    def _note(self, name: str) -> dict:
        return self.folder.read_json(_metadata_file(name)) or {}

    def _set_note(self, table: Table, state: str, **details) -> None:
        self.folder.write_json(
            _metadata_file(table.name),
            {"state": state, "table": asdict(table), **details},
        )


def _data_folder(name: str) -> str:
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name!r} is not a table name")
    return f"{name}.parquet"


def _get_file_fingerprint(df: DataFrame) -> FileFingerprint:
    """Return the names and total size of a scan's input files.

    Spark generates new file names on every write, while a move preserves both names and size.
    """
    return sorted(
        path.rpartition("/")[2] for path in df.inputFiles()
    ), estimate_size_bytes(df)


def _partition_folder(table: Table, partition_value: int) -> str:
    return f"{_data_folder(table.name)}/{table.slice_by}={partition_value:d}"


def _metadata_file(name: str) -> str:
    return f"_tables/{quote(name, safe='')}.json"
