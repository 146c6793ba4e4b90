"""Warehouse table definitions: schema, keys and storage layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """The schema, constraints and storage layout of a table.

    Attributes:
        name: Table name in the warehouse; ``namespace/table`` stores it in a subfolder.
        columns: Column names and SQL types, in order.
        key: Primary key columns, which are non-null and unique in combination.
        order: Sort columns for storage, if different from the primary key.
        slice_by: Integer partition column. Each value has its own folder, which can be read or replaced independently.
        computed: SQL expressions for generated columns, evaluated on every write.
        parents: Foreign keys, mapping each column to the table it references.
        combined: For a merge-on-read table that stores changes alongside existing rows, the SQL aggregate that
            merges each non-key column across rows with the same key.
        properties: Metadata recorded by jobs, such as range boundaries or load progress.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    slice_by: str | None = None
    computed: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    combined: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def like(cls, name: str, df: DataFrame, **kwargs: Any) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes), **kwargs)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def storage_order(self) -> list[str]:
        """The sort columns for data files, starting with the partition column if there is one."""
        partition_columns = [self.slice_by] if self.slice_by else []
        return list(dict.fromkeys([*partition_columns, *(self.order or self.key)]))

    def named(self, name: str) -> Table:
        return replace(self, name=name)

    def sliced_by(self, column: str | None) -> Table:
        return replace(self, slice_by=column)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with the given columns added or their types replaced."""
        return replace(self, columns={**self.columns, **columns})

    def with_properties(self, **properties: Any) -> Table:
        return replace(self, properties={**self.properties, **properties})

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key if ``combined`` is set; otherwise return ``df`` unchanged."""
        if not self.combined:
            return df
        agg_exprs = [
            F.expr(agg_sql).alias(name) for name, agg_sql in self.combined.items()
        ]
        return df.groupBy(*self.key).agg(*agg_exprs).select(*self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, derive and cast columns to match the table schema."""
        exprs = {name: self.computed.get(name, f"`{name}`") for name in self.columns}
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )
