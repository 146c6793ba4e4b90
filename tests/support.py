"""Shared test helpers."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import TABLES, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_data_folder(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, table in TABLES.items():
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(
    folder: Path, lines_by_file: dict[str, list[str]], line_end: str = "\n"
) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(
    owner: type, method: str, predicate: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Inject and expect a crash just before a call to ``method`` whose positional arguments satisfy ``predicate``."""
    original = getattr(owner, method)

    def crash_or_call(self, *args, **kwargs):
        if predicate(*args):
            raise SimulatedCrash("stopped by the test")
        return original(self, *args, **kwargs)

    with mock.patch.object(owner, method, crash_or_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(folder, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql``, ignoring row order and float rounding error."""
    actual, expected = result.toArrow(), run_sql(sql, folder)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                index
                for index, (a, b) in enumerate(
                    zip(actual_col, expected_col, strict=True)
                )
                if a != b
            )
            assert (
                actual.slice(row, 1).to_pylist() == expected.slice(row, 1).to_pylist()
            )


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, result.collect()), key=nulls_first)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet part file under a folder, keyed by relative path."""
    paths = Path(folder).rglob("part-*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def spy_on_count(spark: SparkSession):
    """Return a context manager that yields a mock recording calls to ``DataFrame.count``."""
    df_class = type(spark.range(0))
    return mock.patch.object(
        df_class, "count", autospec=True, side_effect=df_class.count
    )


@contextmanager
def losing_shuffle_output(sc):
    """Unregister all shuffle output once per stage observed partially complete. Yield the IDs of those stages."""
    spark_env = sc._jsc.sc().env()
    tracker = sc.statusTracker()
    stop_event = threading.Event()
    interrupted_stages = set()

    def interrupt_active_stages():
        while not stop_event.wait(0.02):
            for stage in filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            ):
                if (
                    stage.stageId not in interrupted_stages
                    and 0 < stage.numCompletedTasks < stage.numTasks
                ):
                    interrupted_stages.add(stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    watcher = threading.Thread(target=interrupt_active_stages)
    watcher.start()
    try:
        yield interrupted_stages
    finally:
        stop_event.set()
        watcher.join()
