"""SparkSession setup and utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs dozens of short actions; the default of 100 entries would force them to recompile the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing a few hundred year partitions on local disk is faster than launching a Spark listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

_MAX_CONCURRENT_ACTIONS = 16


def start_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``local_cores`` threads, or use the ``spark-submit`` master if it is not set."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with the SQL config overrides in ``settings``, leaving the original session unaffected."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_conf, **settings}.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def running_ahead(
    spark: SparkSession, actions: Sequence[Callable[[], Any]], max_workers: int
) -> Iterator[list[Future]]:
    """Submit Spark actions in order to a thread pool and yield their futures. Pending actions are canceled on exit."""
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def to_arrow_table(rows: Sequence[Sequence[Any]], schema: str) -> pa.Table:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Convert a small Python list to a DataFrame that has size statistics and needs no Python worker."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, but a large overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return spark._jconf.numShufflePartitions()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's helpers with the tasks that call them, so executors do not need this library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
