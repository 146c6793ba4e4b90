"""Store intermediate results in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_initial_shuffle_partitions
from tallyhouse.storage.filesystem import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tallyhouse"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so partitions are recomputed after executor loss."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage, for lazy results that are evaluated after the caller returns."""
    return ScratchDir(df.sparkSession).save(df)


class ScratchDir(Folder):
    """A new, uniquely named folder for intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.name = f"scratch-{uuid4().hex}"
        super().__init__(spark, f"{parent or _get_scratch_root(spark)}/{self.name}")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet and read it back.

        Unlike a checkpoint, the result supports column pruning and has size statistics, which Spark uses to decide
        whether to broadcast it in a join.
        """
        path = f"{self.path}/{name or uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def save_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Write ``df`` bucketed by ``key`` and read it back, so joins and aggregations on that key avoid a shuffle.

        Spark stores bucketing metadata in the catalog, so a table is registered there until the result is resolved.
        """
        spark = df.sparkSession
        table_name = f"scratch_{uuid4().hex}"
        writer = df.write.bucketBy(get_initial_shuffle_partitions(spark), key)
        writer.saveAsTable(
            table_name, format="parquet", path=f"{self.uri}/{table_name}"
        )
        try:
            return spark.table(table_name).select(*df.columns)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def discard(self) -> None:
        """Recursively delete this scratch folder."""
        self._fs.delete(self._resolve(""), True)
