"""Streaming sources for Parquet files arriving in a directory. See ``tallyhouse.sources.lines`` for text files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.scratch import new_scratch_path

REPLAY_BATCHES = 3


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame that reads Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of ``num_batches`` or slightly more micro-batches, e.g. for a backfill.

    A table with enough files is streamed in place. Otherwise it is first split into more files in the shared scratch
    directory.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "inbox")
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return stream_parquet(
        spark, path, schema, max(1, len(df.inputFiles()) // num_batches)
    )
