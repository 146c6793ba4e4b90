"""Hot key detection and a skew-aware lookup join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import can_broadcast, get_initial_shuffle_partitions


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds half the average number of rows per shuffle partition.

    There are at most twice as many hot keys as shuffle partitions, so the result is safe to broadcast.
    """
    spark = df.sparkSession
    key_counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    avg_partition_rows = key_counts.agg(
        F.sum("_rows")
    ).scalar() / get_initial_shuffle_partitions(spark)
    hot_keys = key_counts.filter(2 * F.col("_rows") > avg_partition_rows).select(*key)
    return spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table that has at most one row per join key.

    A lookup table below the session's broadcast threshold is broadcast in full. Otherwise only its hot-key rows are
    broadcast and the rest use a shuffle join, at the cost of rescanning ``df``. Adaptive query execution alone is not
    enough: it cannot split a skewed key when the other side is an aggregate on that key.
    """
    on = list(on)
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot_keys = F.broadcast(find_hot_keys(df, on))
    hot_matches = df.join(hot_keys, on, "left_semi").join(
        F.broadcast(lookup.join(hot_keys, on, "left_semi")), on, how
    )
    return hot_matches.unionByName(
        df.join(hot_keys, on, "left_anti").join(lookup, on, how)
    )
