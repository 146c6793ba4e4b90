"""Row numbers and lag values over a whole table, or over groups of any size.

A standard window sends each group to one task. These operators first range-partition the rows into partitions of
similar size. Each partition is numbered independently, and a summary with one row per partition supplies the offsets.

Range partitioning resamples its boundaries every time it is planned. The numbered partitions are therefore
materialized to shared storage before use, so a second action or a lost executor cannot move a row to another partition.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import find_hot_keys
from tallyhouse.session import get_initial_shuffle_partitions
from tallyhouse.storage.scratch import ScratchDir, materialize


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    scratch: ScratchDir | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a consecutive 64-bit row number beginning at ``start``. ``order_by`` must order the rows without ties.

    The result is materialized in ``scratch``, so it is cheap to reread. If ``scratch`` is omitted, a new directory is
    used and not cleaned up. The sort uses ``tasks`` partitions, defaulting to the session's shuffle partition count.
    """
    partitioned_df = (
        df.repartitionByRange(tasks, *order_by)
        if tasks
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    tagged_df = sorted_df.withColumns(
        {"_piece": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
    )
    materialized_df = (scratch or ScratchDir(df.sparkSession)).save(tagged_df)

    # Generated ids are consecutive within a partition, so one offset per partition closes the gaps between them.
    partition_stats = sorted(
        materialized_df.groupBy("_piece").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_piece")]
    return materialized_df.select(
        *df.columns, (F.col("_slot") + offset).alias(output_col)
    )


def add_row_number_and_lag(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    group: Sequence[str] = (),
    position: str | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per ``group`` as ``position``, and a ``previous_c`` for each ``c`` in ``previous``.

    ``previous_c`` is the lag of column ``c``, or null in a group's first row. ``order_by`` must order each group
    without ties. Only hot keys are split across partitions; a standard window is cheaper for all other groups.
    """
    if not group:
        return _add_row_number_and_lag_chunked(df, order_by, group, position, previous)
    hot_keys_df = find_hot_keys(df, group)
    join_condition = [df[column].eqNullSafe(hot_keys_df[column]) for column in group]

    group_window = Window.partitionBy(*group).orderBy(*order_by)
    new_cols = (
        [F.row_number().over(group_window).cast("long").alias(position)]
        if position
        else []
    )
    new_cols += [
        F.lag(column).over(group_window).alias(f"previous_{column}")
        for column in previous
    ]
    non_skewed_df = df.join(
        F.broadcast(hot_keys_df), join_condition, "left_anti"
    ).select("*", *new_cols)
    if hot_keys_df.isEmpty():
        return non_skewed_df
    skewed_df = df.join(F.broadcast(hot_keys_df), join_condition, "left_semi")
    return non_skewed_df.union(
        _add_row_number_and_lag_chunked(skewed_df, order_by, group, position, previous)
    )


def _add_row_number_and_lag_chunked(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group: Sequence[str],
    position: str | None,
    previous: Sequence[str],
) -> DataFrame:
    # A chunk is the rows of one group within one range partition.
    chunk_window = Window.partitionBy(*group, "_piece").orderBy(*order_by)
    partitioned_df = df.repartitionByRange(*group, *order_by).withColumn(
        "_piece", F.spark_partition_id()
    )
    # The window requires a shuffle on its keys. This one sends each range partition intact to its own task.
    partitioned_df = partitioned_df.repartitionById(
        get_initial_shuffle_partitions(df.sparkSession), "_piece"
    )
    chunks_df = materialize(
        partitioned_df.select(
            "*",
            # The constant keeps the struct valid when there are no group columns.
            F.struct(F.lit(0), *group).alias("_group"),
            F.row_number().over(chunk_window).alias("_row"),
            F.lead("_piece").over(chunk_window).isNull().alias("_ends_part"),
            *(
                F.lag(column).over(chunk_window).alias(f"_lag_{column}")
                for column in previous
            ),
        )
    )

    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    cross_chunk_window = Window.partitionBy("_group").orderBy("_piece")
    carryover_df = (
        chunks_df.filter("_ends_part")
        .select(
            "_group",
            "_piece",
            (F.sum("_row").over(cross_chunk_window) - F.col("_row")).alias(
                "_rows_before"
            ),
            *(
                F.lag(column).over(cross_chunk_window).alias(f"_carried_{column}")
                for column in previous
            ),
        )
        .filter("_rows_before > 0")
    )

    new_cols = (
        [(F.coalesce("_rows_before", F.lit(0)) + F.col("_row")).alias(position)]
        if position
        else []
    )
    for column in previous:
        lag_value = F.when(F.col("_row") > 1, F.col(f"_lag_{column}")).otherwise(
            F.col(f"_carried_{column}")
        )
        new_cols.append(lag_value.alias(f"previous_{column}"))
    return chunks_df.join(
        F.broadcast(carryover_df), ["_group", "_piece"], "left"
    ).select(*df.columns, *new_cols)
