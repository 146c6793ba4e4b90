"""Pairwise dot products (Gram matrix) of a few high-dimensional sparse vectors, computed without a self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIONS_PER_BLOCK = 4096


def compute_dot_products(
    entries: DataFrame, group: str, vector: str, position: str, value: str
) -> DataFrame:
    """Compute the ``dot`` product and number of ``shared`` positions for each pair of vectors within a ``group``.

    ``entries`` holds the positive values; entries with the same coordinates are summed. The result has one row per pair
    ``vector_a <= vector_b`` with a shared position, so self-pairs hold the squared norms. The number of vectors must be
    small, but their dimension is unbounded: each task multiplies dense blocks of positions and emits only partial
    sums.
    """
    cells = F.collect_list(
        F.struct(
            F.col(vector).alias("vector"), F.col("value").cast("double").alias("value")
        )
    )
    by_position = (
        entries.repartition(group, position)
        .groupBy(group, position, vector)
        .agg(F.sum(value).alias("value"))
        .groupBy(group, position)
        .agg(cells.alias("cells"))
        .select(group, "cells")
        .sortWithinPartitions(group)
    )

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_value in pc.unique(batch[group]):
                positions = batch["cells"].filter(pc.equal(batch[group], group_value))
                for start in range(0, len(positions), POSITIONS_PER_BLOCK):
                    yield multiply_block(
                        group_value, positions.slice(start, POSITIONS_PER_BLOCK)
                    )

    def multiply_block(
        group_value: pa.Scalar, positions: pa.ListArray
    ) -> pa.RecordBatch:
        flat_cells = positions.flatten()
        vectors = pc.dictionary_encode(pc.struct_field(flat_cells, "vector"))
        block = np.zeros((len(positions), len(vectors.dictionary)))
        row_indices = np.repeat(
            np.arange(len(positions)), positions.value_lengths().to_numpy()
        )
        block[row_indices, vectors.indices.to_numpy()] = pc.struct_field(
            flat_cells, "value"
        ).to_numpy()
        nonzero_mask = np.sign(block)
        dot_products = block.T @ block
        shared_counts = nonzero_mask.T @ nonzero_mask
        left, right = np.nonzero(np.triu(shared_counts))
        return pa.record_batch(
            {
                group: pa.repeat(group_value, len(left)),
                "left": vectors.dictionary.take(left),
                "right": vectors.dictionary.take(right),
                "dot": dot_products[left, right],
                "shared": shared_counts[left, right].astype(np.int64),
            }
        )

    dtypes = dict(entries.dtypes)
    schema = f"`{group}` {dtypes[group]}, left {dtypes[vector]}, right {dtypes[vector]}, dot double, shared bigint"
    return (
        by_position.mapInArrow(compute_partial_products, schema)
        .groupBy(
            group,
            F.least("left", "right").alias("vector_a"),
            F.greatest("left", "right").alias("vector_b"),
        )
        .agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
    )
