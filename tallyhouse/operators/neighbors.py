"""Approximate nearest neighbor search over sparse vectors by cosine similarity, linear in the number of vectors.

Vectors are sorted by their nearest pivots from a random sample (Esuli, "PP-Index", 2009). This ordering keeps similar
vectors together and is split into equal-sized blocks regardless of how the vectors cluster. Each vector is matched
with the most similar other vector in its block.

Recall is estimated by computing the exact maximum similarity for a random validation sample. The search repeats with
new pivots and larger blocks until enough of the sample is within the tolerance or the sample's results stop
improving.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.session import (
    create_local_dataframe,
    run_concurrently,
    pickle_module_by_value,
)
from tallyhouse.storage.scratch import ScratchDir, materialize

NUM_PIVOTS = 256
PIVOTS_PER_KEY = 7
VALIDATION_SAMPLE_SIZE = 512
INITIAL_BLOCK_ROWS = 1024
MAX_BLOCK_ROWS = 16_384
QUERY_BATCH_SIZE = 1024

_RESULT_SCHEMA = "id bigint, neighbor_id bigint, similarity double"

logger = logging.getLogger("tallyhouse")


def find_nearest_neighbors(
    vectors: DataFrame,
    tolerance: float = 0.05,
    min_share: float = 0.95,
    *,
    first_block_rows: int = INITIAL_BLOCK_ROWS,
    max_block_rows: int = MAX_BLOCK_ROWS,
    patience: int = 3,
) -> DataFrame:
    """Return an approximate nearest ``neighbor_id`` for each ``id``, with the pair's exact cosine ``similarity``.

    Args:
        vectors: Nonzero sparse vectors, with an ``id`` column and the array columns ``indices`` and ``values``.
        tolerance: How far below the exact maximum a neighbor's similarity may be and still be acceptable.
        min_share: Target fraction of the validation sample with a neighbor within the tolerance.
        first_block_rows: Block size for the first two iterations. It doubles every two iterations.
        max_block_rows: Maximum block size, which bounds memory usage per task.
        patience: Number of consecutive iterations without improvement on the validation sample before the search stops
            early, logs a warning and returns the best neighbors found.
    """
    spark = vectors.sparkSession
    pickle_module_by_value(__name__)
    with ScratchDir(spark) as scratch:
        vectors = scratch.save(vectors.select("id", "indices", "values"))
        count = vectors.count()
        if count < 2:
            return create_local_dataframe(spark, [], _RESULT_SCHEMA)

        def search(attempt: int) -> DataFrame:
            return _search_blocks(
                scratch,
                vectors,
                count,
                attempt,
                min(first_block_rows << attempt // 2, max_block_rows),
            )

        exact, neighbors = run_concurrently(
            spark,
            lambda: scratch.save(_compute_exact_max_similarity(vectors, count)),
            lambda: materialize(search(attempt=0)),
        )
        error = F.greatest(F.col("best") - tolerance - F.col("similarity"), F.lit(0.0))
        error_history = []
        while True:
            recall, total_error = (
                neighbors.join(exact, "id")
                .agg(F.avg((error == 0).cast("int")), F.sum(error))
                .first()
            )
            error_history.append(round(total_error, 9))
            if recall >= min_share:
                return neighbors
            if (
                len(error_history) > patience
                and error_history[-1] >= error_history[-1 - patience]
            ):
                logger.warning(
                    "only %.0f%% of the audited vectors have a neighbor within %s",
                    100 * recall,
                    tolerance,
                )
                return neighbors
            best = F.max(F.struct("similarity", "neighbor_id")).alias("best")
            candidates = neighbors.union(search(attempt=len(error_history)))
            neighbors = materialize(
                candidates.groupBy("id")
                .agg(best)
                .select("id", "best.neighbor_id", "best.similarity")
            )


def _search_blocks(
    scratch: ScratchDir, vectors: DataFrame, count: int, attempt: int, block_rows: int
) -> DataFrame:
    sample = _sample_vectors(vectors, count, NUM_PIVOTS, seed=attempt)
    dimensions = _get_active_indices(sample)
    pivots = _to_normalized_matrix(sample, dimensions)
    # Order the pivots by weighted mean dimension index so that similar pivots are adjacent in the sort order.
    pivots = pivots[np.argsort(pivots**2 @ dimensions, kind="stable")]

    def add_sort_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.argsort(
                -_to_normalized_matrix(batch, dimensions) @ pivots.T, axis=1
            )[:, :PIVOTS_PER_KEY]
            yield batch.append_column(
                "sort_key",
                pa.array(nearest @ NUM_PIVOTS ** np.arange(nearest.shape[1])[::-1]),
            )

    keyed = scratch.save(
        vectors.mapInArrow(
            add_sort_key, vectors.withColumn("sort_key", F.col("id")).schema
        )
    )
    num_blocks = min(ceil(count / block_rows), count // 2)
    numbered = add_global_row_number(
        keyed, ["sort_key", "id"], "place", start=0, scratch=scratch
    )
    with_block = numbered.select(
        *vectors.columns,
        integer_divide(F.col("place") * num_blocks, count).alias("block"),
    )
    return with_block.groupBy("block").applyInArrow(
        _find_nearest_in_block, _RESULT_SCHEMA
    )


def _find_nearest_in_block(block: pa.Table) -> pa.Table:
    ids = block["id"].to_numpy()
    matrix = _to_normalized_matrix(block, _get_active_indices(block))
    nearest = np.empty(len(ids), dtype=np.int64)
    for start in range(0, len(ids), QUERY_BATCH_SIZE):
        similarities = matrix[start : start + QUERY_BATCH_SIZE] @ matrix.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        nearest[start : start + QUERY_BATCH_SIZE] = similarities.argmax(axis=1)
    return pa.table(
        {
            "id": ids,
            "neighbor_id": ids[nearest],
            "similarity": (matrix * matrix[nearest]).sum(axis=1).clip(-1, 1),
        }
    )


def _compute_exact_max_similarity(vectors: DataFrame, count: int) -> DataFrame:
    """Compute each validation vector's maximum similarity to any other vector as ``best``, in a single scan."""
    validation_sample = _sample_vectors(vectors, count, VALIDATION_SAMPLE_SIZE, seed=-1)
    dimensions = _get_active_indices(validation_sample)
    ids = validation_sample["id"].to_numpy()
    queries = _to_normalized_matrix(validation_sample, dimensions)

    def compute_batch_max(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = queries @ _to_normalized_matrix(batch, dimensions).T
            similarities[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            yield pa.record_batch(
                {"id": ids, "best": similarities.max(axis=1, initial=-np.inf)}
            )

    return (
        vectors.mapInArrow(compute_batch_max, "id bigint, best double")
        .groupBy("id")
        .agg(F.max("best").alias("best"))
    )


def _sample_vectors(
    vectors: DataFrame, count: int, sample_size: int, seed: int
) -> pa.Table:
    """Randomly sample ``sample_size`` of the ``count`` vectors, prefiltering to about twice that many before sorting."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count))
    return (
        vectors.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .toArrow()
    )


def _get_active_indices(vectors: pa.Table) -> np.ndarray:
    return np.unique(pc.list_flatten(vectors["indices"]).to_numpy())


def _to_normalized_matrix(
    vectors: pa.Table | pa.RecordBatch, dimensions: np.ndarray
) -> np.ndarray:
    """L2-normalize the vectors and return them as dense rows over the sorted ``dimensions``, dropping other entries."""
    rows = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["indices"]).to_numpy()
    )
    indices = pc.list_flatten(vectors["indices"]).to_numpy()
    values = pc.list_flatten(vectors["values"]).to_numpy().astype(np.float64)
    values = values / np.sqrt(np.bincount(rows, values**2))[rows]
    columns = np.searchsorted(dimensions, indices).clip(max=len(dimensions) - 1)
    in_dimensions = dimensions[columns] == indices
    dense = np.zeros((len(vectors), len(dimensions)))
    dense[rows[in_dimensions], columns[in_dimensions]] = values[in_dimensions]
    return dense
