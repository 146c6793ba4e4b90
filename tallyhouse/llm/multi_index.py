"""Approximate nearest neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, and the two codes identify the vector's cell. A query's distance
to a cell, the negated inner product, is the sum of its distances to the two centroids, so a heap can enumerate the
cells in order of distance. The entries of the nearest cells are then reranked by their exact inner product.

The number of cells to probe depends on the data, so it is calibrated: a sample of the queries is searched by brute
force, and the probe count is set so that the sample reaches the target recall.

Cells are packed into shards of bounded size, and a large cell is split across several. Each task processes one shard
and one bounded block of the queries that probe it. A shard is replicated once per query block, so the shuffle size
scales with the fraction of the index that a query reads.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    iter_lists,
    concat_ranges,
    lengths_to_offsets,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_initial_shuffle_partitions, pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir, materialize

pickle_module_by_value(__name__)

SAMPLE_ROWS = 16_384
SHARD_ROWS = 8_192
QUERY_BLOCK_ROWS = 4_096
AUDIT_QUERIES = 256
TARGET_RECALL = 0.97
# Codebook size scales with the table, targeting CELL_ROWS entries per cell, with at most MAX_CENTROIDS per codebook.
CELL_ROWS = 32
MAX_CENTROIDS = 1_024

_KMEANS_ITERATIONS = 10
_CHUNK_ROWS = 2_048
_RESULT_ARROW_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
        ("cell", pa.int32()),
    ]
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class Codebooks:
    """Equally sized sets of centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return (
            _nearest_centroids(first, self.first) * len(self.second)
            + _nearest_centroids(second, self.second)
        ).astype(np.int32)

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield every cell, nearest first. The heap holds only the frontier of the centroid pairs visited so far."""
        half_dim = self.first.shape[1]
        num_centroids = len(self.first)
        rows, columns = (
            sorted(zip((-centroids @ subvector).tolist(), range(num_centroids)))
            for centroids, subvector in (
                (self.first, query[:half_dim]),
                (self.second, query[half_dim:]),
            )
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row][1] * num_centroids + columns[column][1]
            if column + 1 < num_centroids:
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < num_centroids:
                heapq.heappush(frontier, (rows[row + 1][0] + columns[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Materialised ``entries`` (``vec_id``, ``embedding``, ``cell``), their codebooks and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` of doubles per ``vec_id``, deduplicating ids by keeping the smallest vector.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long")).agg(
        F.min(vector).alias("embedding")
    )


def build_index(df: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> MultiIndex:
    """Index the output of ``select_valid_vectors``, fitting k-means codebooks on at most ``sample_rows`` vectors.

    If dimensions differ, only vectors of the most frequent dimension are indexed. Ties go to the larger dimension.
    """
    with ScratchDir(df.sparkSession) as scratch:
        vectors = scratch.save(select_valid_vectors(df))
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("embedding") == dimensions)
        sample = (
            _to_matrix(_sample_vectors(vectors, sample_rows)["embedding"], dimensions)
            if count
            else np.zeros((1, 1))
        )
        num_centroids = min(
            math.isqrt(count // CELL_ROWS) + 1, MAX_CENTROIDS, len(sample)
        )
        codebooks = Codebooks(
            *(
                _kmeans(half, num_centroids)
                for half in np.hsplit(sample, [dimensions // 2])
            )
        )

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                yield chunk.append_column(
                    "cell",
                    pa.array(
                        codebooks.cells_of(_to_matrix(chunk["embedding"], dimensions))
                    ),
                )

        entries = materialize(
            vectors.mapInArrow(
                assign_cells, "vec_id long, embedding array<double>, cell int"
            )
        )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids * num_centroids, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes)


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    *,
    cells: int | None = None,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are filtered by ``select_valid_vectors`` and by the index's dimension; an entry with the query's own id is
    excluded. The score is the exact inner product in double precision, and ties go to the smaller id. Each query
    probes ``cells`` non-empty cells (by default, the result of ``estimate_probe_count``) and keeps probing until it
    has ``k`` candidates. It therefore gets fewer than ``k`` rows only if the index has no more.
    """
    queries = materialize(
        select_valid_vectors(queries).filter(
            F.size("embedding") == index.codebooks.dimensions
        )
    )
    cells = cells or estimate_probe_count(index, queries, k)
    # Use smaller shards for a small index so that no core is left idle.
    parallel_shard_rows = (
        index.cell_sizes.sum()
        // (2 * queries.sparkSession.sparkContext.defaultParallelism)
        + 1
    )
    layout = _ShardLayout(
        index.codebooks,
        lengths_to_offsets(index.cell_sizes),
        min(shard_rows, parallel_shard_rows),
    )

    entries = index.entries.withColumn("lot", F.xxhash64("vec_id")).mapInArrow(
        partial(_assign_shards, layout=layout),
        "vec_id long, embedding array<double>, cell int, shard long",
    )
    # Query rows are small but traversing the cells is expensive, so partitions are not sized by bytes.
    probes = queries.repartition(
        get_initial_shuffle_partitions(queries.sparkSession), "vec_id"
    ).mapInArrow(
        partial(_route_queries, layout=layout, cells=cells, k=k),
        "query_id long, query array<double>, shard long, cells array<int>",
    )
    entries, probes = _assign_probe_blocks(entries, materialize(probes), block_rows)
    cogrouped = entries.groupBy("shard", "block").cogroup(
        probes.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _rerank(shard, block, k), _RESULT_SCHEMA
    )
    return _global_top_k(candidates, k).drop("cell")


def estimate_probe_count(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    audit_queries: int = AUDIT_QUERIES,
) -> int:
    """Estimate how many non-empty cells to probe to reach ``recall``, sampling at most ``audit_queries`` queries."""
    spark = queries.sparkSession
    sample = _sample_vectors(queries, audit_queries)
    true_cells = (
        _brute_force_search(index, sample, k)
        .groupBy("query_id")
        .agg(F.collect_list("cell").alias("cells"))
    )
    queries_with_cells = true_cells.join(
        F.broadcast(spark.createDataFrame(sample, queries.schema)),
        F.expr("query_id = vec_id"),
    )
    compute_depths = partial(
        _probe_depths, codebooks=index.codebooks, is_filled=index.cell_sizes > 0
    )
    depths_df = queries_with_cells.repartition(
        get_initial_shuffle_partitions(spark), "vec_id"
    ).mapInArrow(compute_depths, "depth long")
    depths = depths_df.toArrow()["depth"].to_pylist()
    return int(np.quantile(depths, recall, method="higher")) if depths else 1


def measure_recall(
    index: MultiIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    audit_queries: int = AUDIT_QUERIES,
) -> float:
    """Return the recall@k of ``results``, on a different query sample from the one that calibrates the probe count."""
    valid_queries = select_valid_vectors(queries).filter(
        F.size("embedding") == index.codebooks.dimensions
    )
    ground_truth = _brute_force_search(
        index, _sample_vectors(valid_queries, audit_queries, draw=1), k
    ).select("query_id", "vec_id")
    hits = ground_truth.join(
        results.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]


@dataclass(frozen=True)
class _ShardLayout:
    """Range partitioning of the entries, ordered by cell, with a shard boundary every ``shard_rows`` rows."""

    codebooks: Codebooks
    cell_bounds: np.ndarray
    shard_rows: int


def _assign_shards(
    batches: Iterable[pa.RecordBatch], layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    bounds = layout.cell_bounds
    for batch in batches:
        cells = batch["cell"].to_numpy()
        positions = bounds[cells] + batch["lot"].to_numpy() % (
            bounds[cells + 1] - bounds[cells]
        )
        yield batch.drop_columns("lot").append_column(
            "shard", pa.array(positions // layout.shard_rows)
        )


def _probe_depths(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks, is_filled: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each of a query's ``cells``, yield the number of non-empty cells probed up to and including that cell."""
    for batch in batches:
        for query, target_cells in zip(
            iter_lists(batch["embedding"]), batch["cells"].to_pylist()
        ):
            remaining, depth_by_cell = set(target_cells), {}
            for depth, cell in enumerate(
                (
                    cell
                    for cell in codebooks.cells_by_distance(query)
                    if is_filled[cell]
                ),
                1,
            ):
                if cell in remaining:
                    depth_by_cell[cell] = depth
                    remaining.remove(cell)
                    if not remaining:
                        break
            yield pa.record_batch(
                {
                    "depth": pa.array(
                        [depth_by_cell[cell] for cell in target_cells], pa.int64()
                    )
                }
            )


def _route_queries(
    batches: Iterable[pa.RecordBatch], layout: _ShardLayout, cells: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row for each shard that a query probes, with the cells to read from that shard."""
    bounds = layout.cell_bounds
    shard_rows = layout.shard_rows
    cell_sizes = np.diff(bounds).tolist()
    for batch in batches:
        for row, query in enumerate(iter_lists(batch["embedding"])):
            probed_cells, num_candidates = [], 0
            for cell in layout.codebooks.cells_by_distance(query):
                if cell_sizes[cell]:
                    probed_cells.append(cell)
                    num_candidates += cell_sizes[cell]
                    if len(probed_cells) >= cells and num_candidates > k:
                        break
            probed_cells = np.sort(np.array(probed_cells, np.int32))
            first_shards = bounds[probed_cells] // shard_rows
            shards_per_cell = (
                (bounds[probed_cells + 1] - 1) // shard_rows - first_shards + 1
            )
            shards, counts = np.unique(
                concat_ranges(first_shards, shards_per_cell), return_counts=True
            )
            repeated = batch.take(np.full(len(shards), row))
            columns = [
                repeated["vec_id"],
                repeated["embedding"],
                shards,
                to_list_array(np.repeat(probed_cells, shards_per_cell), counts),
            ]
            yield pa.record_batch(columns, ["query_id", "query", "shard", "cells"])


def _assign_probe_blocks(
    entries: DataFrame, probes: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each shard's probes into blocks of about ``block_rows``, and replicate its entries to every ``block``."""
    block_counts = materialize(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    hashed_block = F.pmod(F.xxhash64("query_id"), "blocks")
    return (
        lookup_join(entries, block_counts, ["shard"])
        .withColumn("block", all_blocks)
        .drop("blocks"),
        lookup_join(probes, block_counts, ["shard"])
        .withColumn("block", hashed_block)
        .drop("blocks"),
    )


def _rerank(shard: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from the cells that it probes in this shard."""
    if not len(shard) or not len(probes):
        return _RESULT_ARROW_SCHEMA.empty_table()
    shard = shard.sort_by("cell")
    ids = shard["vec_id"].to_numpy()
    cells = shard["cell"].to_numpy()
    vectors = _to_matrix(shard["embedding"], len(shard["embedding"][0]))
    queries = zip(
        probes["query_id"].to_pylist(), _to_matrix(probes["query"], vectors.shape[1])
    )
    results = []
    for (query_id, query), probed_cells in zip(
        queries, iter_lists(probes["cells"].combine_chunks())
    ):
        starts = np.searchsorted(cells, probed_cells)
        rows = concat_ranges(
            starts, np.searchsorted(cells, probed_cells, side="right") - starts
        )
        results.append(
            _local_top_k(
                query_id,
                ids[rows],
                _inner_products(vectors.take(rows, axis=0), query),
                cells[rows],
                k,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_ARROW_SCHEMA
    )


def _brute_force_search(index: MultiIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbours and their cells for a small query set, in one scan of the entries."""
    query_rows = list(
        zip(
            queries["vec_id"].to_pylist(),
            _to_matrix(queries["embedding"], index.codebooks.dimensions),
        )
    )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if query_rows:
                ids, cells = batch["vec_id"].to_numpy(), batch["cell"].to_numpy()
                vectors = _to_matrix(batch["embedding"], len(query_rows[0][1]))
                results = [
                    _local_top_k(
                        query_id, ids, _inner_products(vectors, query), cells, k
                    )
                    for query_id, query in query_rows
                ]
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results)],
                    _RESULT_ARROW_SCHEMA,
                )

    return _global_top_k(index.entries.mapInArrow(search_batches, _RESULT_SCHEMA), k)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike BLAS, this sums every row in the same order, so equal vectors tie exactly."""
    return np.einsum("ij,j->i", vectors, query)


def _local_top_k(
    query_id: int, ids: np.ndarray, scores: np.ndarray, cells: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
        rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return np.full(len(rows), query_id), ids[rows], scores[rows], cells[rows]


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)


def _sample_vectors(vectors: DataFrame, sample_rows: int, draw: int = 0) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64("vec_id", F.lit(draw)), "vec_id")
        .limit(sample_rows)
        .toArrow()
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _CHUNK_ROWS)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    contiguous = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return contiguous.flatten().to_numpy().reshape(-1, dimensions)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [(squared_norms - 2 * chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that a frequently repeated vector takes only one centroid."""
    points = np.unique(points, axis=0)
    centroids = points[
        np.resize(np.random.default_rng(0).permutation(len(points)), num_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
