import math

import numpy as np
import pytest

from tallyhouse.llm import multi_index
from tallyhouse.llm.multi_index import build_index, measure_recall, search
from tallyhouse.llm.queries import nearest_neighbours
from tests.llm.support import read_input_rows
from tests.support import data_dir, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbors(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    neighbors = []
    for query_id in sorted(query_ids):
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbors += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    return neighbors


def test_cells_by_distance_orders_all_cells_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = multi_index.Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebooks.first @ query[:2], codebooks.second @ query[2:])
    assert (
        list(codebooks.cells_by_distance(query))
        == np.argsort(distances.ravel()).tolist()
    )


def test_recall_and_scores_on_supplied_embeddings(spark):
    rows = read_input_rows(data_dir("sf0.1"), "embeddings", "vec_id", "embedding")
    exact = brute_force_neighbors(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = rows_of(nearest_neighbours(spark, data_dir("sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) >= 0.9 * len(exact)
    vectors = dict(rows)
    dot_products = [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual]
    assert [row[3] for row in actual] == pytest.approx(dot_products, abs=1e-12)


def test_search_shards_skewed_vectors_and_breaks_ties_by_lowest_id(cluttered):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 7)) * rng.lognormal(size=(900, 1))
    vectors[::3] = 30 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(cluttered(VECTORS_SCHEMA, *rows))
    queries = cluttered(VECTORS_SCHEMA, *rows[::10])
    assert index.cell_sizes.sum() == 900

    exhaustive = search(
        index, queries, 5, cells=len(index.cell_sizes), shard_rows=100, block_rows=40
    )
    assert [row[:3] for row in rows_of(exhaustive)] == [
        row[:3] for row in brute_force_neighbors(rows, range(0, 900, 10), 5)
    ]
    assert measure_recall(index, queries, search(index, queries, 5), 5) >= 0.9


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    cluttered,
):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    duplicates = [(1, [1, 0]), (1, [1, 0]), (1, [2, 0])]
    df = cluttered(
        VECTORS_SCHEMA,
        *duplicates,
        (2, [-3, 1]),
        (3, [0, 2]),
        (None, [9, 9]),
        *enumerate(invalid, start=10)
    )
    neighbors = search(build_index(df), df.filter("vec_id != 3"), 20, cells=1)
    assert rows_of(neighbors) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 2.0),
        (2, 2, 1, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_search_returns_no_rows_without_candidates(cluttered, rows):
    vectors = cluttered(VECTORS_SCHEMA, *rows)
    assert rows_of(search(build_index(vectors), vectors, 20)) == []


def test_shards_are_replicated_once_per_probe_block(table):
    entries = table("vec_id bigint, shard bigint", (10, 0), (11, 1), (12, 2))
    probes = table(
        "query_id bigint, shard bigint",
        (0, 1),
        *[(query_id, 0) for query_id in range(25)]
    )
    entries, assigned_probes = multi_index._assign_probe_blocks(
        entries, probes, block_rows=10
    )
    assert sorted(entries.select("shard", "block").collect()) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
    ]
    assert assigned_probes.join(entries, ["shard", "block"]).count() == probes.count()
