"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import constraints, joins, neighbors
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.expansion import CHUNK_SIZE, expand_range, rank_counts
from tallyhouse.operators.gram import compute_dot_products
from tallyhouse.operators.ordering import add_global_row_number, add_row_number_and_lag
from tallyhouse.operators.ranking import build_count_histogram, add_report_row_number
from tallyhouse.storage.scratch import ScratchDir
from tests.support import rows_of

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("partitions", [1, 7])
def test_global_row_numbers_are_contiguous_and_ordered_for_any_partitioning(
    spark, partitions
):
    df = (
        spark.range(1000)
        .select("id", (F.col("id") % 3).alias("hot"))
        .repartition(partitions)
    )
    numbered_df = add_global_row_number(
        df, [F.desc("hot"), "id"], "number", start=2**40
    )
    sorted_ids = sorted(range(1000), key=lambda value: (-(value % 3), value))
    assert rows_of(numbered_df.select("number", "id")) == list(
        enumerate(sorted_ids, start=2**40)
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_number_and_lag_match_window_functions_with_skewed_and_null_keys(
    table, group
):
    rng = random.Random(1)
    keys = [rng.choice([7, 7, 7, None, None, rng.randrange(50)]) for _ in range(1500)]
    df = table(
        "key int, id int, value int",
        *((key, n, rng.choice([None, n])) for n, key in enumerate(keys)),
    )
    window = Window.partitionBy(*group).orderBy(F.desc("id"))
    expected_df = df.select(
        "*", F.row_number().over(window), F.lag("value").over(window)
    )
    actual_df = add_row_number_and_lag(
        df, [F.desc("id")], group=group, position="place", previous=["value"]
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_row_number_and_lag_splits_hot_key_across_tasks(spark):
    df = spark.range(9000).selectExpr("if(id % 3 > 0, -1, id) AS key", "id")
    files = add_row_number_and_lag(
        df, ["id"], group=["key"], position="place"
    ).inputFiles()
    file_row_counts = [spark.read.parquet(file).count() for file in files]
    assert sum(file_row_counts) == 6000
    assert max(file_row_counts) < 2500


def test_expand_range_skips_empty_ranges_and_handles_max_int(table):
    max_int = 2**31 - 1
    df = table(
        "first int, last int",
        (1, 0),
        (1, -1),
        (1, None),
        (1, 2),
        (1, 2),
        (max_int - 1, max_int),
    )
    expanded_df = expand_range(df, F.col("first"), F.col("last"), "n", tasks=2)
    assert sorted(row.n for row in expanded_df.collect()) == [
        1,
        1,
        2,
        2,
        max_int - 1,
        max_int,
    ]


def test_expand_range_distributes_large_range_across_all_tasks(table):
    expanded_df = expand_range(
        table("last int", [400_000]), F.lit(1), F.col("last"), "n", tasks=4
    )
    partition_sizes = [
        size
        for _, size in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 130_000


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3), st.integers(1, 6) | st.integers(1, 3 * CHUNK_SIZE)
        ),
        max_size=12,
    )
)
@example(
    [
        (1, CHUNK_SIZE - 1),
        (1, CHUNK_SIZE),
        (1, CHUNK_SIZE + 1),
        (2, 2 * CHUNK_SIZE + 1),
        (2, 1),
    ]
)
def test_computed_positions_match_global_sort_order(spark, table, counts):
    df = table(
        "id int, period int, size int",
        *((index, *count) for index, count in enumerate(counts)),
    )
    births = sorted(
        (period, n, -size, index)
        for index, (period, size) in enumerate(counts)
        for n in range(1, size + 1)
    )
    with ScratchDir(spark) as scratch:
        ranked = rank_counts(scratch, df, "period", "size", ["id"])
        expanded = [
            part.expand().select("position", "period", "id", "number")
            for part in (ranked, ranked.only(2))
        ]
        actual, second_period_rows = map(rows_of, expanded)
    assert actual == [
        (position, period, index, n)
        for position, (period, n, _, index) in enumerate(births, start=1)
    ]
    assert second_period_rows == [row for row in actual if row[1] == 2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_key_when_broadcast_is_disabled(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(9000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id > 9 THEN id % 1000 END AS key", "id"
    )
    lookup_df = df.groupBy("key").count().filter("key < 900")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_count_histogram_computes_ranks_and_totals(table):
    df = table("key int, size int", (1, 9), (1, 5), (1, 5), (1, 2), (2, 4))
    assert rows_of(build_count_histogram(df, ["key"], "size")) == [
        (1, 2, 1, 3, 19, 4, 21),
        (1, 5, 2, 1, 9, 4, 21),
        (1, 9, 1, 0, 0, 4, 21),
        (2, 4, 1, 0, 0, 1, 4),
    ]


def test_report_row_number_follows_sort_order(table):
    assert rows_of(
        add_report_row_number(table("x int", [2], [9], [5]), [-F.col("x")], "place")
    ) == [(2, 3), (5, 2), (9, 1)]


def test_require_no_violations_reports_every_violated_constraint(table):
    child_df = table("id int", [1], [1], [2], [None])
    parent_df = table("id int", [1])
    checks = {
        "primary": constraints.find_primary_key_violations(child_df, ["id"]),
        "foreign": constraints.orphans(child_df, parent_df, "id"),
        "positive": constraints.predicate_violations(child_df, F.col("id") > 0),
    }
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.require_no_violations(checks)
    assert exc_info.value.violations == {"primary": 2, "foreign": 1}


@few_examples
@given(
    st.lists(
        st.integers(-130, 130) | st.integers(-(2**63), 2**63 - 1),
        min_size=1,
        max_size=300,
    )
)
@example([*range(-64, 64), 63, -1])
def test_id_blocks_count_distinct_ids_exactly(table, ids):
    blocks_df = constraints.aggregate_id_blocks(
        table("id bigint", *([value] for value in ids)), "id"
    )
    assert tuple(blocks_df.agg(F.sum("row_count"), F.sum("distinct_ids")).first()) == (
        len(ids),
        len(set(ids)),
    )


def test_duplicate_id_is_allowed_only_if_composite_key_is_unique(table):
    df = table("id bigint, stamp int", (1, 1), (1, 2))
    constraints.require_unique_ids(df, "id", "stamp")
    for invalid_df in (df, table("id bigint", [None])):
        with pytest.raises(constraints.ConstraintError):
            constraints.require_unique_ids(invalid_df, "id")


def test_connected_components_handles_long_chain_star_and_self_loop(table):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 600)),
        (777, 777),
    ]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )
    assert (
        dict(connected_components(table("a int, b int", *edges)).collect()) == expected
    )


def test_dot_products_match_dense_computation(table):
    rng = random.Random(3)
    entries = [
        (rng.randrange(2), rng.choice("abcЖ"), rng.randrange(60), rng.randrange(1, 9))
        for _ in range(300)
    ]
    values = Counter()
    for group, vector, position, value in entries:
        values[group, vector, position] += value
    expected = []
    for group, a, b in (
        (group, a, b) for group in (0, 1) for a in "abcЖ" for b in "abcЖ" if a <= b
    ):
        products = [
            values[group, a, position] * values[group, b, position]
            for position in range(60)
        ]
        expected.append((group, a, b, sum(products), sum(map(bool, products))))
    assert (
        rows_of(
            compute_dot_products(
                table("g int, v string, p int, x int", *entries), "g", "v", "p", "x"
            )
        )
        == expected
    )


@pytest.fixture
def random_vectors(table):
    dense = np.random.default_rng(4).exponential(size=(600, 24)) ** 3
    rows = (
        (index, list(range(24)), values.tolist()) for index, values in enumerate(dense)
    )
    return dense, table("id bigint, indices array<int>, values array<double>", *rows)


def test_neighbor_search_iterates_until_accuracy_check_passes(random_vectors):
    dense, vectors_df = random_vectors
    # The initial block size is too small to find the true nearest neighbors.
    result_df = neighbors.find_nearest_neighbors(
        vectors_df, tolerance=1e-9, min_share=1, first_block_rows=150
    )
    ids, neighbor_ids, similarity = map(np.array, zip(*rows_of(result_df), strict=True))
    unit_vectors = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    np.testing.assert_allclose(similarity, cosines[ids, neighbor_ids])
    np.testing.assert_allclose(similarity, cosines.max(axis=1))


def test_neighbor_search_warns_and_returns_best_result_on_early_stopping(
    random_vectors, caplog
):
    subset_df = random_vectors[1].filter("id < 6")
    result_df = neighbors.find_nearest_neighbors(
        subset_df, tolerance=-1, first_block_rows=6, patience=1
    )
    assert result_df.filter("id != neighbor_id").count() == 6
    assert "of the audited vectors" in caplog.text
