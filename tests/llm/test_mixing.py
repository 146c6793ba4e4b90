import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import mixing
from tallyhouse.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    read_input_rows,
    split_words,
)
from tests.support import rows_of


def assert_meets_targets(plan, rows):
    """Check the plan's source targets for ``(doc_id, text, source)`` rows, using round-robin weights 1, 2 and 3."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = {}
    while True:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * per_weight > 3 * sizes[source]
        }
        if not capped:
            break
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }
    targets |= {source: weight * per_weight for source, weight in weights.items()}

    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
        )
    for source, source_rows in by_source.items():
        max_size = max(row.size * count for row, count in Counter(source_rows).items())
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_size / 2 + 1e-6
        )


def test_pivotal_rounding_preserves_weighted_sum_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = [0.1, 0.5, 0.0, 0.9, 0.3, 0.6, 0.4]
    weights = [5, 1, 3, 20, 0, 7, 7]
    samples = np.array(
        [
            mixing.pivotal_round(probs, weights, rng.random(len(probs)))
            for _ in range(20_000)
        ]
    )
    np.testing.assert_allclose(samples @ weights, np.dot(probs, weights))
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.015)
    assert ((samples % 1 != 0).sum(axis=1) <= 1).all()


def test_supplied_documents_meet_source_targets(spark, supplied):
    rows = read_input_rows(supplied, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, supplied).collect(), rows)


def test_deep_sampling_tree_meets_targets_on_edge_cases_regardless_of_partitioning(
    documents,
):
    rng = random.Random(2)
    rows = [
        (100 + n, "w " * rng.randrange(900), rng.choice(["hot"] * 4 + ["Z", "é", None]))
        for n in range(500)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_DOCUMENTS] + [
        (50, "", "wordless"),
        (51, "few words", "tiny"),
    ]
    docs = documents(*((doc_id, text, "en", source) for doc_id, text, source in rows))
    single_partition_plan, multi_partition_plan = (
        mixing.plan_mix(
            docs.repartition(n_partitions),
            mixing.round_robin_weights([1, 2, 3]),
            group_rows=8,
        ).collect()
        for n_partitions in (1, 5)
    )
    assert_meets_targets(single_partition_plan, rows)
    assert Counter(single_partition_plan) == Counter(multi_partition_plan)


def test_apply_mix_upsamples_and_drops_whole_rows(documents):
    docs = documents(
        *[(1, "a b", None, "wanted")] * 2,
        (2, "c d", None, None),
        (3, "e " * 12, None, "x"),
    )
    mixed = mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.named_weights({"wanted": 2, None: 1}))
    )
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 6, 2: 3}


def test_empty_input_returns_no_rows(documents):
    assert rows_of(mixing.plan_mix(documents(), mixing.round_robin_weights([1]))) == []
