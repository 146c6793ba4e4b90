import random

import numpy as np
import pyarrow as pa

from tallyhouse.llm import jaccard_join, minhash
from tallyhouse.llm.jaccard_join import deduplicate_by_class, similarity_classes
from tallyhouse.llm.minhash import jaccard
from tallyhouse.llm.plain_sql import SIMILARITY_CLASSES_SQL
from tallyhouse.llm.queries import near_duplicate_classes
from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, fetch_sql_rows, split_words
from tests.support import rows_of


def brute_force_clusters(texts):
    tokenized = [split_words(text) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    adjacency = [
        [j for j, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    class_ids = list(range(len(texts)))
    for _ in texts:
        class_ids = [min(class_ids[j] for j in neighbors) for neighbors in adjacency]
    return [
        (doc_id, class_ids[doc_id], len(adjacency[doc_id]) - 1)
        for doc_id in range(len(texts))
    ]


def numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_sliced_groups_chains_and_threshold_boundary_match_brute_force(documents):
    rng = random.Random(3)
    base_words = split_words(prose(1, words=150))

    def make_variant(n_edits):
        positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    group = [make_variant(rng.randrange(4)) for _ in range(90)]
    chain = [numbered_words(8 * step, 8 * step + 100) for step in range(8)]
    at_threshold = [numbered_words(0, stop, "t") for stop in (104, 84, 67)]
    texts = [*group, *chain, *at_threshold, "two words", "two  words", "words two"]
    rng.shuffle(texts)
    classes = similarity_classes(documents(*enumerate(texts)), slice_nodes=16)
    assert rows_of(
        classes.select("doc_id", "class_id", "n_links")
    ) == brute_force_clusters(texts)


def test_overlapping_cliques_with_duplicates_and_outliers_match_brute_force(documents):
    rng = random.Random(5)

    def make_variant(start, n_edits):
        positions = rng.sample(range(start, start + 300), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else f"w{i}"
            for i in range(start, start + 300)
        )

    texts = [
        make_variant(start, rng.choice([1, 1, 2, 3, 5, 9]))
        for start in (0, 24, 70)
        for _ in range(60)
    ]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    classes = similarity_classes(
        documents(*enumerate(texts), *enumerate(texts[:9])), slice_nodes=16
    )
    assert rows_of(
        classes.select("doc_id", "class_id", "n_links")
    ) == brute_force_clusters(texts)


def test_counts_links_in_large_cluster_without_all_pairs_comparison(
    spark, documents, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)

    def jaccard_spy(shingle_sets, left, right):
        comparison_count.add(len(left))
        return jaccard(shingle_sets, left, right)

    monkeypatch.setattr(jaccard_join, "jaccard", jaccard_spy)
    near_duplicates = [
        f"{numbered_words(0, 104)} copy{number}" for number in range(3000)
    ]
    classes = similarity_classes(
        documents(*enumerate([*near_duplicates, numbered_words(0, 90)]))
    )
    assert rows_of(classes.groupBy("class_id", "n_links").count()) == [(0, 3000, 3001)]
    assert comparison_count.value == len(near_duplicates)


def test_deduplication_keeps_one_row_per_class_for_edge_case_documents(documents):
    duplicates = [(90, prose(4)), (91, prose(5, words=60_000) + " end"), (None, "word")]
    docs = documents(*EDGE_CASE_DOCUMENTS, *duplicates)
    classes = similarity_classes(docs)
    linked = classes.filter("n_links > 0").select("doc_id", "class_id", "n_links")
    assert rows_of(linked) == [
        (None, 6, 1),
        (-8, -8, 1),
        (2, 2, 1),
        (6, 6, 1),
        (90, 2, 1),
        (91, -8, 1),
    ]
    assert rows_of(deduplicate_by_class(docs, classes)) == rows_of(
        documents(*set(EDGE_CASE_DOCUMENTS))
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    min_matches = minhash.min_matches_per_step(0.8, 1e-6)

    def count_candidate_pairs(seed, shared_shingles):
        texts = [
            numbered_words(start, start + 184, f"s{seed}-")
            for start in (0, 180 - shared_shingles)
        ]
        signatures = minhash.compute_signatures(
            minhash.shingle_sets(pa.array(texts), 5)
        )
        return len(
            minhash.filter_candidate_pairs(signatures, np.zeros(2), 0, min_matches)[0]
        )

    assert (
        sum(count_candidate_pairs(seed, shared_shingles=160) for seed in range(300))
        == 300
    )
    assert (
        sum(count_candidate_pairs(seed, shared_shingles=90) for seed in range(300)) == 0
    )


def test_supplied_documents_match_reference_sql(spark, supplied):
    assert rows_of(near_duplicate_classes(spark, supplied)) == fetch_sql_rows(
        SIMILARITY_CLASSES_SQL, supplied
    )


def test_empty_input_returns_no_rows(documents):
    assert similarity_classes(documents()).isEmpty()
