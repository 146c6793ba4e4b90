"""These tests use synthetic nonsense words in place of real toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import text_cnn, toxicity
from tallyhouse.llm.queries import toxicity_scores
from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, read_input_rows
from tests.support import rows_of

TOXIC_WORDS = ["grumblewart", "snarkface", "blorp", "skunkwit"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = text_cnn.TextCnn(text_cnn.Architecture(table_rows=512), rng)
    for name in ("table", "filter_bias", "weights", "length_weight"):
        setattr(model, name, rng.normal(0, 0.3, getattr(model, name).shape))
    model.table[0], model.filters = 0, model.filters.astype(float)
    return model


def test_gradients_match_finite_differences(random_model):
    texts = text_cnn.hash_texts(
        pa.array([prose(1), "one", "", prose(2)]), random_model.shape
    )
    labels = np.array([1, 0, 0, 1])
    gradients, embedding_rows, row_gradients = random_model.gradients(texts, labels)
    gradients["table"] = np.zeros_like(random_model.table)
    np.add.at(gradients["table"], embedding_rows, row_gradients)

    def compute_loss():
        return -np.log(np.abs(1 - labels - random_model.score(texts))).mean()

    for name in ("table", "filters", "filter_bias", "weights", "length_weight"):
        max_index = np.abs(gradients[name]).argmax()
        base_loss = compute_loss()
        getattr(random_model, name).flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients[name].flat[max_index], rel=1e-3
        )


def test_scores_are_independent_of_batching_and_chunk_size(random_model, monkeypatch):
    def score_texts(*texts):
        return random_model.score(
            text_cnn.hash_texts(pa.array(texts), random_model.shape)
        ).tolist()

    texts = [prose(seed, words=seed * 7) for seed in range(12)]
    individual_scores = [score_texts(text)[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_STRETCH", 5)
    assert score_texts(*texts) == pytest.approx(individual_scores, abs=1e-12)


@pytest.mark.parametrize("labels", [[0, 1], [0, 0, 0, 0, 0, 0, 1], [1, 1, 1, 0]])
def test_trains_when_class_has_fewer_examples_than_folds(labels):
    architecture = text_cnn.Architecture(table_rows=4096)
    texts = text_cnn.hash_texts(
        pa.array(
            [(insulting if toxic else prose)(n) for n, toxic in enumerate(labels)]
        ),
        architecture,
    )
    scores = text_cnn.train(texts, np.array(labels), architecture, steps=20).score(
        texts
    )
    assert ((0 <= scores) & (scores <= 1)).all()


def test_detects_toxic_words_at_any_position_and_keeps_edge_case_documents(
    documents, table
):
    labelled = [
        (1000 + n, insulting(n) if n % 5 == 0 else prose(n), "en") for n in range(200)
    ]
    labels = [(1000 + n, int(n % 5 == 0)) for n in range(200)] + [
        (1000, 0),
        (1001, None),
        (None, 1),
        (1002, 7),
    ]
    unseen = [
        (500, insulting(999), None),
        (501, f"{prose(7, words=50_000)} {' '.join(TOXIC_WORDS).upper()}!", "de"),
    ]
    docs = documents(*labelled, *unseen, *EDGE_CASE_DOCUMENTS)
    predictions = toxicity.classify_toxicity(
        docs, table(LABELS_SCHEMA, *labels), sample_rows=120
    )
    assert predictions.filter("score BETWEEN 0 AND 1").count() == docs.count()
    non_toxic = docs.filter(
        ~F.coalesce(F.lower("text").rlike("|".join(TOXIC_WORDS)), F.lit(False))
    )
    assert rows_of(toxicity.drop_rejected(docs, predictions)) == rows_of(non_toxic)


def test_calibrated_thresholds_minimize_errors_per_language(table):
    rows = [
        ("low", 0.455, 1),
        ("low", 0.2, 0),
        ("high", 0.95, 1),
        ("high", 0.805, 0),
    ] * 9 + [("few", 0.1, 1)]
    thresholds = toxicity.calibrate_thresholds(
        table("language string, score double, toxic int", *rows)
    )
    assert dict(thresholds.collect()) == {"low": 0.45, "high": 0.81, "few": 0.7}


def test_rejects_nothing_without_labels_and_empty_input_returns_no_rows(
    documents, table
):
    predictions = toxicity.classify_toxicity(
        documents((1, insulting(1)), (2, None)), table(LABELS_SCHEMA)
    )
    assert rows_of(predictions.select("score", "rejected")) == [(0.5, False)] * 2
    assert toxicity.classify_toxicity(
        documents(), table(LABELS_SCHEMA, (1, 1))
    ).isEmpty()


def test_held_out_f1_score_on_supplied_documents(spark, supplied):
    labels = dict(read_input_rows(supplied, "labels", "doc_id", "toxic"))
    held_out = [
        row
        for row in toxicity_scores(spark, supplied).filter("held_out").collect()
        if row.doc_id in labels
    ]
    y_pred, y_true = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out]
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= 0.75
