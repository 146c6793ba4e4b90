"""Score documents for toxicity with a CNN classifier and filter them using per-language thresholds.

The classifier is trained on a bounded sample of labelled documents and shipped to the executors; its size is fixed by
its architecture. Each full text is then scored map-side. Calibration joins only ids and scores to the labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import text_cnn
from tallyhouse.llm.batches import rebatch_by_bytes
from tallyhouse.llm.columns import (
    document_key,
    null_safe_key,
    with_document_key,
    select_texts,
)
from tallyhouse.llm.text_cnn import Architecture, HashedTexts, TextCnn, hash_texts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import create_local_dataframe, pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir

pickle_module_by_value(__name__)

DEFAULT_THRESHOLD = 0.7
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 24 << 20
# Hold out one in N labelled documents from training, so even a small corpus has data for threshold calibration.
HOLDOUT_MODULUS = 8

_BATCH_BYTES = 2 << 20
_THRESHOLD_STEPS = 100
# Penalty, in errors, per unit of distance from the default threshold. Keeps languages with few labels near the default.
_THRESHOLD_SHIFT_PENALTY = 5.0


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    default_threshold: float = DEFAULT_THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return a ``score``, ``threshold`` and ``rejected`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    ``labels`` has ``doc_id`` and ``toxic``; pass only labels that may be used for fitting. The score ranges from 0 to 1
    and depends only on the text. The language selects the threshold, at or above which the document is rejected. The
    classifier is trained on a sample capped at ``sample_rows`` and ``sample_bytes``, and the thresholds are calibrated
    on the remaining labelled documents.

    Each input row produces one output row with its ``document`` key, including duplicates and rows with null ids. Null
    and empty texts are scored normally. Null languages are treated as one language. Labels other than 0 and 1 are
    ignored, and conflicting labels resolve to 1. Unless both classes have training examples, all texts get the same
    score, which is 0.5 if there are no examples at all.
    """
    scratch = ScratchDir(docs.sparkSession)
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = scratch.save(
        valid_labels.groupBy(F.col("doc_id").cast("long")).agg(
            F.max("toxic").cast("int").alias("toxic")
        )
    )
    is_holdout = (
        F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(HOLDOUT_MODULUS)) == 0
    )
    sample = sample_training_data(
        docs, doc_labels.filter(~is_holdout), sample_rows, sample_bytes
    )
    keys = [document_key().alias("document"), null_safe_key("lang").alias("language")]
    scores = scratch.save(score_texts(docs, train_classifier(docs, sample), *keys))
    out_of_sample = scores.join(
        F.broadcast(sample),
        F.col("document.text_hash") == F.col("text_hash"),
        "left_anti",
    )
    thresholds = scratch.save(
        calibrate_thresholds(
            out_of_sample.join(doc_labels, "doc_id"), default_threshold
        )
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return lookup_join(scores, thresholds, ["language"], "left").select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
        F.col("language.name").alias("lang"),
        "document",
    )


def drop_rejected(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_toxicity`` did not reject, preserving all columns."""
    rejected = predictions.filter("rejected").select(
        "document", null_safe_key("lang").alias("language")
    )
    keyed_docs = with_document_key(docs, null_safe_key("lang").alias("language"))
    return keyed_docs.join(rejected, ["document", "language"], "left_anti").select(
        "row.*"
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Sample labelled texts by hash and return the ``text_hash`` and label of each.

    The sample has at most ``sample_rows`` untruncated texts and ``sample_bytes`` in total. Texts are deduplicated, and
    each class is capped at three quarters of ``sample_rows``. ``labels`` must have one row per ``doc_id``.
    """
    sizes = _with_text_hash(docs).select(
        "doc_id", "text_hash", F.octet_length("text").alias("bytes")
    )
    sizes = sizes.filter(F.col("bytes") <= sample_bytes)
    candidates = (
        sizes.join(labels, "doc_id")
        .groupBy("text_hash", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    with ScratchDir(docs.sparkSession) as scratch:
        candidates = scratch.save(candidates)
        non_toxic, toxic = (
            candidates.filter(F.col("toxic") == label)
            .orderBy("text_hash")
            .limit(sample_rows * 3 // 4)
            .collect()
            for label in (0, 1)
        )
    # Interleave non-toxic and toxic texts 3:1 until either runs out, so the minority class stays represented.
    prioritized = [(index / 3, row) for index, row in enumerate(non_toxic)] + list(
        enumerate(toxic)
    )
    sampled = [row for _, row in sorted(prioritized)][:sample_rows]
    running_bytes = accumulate(row.bytes for row in sampled)
    selected = [
        (row.text_hash, row.toxic)
        for row, total in zip(sampled, running_bytes)
        if total <= sample_bytes
    ]
    return create_local_dataframe(
        docs.sparkSession, selected, "text_hash long, toxic int"
    )


def train_classifier(
    docs: DataFrame, sample: DataFrame, architecture: Architecture = Architecture()
) -> TextCnn:
    """Collect the texts of a bounded ``sample`` from ``sample_training_data`` and train the classifier on them."""
    texts = (
        _with_text_hash(docs)
        .join(F.broadcast(sample), "text_hash")
        .drop("doc_id")
        .distinct()
    )
    texts = texts.toArrow().sort_by("text_hash")
    batches = [
        hash_texts(batch["text"], architecture)
        for batch in rebatch_by_bytes(texts.to_batches(), _BATCH_BYTES)
    ]
    hashed = HashedTexts.join(
        batches or [hash_texts(pa.array([], pa.string()), architecture)]
    )
    return text_cnn.train(hashed, texts["toxic"].to_numpy(), architecture)


def score_texts(
    docs: DataFrame, model: TextCnn, *passthrough_columns: Column
) -> DataFrame:
    """Score each row's full ``text`` and return ``doc_id``, the ``passthrough_columns`` and ``score``."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            scores = model.score(hash_texts(batch["text"], model.shape))
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    texts = select_texts(docs, *passthrough_columns)
    return texts.mapInArrow(
        score_batches, texts.drop("text").withColumn("score", F.lit(0.0)).schema
    )


def calibrate_thresholds(
    labelled_scores: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimizes errors against the ``toxic`` label for each ``language``.

    Thresholds are searched in steps of 0.01. Ties go to the one closest to the default, then to the lower one.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = labelled_scores.groupBy("language", "toxic", score_bin).count()
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (F.col("step") >= F.col("cut")) != (F.col("toxic") == 1)
    errors = candidates.groupBy(
        "language", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias("errors"))
    cost = F.col("errors") + _THRESHOLD_SHIFT_PENALTY * F.abs(
        F.col("threshold") - default_threshold
    )
    return errors.groupBy("language").agg(
        F.min(F.struct(cost, "threshold"))["threshold"].alias("threshold")
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
