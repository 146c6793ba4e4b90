"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return
``DOCUMENT_COLUMNS``; extra input columns are dropped. Every stage accepts an empty DataFrame. For the handling of
null ids, ties and duplicate rows, see the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import jaccard_join, line_dedup, mixing, pieces, toxicity
from tallyhouse.llm.columns import WORD_PATTERN
from tallyhouse.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_training_labels,
    read_corpus_table,
)
from tallyhouse.storage.scratch import ScratchDir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold. Null and empty texts are scored too."""
    predictions = toxicity.classify_toxicity(docs, read_training_labels(spark, sf_dir))
    return toxicity.drop_rejected(docs.select(*DOCUMENT_COLUMNS), predictions)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text blocks already seen in an earlier document, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified documents. Documents that were already null or empty are kept unchanged.
    """
    deduplicated = line_dedup.remove_repeated_blocks(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    retained_docs = deduplicated.filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    return retained_docs.select(
        "row.doc_id", "text", "row.lang", "row.source", n_chars.alias("n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class. Texts without words are always kept."""
    return jaccard_join.deduplicate_by_class(
        docs.select(*DOCUMENT_COLUMNS), jaccard_join.similarity_classes(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero to three times, with its original id."""
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return mixing.apply_mix(docs.select(*DOCUMENT_COLUMNS), plan)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``n_tokens``. Null or empty text yields only the EOS id."""
    return pieces.encode(docs, PIECE_MODEL).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = ScratchDir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_dir.save(stage(spark, docs, sf_dir), name)
    return docs
