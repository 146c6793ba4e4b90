"""Corpus queries. Each takes a SparkSession and a data directory, and applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    jaccard_join,
    line_dedup,
    mixing,
    multi_index,
    pieces,
    pii,
    quality,
    token_counts,
    toxicity,
)
from tallyhouse.llm.url_filter import Rule, filter_urls
from tallyhouse.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents whose labels are excluded from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), PIECE_MODEL
    )
    return pieces.decode(encoded, PIECE_MODEL).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's high-confidence PII spans, and list all detected spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.HIGH_CONFIDENCE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*pii.HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and attribute them to its sentences."""
    sentences = token_counts.split_sections(token_counts.SENTENCE_ENDS, "sentence")
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), sentences, BYTE_RANKS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses the default threshold, ``rejected`` the per-language one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.classify_toxicity(docs, read_training_labels(spark, data_dir))
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).drop(
        "document"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against the reference profile for its language."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join.similarity_classes(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("document")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``QUERY_SAMPLE_INTERVAL``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return multi_index.search(multi_index.build_index(vectors), queries, NUM_NEIGHBOURS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    cleaned = line_dedup.remove_repeated_blocks(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed_lines")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` and the default vocabulary."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
