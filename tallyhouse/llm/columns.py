"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In JVM regexes, whitespace is the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def document_key() -> Column:
    """Build a key that identifies and orders documents even when ids are null or duplicated.

    Keys sort by id, nulls last, then by text hash. Rows with the same id and text share a key.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(sort_id.alias("id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``document`` key and ``extra_cols``, nesting the input in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key().alias("document"), *extra_cols, F.struct("*").alias("row")
    )


def null_safe_key(column: str) -> Column:
    """Wrap a string column in a struct to make it a null-safe grouping and join key."""
    return F.struct(F.col(column).cast("string").alias("name"))


def extract_words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
