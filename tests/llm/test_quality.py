import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.plain_sql import BASE_QUALITY_COUNTS_SQL
from tallyhouse.llm.quality import (
    BASE_COUNTS,
    jensen_shannon_distance,
    evaluate_quality,
)
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    prose,
    fetch_sql_rows,
    read_input_rows,
    split_words,
)
from tests.support import rows_of


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_base_counts_match_reference_for_edge_case_documents(documents):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "<x>\n \n<x>\n \n<x> \n<x>",
        "ab c d a bc d",
        prose(9, 30_000) * 2,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, start=100)]
    result = evaluate_quality(documents(*rows))
    assert rows_of(result.select("doc_id", *BASE_COUNTS)) == sort_rows(
        (row[0], *base_counts(row[1])) for row in rows
    )
    assert result.filter(
        "kept = base_failed"
    ).isEmpty(), "so few documents give no reference to differ from"


def test_rejects_corrupted_text_and_skips_distances_for_short_or_rare_language_text(
    documents,
):
    text = prose(0, words=400)
    # Synthetic, deliberately corrupted texts.
    corrupted = [
        text.upper(),
        text.replace(" ", "#$ "),
        " ".join(word for word in split_words(text) if len(word) > 4),
    ]
    clean_rows = [(n, prose(n, words=60 + 20 * n), "en") for n in range(1, 40)]
    corrupted_rows = [
        (-n, corrupted_text, "en") for n, corrupted_text in enumerate(corrupted)
    ]
    result = evaluate_quality(
        documents(*clean_rows, *corrupted_rows, (99, text.upper(), "xx"))
    )
    rows = {row.doc_id: row for row in result.collect()}
    assert {doc_id for doc_id, row in rows.items() if not row.kept} == {0, -1, -2}
    assert rows[1].word_distance is None and rows[1].character_distance is not None
    assert rows[99].word_distance is None and rows[99].character_distance is None


def test_jensen_shannon_distance(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs])
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_supplied_documents_match_reference_sql_and_labels(spark, supplied):
    results = quality_verdicts(spark, supplied).collect()
    assert sort_rows(row[:7] for row in results) == fetch_sql_rows(
        BASE_QUALITY_COUNTS_SQL, supplied
    )
    labels = dict(read_input_rows(supplied, "labels", "doc_id", "quality"))
    confusion = Counter(
        (labels[row.doc_id], row.kept)
        for row in results
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]


def test_empty_input_returns_no_rows(documents):
    assert evaluate_quality(documents()).isEmpty()
