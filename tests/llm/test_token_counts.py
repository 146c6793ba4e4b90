import base64
import random
from itertools import accumulate

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyhouse.llm import token_counts
from tallyhouse.llm.queries import BYTE_RANKS, sentence_token_counts
from tallyhouse.llm.token_counts import count_tokens, concat_fields, split_sections
from tallyhouse.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_DOCUMENTS, sort_rows, prose, read_input_rows
from tests.support import executed_plan, rows_of


@pytest.fixture(scope="module")
def encoding():
    lines = map(bytes.split, read_vocabulary(BYTE_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test",
        pat_str=token_counts.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def compute_reference_token_counts(encoding, text, lengths, rule):
    """Return cross-section, unassigned and per-section token counts by mapping each character to its section."""
    char_to_section = [
        section for section, length in enumerate(lengths) for _ in range(length)
    ]
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    ends = list(
        accumulate(
            len(encoding.decode_single_token_bytes(token))
            for token in encoding.encode_ordinary(text)
        )
    )
    counts, n_crossing = [0] * len(lengths), 0
    for start, end in zip([0, *ends], ends):
        if sections := [
            char_to_section[i]
            for i in sorted(set(byte_to_char[start:end]))
            if i < len(char_to_section)
        ]:
            counts[
                {
                    "first": sections[0],
                    "last": sections[-1],
                    "majority": max(sections, key=sections.count),
                }[rule]
            ] += 1
            n_crossing += sections[0] != sections[-1]
    return n_crossing, len(ends) - sum(counts), counts


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_token_allocation_matches_reference_for_random_sections(table, encoding, rule):
    rng = random.Random(1)
    texts = [
        f"{prose(seed, words=seed)} Zoë 🙂日本 <|endoftext|>" for seed in range(30)
    ] + [""]
    rows = [
        (n, text, rng.choices([0, 1, 1, 2, 3, 9], k=rng.randrange(60)))
        for n, text in enumerate(texts)
    ]
    sections = F.expr("transform(lengths, length -> struct('part' AS name, length))")
    counts = count_tokens(
        table("doc_id int, text string, lengths array<int>", *rows),
        sections,
        BYTE_RANKS,
        rule=rule,
    )
    assert rows_of(
        counts.select("doc_id", "n_crossing", "n_outside", "sections.n_tokens")
    ) == [
        (doc_id, *compute_reference_token_counts(encoding, text, lengths, rule))
        for doc_id, text, lengths in rows
    ]


def test_counts_all_tokens_in_edge_case_documents(documents, encoding):
    n_spaces = 1_200_000
    docs = documents(*EDGE_CASE_DOCUMENTS, (99, " " * n_spaces + "a"))
    counts = count_tokens(
        docs, split_sections(token_counts.LINE_ENDS, "line"), BYTE_RANKS
    ).collect()
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or "")))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows((row.doc_id, row.n_tokens) for row in counts) == sort_rows(
        [*expected, (99, n_spaces)]
    )
    assert all(
        sum(section.n_tokens for section in row.sections) == row.n_tokens
        for row in counts
    )


def test_handles_null_sections_and_empty_input(documents):
    assert rows_of(
        count_tokens(documents((1, "two words")), F.lit(None), BYTE_RANKS)
    ) == [(1, 2, 0, 2, [])]
    assert count_tokens(documents(), F.lit(None), BYTE_RANKS).isEmpty()


def test_assigns_boundary_token_to_field_with_largest_overlap(table):
    df = table(
        "doc_id int, title string, body string",
        (1, "Hello", "world again"),
        (2, None, None),
    )
    counts = count_tokens(
        concat_fields(df, ["title", "body"], " "), F.col("sections"), BYTE_RANKS
    )
    assert rows_of(counts) == [
        (1, 3, 1, 0, [("title", 0, 6, 1), ("body", 6, 17, 2)]),
        (2, 1, 0, 0, [("title", 0, 1, 1), ("body", 1, 1, 0)]),
    ]


def test_counts_tokens_in_supplied_documents_without_shuffle(spark, supplied, encoding):
    counts = sentence_token_counts(spark, supplied)
    rows = read_input_rows(supplied, "documents", "doc_id", "text")
    assert "Exchange" not in executed_plan(counts)
    expected = sort_rows(
        (doc_id, len(encoding.encode_ordinary(text)), 0) for doc_id, text in rows
    )
    assert rows_of(counts.select("doc_id", "n_tokens", "n_outside")) == expected
