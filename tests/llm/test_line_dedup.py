import random
from collections import Counter
from itertools import combinations
from string import ascii_uppercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import line_dedup, patience
from tallyhouse.llm.line_dedup import (
    MIN_BLOCK_CHARS,
    MAX_RARE_DOC_FREQUENCY,
    FINGERPRINTS_PER_SECTION,
    find_repeated_blocks,
    remove_repeated_blocks,
)
from tallyhouse.llm.queries import deduplicated_lines
from tests.llm.support import EDGE_CASE_DOCUMENTS, sort_rows, prose, read_input_rows
from tests.support import rows_of


def text_of(pattern):
    """Expand each uppercase letter into a long line and any other character into a short line."""
    return "\n".join(
        char * MIN_BLOCK_CHARS if char.isupper() else char * 15 for char in pattern
    )


def run_line_dedup(documents, *patterns, **options):
    result = remove_repeated_blocks(
        documents(*enumerate(map(text_of, patterns))), **options
    ).orderBy("doc_id")
    return [
        "".join(line[:1] for line in row.text.split("\n")) for row in result.collect()
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_matches_equal_lines_in_order_with_no_common_lines_in_gaps(
    left, right
):
    matches = patience.align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    boundaries = [(-1, -1), *matches, (len(left), len(right))]
    for (a, b), (c, d) in zip(boundaries, boundaries[1:]):
        assert a < c and b < d and not set(left[a + 1 : c]) & set(right[b + 1 : d])


def test_alignment_prefers_unique_lines_as_anchors():
    assert patience.find_common_blocks(
        [1, 0, 0, 0, 7, 8, 2], [3, 7, 8, 0, 0, 0, 4]
    ) == [range(1, 3)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("abc"), st.text("abc"))
def test_find_moved_blocks_returns_all_maximal_common_substrings(left, right):
    common = {
        (a, b) for a, b in combinations(range(len(right) + 1), 2) if right[a:b] in left
    }
    maximal = [
        range(a, b) for a, b in sorted(common) if not {(a - 1, b), (a, b + 1)} & common
    ]
    assert patience.find_moved_blocks(left.encode(), right.encode(), []) == maximal


def test_removes_blocks_from_later_document_and_keeps_short_incidental_matches(
    documents,
):
    patterns = ["AxBCy", "DAxBE", "FxGy", "AxBCy", "HpqrI", "JpqrK", "LpqM", "NN"]
    assert run_line_dedup(documents, *patterns) == [
        "AxBCy",
        "DE",
        "FxGy",
        "",
        "HpqrI",
        "JK",
        "LpqM",
        "NN",
    ]


def test_keeps_frequent_short_line_only_in_first_document(documents):
    patterns = [f"{char}x " for char in ascii_uppercase[: MAX_RARE_DOC_FREQUENCY - 2]]
    expected = ["xx", *(pattern.replace("x", "") for pattern in patterns), "", "Z"]
    assert run_line_dedup(documents, "xx", *patterns, "x", "xZx") == expected


def test_boilerplate_detection_counts_distinct_documents_and_ignores_blank_lines(
    documents,
):
    rows = [
        (doc_id, text_of(f"x{char}x{char} "))
        for doc_id, char in enumerate(ascii_uppercase[:MAX_RARE_DOC_FREQUENCY])
    ]
    assert find_repeated_blocks(
        documents(*rows, *rows, (99, text_of("Z "))), section_clues=1
    ).isEmpty()


def test_removes_moved_and_repeated_blocks(documents):
    assert run_line_dedup(documents, "ABxCD", "CDEABx", "FAGA") == ["ABxCD", "E", "FG"]


def test_removes_moved_block_when_first_line_also_occurs_elsewhere(documents):
    assert run_line_dedup(documents, "pzABpqr", "pqrAB", "CDEDx", "CDxF") == [
        "pzABpqr",
        "",
        "CDEDx",
        "F",
    ]


@pytest.mark.parametrize("section_clues", [1, 3, FINGERPRINTS_PER_SECTION])
def test_removed_lines_match_brute_force_on_random_documents(documents, section_clues):
    rng = random.Random(section_clues)
    alphabets = [
        "ABpq ",
        "Ars  ",
        "tuv",
        "Cwx",
        "yz ",
        "AB12",
        "ABC3",
        "45",
        "D6 ",
        "789A",
    ]
    patterns = [
        "".join(rng.choices(chars + "-", k=rng.randint(1, 20)))
        for chars in alphabets * MAX_RARE_DOC_FREQUENCY
    ]
    doc_frequency = Counter(
        char for pattern in patterns for char in set(pattern) - {" "}
    )
    expected = set()
    for doc_id, pattern in enumerate(patterns):
        earlier = "\n".join(patterns[:doc_id])
        for start, stop in combinations(range(len(pattern) + 1), 2):
            block = pattern[start:stop]
            meets_min_length = len("".join(text_of(block).split())) >= MIN_BLOCK_CHARS
            if block in earlier and (
                meets_min_length or doc_frequency[block] > MAX_RARE_DOC_FREQUENCY
            ):
                expected.update((doc_id, line) for line in range(start, stop))
    removals = find_repeated_blocks(
        documents(*enumerate(map(text_of, patterns))), section_clues=section_clues
    )
    assert {
        (row.document.id, line)
        for row in removals.collect()
        for line in row.removed_lines
    } == expected


@pytest.mark.parametrize("rare_holders", [MAX_RARE_DOC_FREQUENCY, 2])
def test_removes_entire_block_ending_in_short_line_regardless_of_long_line_frequency(
    documents, rare_holders
):
    assert run_line_dedup(documents, "A", "BAx", "CAx", rare_holders=rare_holders) == [
        "A",
        "Bx",
        "C",
    ]


def test_finds_block_in_document_other_than_first_or_previous(documents):
    assert run_line_dedup(documents, "A", "B Axy ", "CAz", "D Axy ") == [
        "A",
        "B xy ",
        "Cz",
        "D",
    ]


@pytest.mark.parametrize("section_clues", [1, 3])
def test_removes_entire_block_across_section_boundaries(documents, section_clues):
    docs = documents(
        *enumerate(map(text_of, ["A pqrB sCt u D", "EF pqrB sCt u G", "HIHIHI"]))
    )
    removals = find_repeated_blocks(docs, section_clues=section_clues).select(
        "document.id", "removed_lines"
    )
    assert dict(removals.collect()) == {1: list(range(2, 14))}


def test_compares_one_section_of_long_document_per_candidate_pair(
    spark, documents, monkeypatch
):
    lines_compared = spark.sparkContext.accumulator(0)
    repeated_lines = line_dedup._repeated_lines

    def repeated_lines_spy(earlier, later, *args):
        lines_compared.add(len(earlier) + len(later))
        return repeated_lines(earlier, later, *args)

    monkeypatch.setattr(line_dedup, "_repeated_lines", repeated_lines_spy)
    excerpts = {
        doc_id: f"{doc_id} {text_of('Q')}" for doc_id in range(-1000, 1001) if doc_id
    }
    removals = find_repeated_blocks(
        documents(*excerpts.items(), (0, "\n".join(excerpts.values())))
    )
    expected = {0: list(range(1000)), **{doc_id: [0] for doc_id in range(1, 1001)}}
    assert dict(removals.select("document.id", "removed_lines").collect()) == expected
    assert (
        len(excerpts)
        < lines_compared.value
        <= len(excerpts) * (FINGERPRINTS_PER_SECTION + 2)
    )


def test_handles_edge_case_documents_and_empty_input(documents):
    duplicates = [
        (90, f"new\n  {prose(4)} \r"),
        (91, prose(5, words=60_000) + "\nend"),
        (None, prose(2)),
    ]
    result = remove_repeated_blocks(documents(*EDGE_CASE_DOCUMENTS, *duplicates))
    assert rows_of(result.select("doc_id", "text")) == sort_rows(
        [*EDGE_CASE_DOCUMENTS, (90, "new"), (91, "end"), (None, "")]
    )
    assert remove_repeated_blocks(documents()).isEmpty()


def test_removes_duplicate_long_lines_and_keeps_unseen_lines_in_supplied_documents(
    spark, supplied
):
    result = {row.doc_id: row for row in deduplicated_lines(spark, supplied).collect()}
    seen = set()
    for doc_id, text in sorted(
        read_input_rows(supplied, "documents", "doc_id", "text")
    ):
        before, after = (
            [line.strip() for line in version.split("\n")]
            for version in (text, result[doc_id].text)
        )
        new_before, new_after = (
            [line for line in lines if line and line not in seen]
            for lines in (before, after)
        )
        assert new_after == new_before
        assert not [
            line for line in after if line in seen and len(line) >= MIN_BLOCK_CHARS
        ]
        seen.update(before)
