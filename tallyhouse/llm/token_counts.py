"""Token counts per document field or section, attributed using the tokens' character spans.

Tokenizing each section separately would produce tokens that a model never sees, because tokenizers merge across section
boundaries. Instead, each document is encoded once in full and its token spans are interval-joined to its sections. Both
are sorted by offset and in the same row, so the join is a task-local merge with no shuffle.

Sections are an array of ``(name, length)`` structs, contiguous from the start of the text; ``split_sections``
and ``concat_fields`` build such arrays. Lengths and offsets are in code points.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, lengths_to_offsets, rebatch_by_bytes
from tallyhouse.llm.columns import select_texts, text_or_empty
from tallyhouse.llm.vocabularies import read_vocabulary
from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

ALLOCATION_RULES = ("majority", "first", "last")
SENTENCE_ENDS = r"(?<=[.!?] |\n)"
LINE_ENDS = r"(?<=\n)"

# Pre-tokenization pattern for byte-level BPE vocabularies with 50,000 entries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 1 << 20
_SECTIONS_TYPE = "array<struct<name: string, length: long>>"
_RESULT_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


def split_sections(boundary_pattern: str, name: str) -> Column:
    """Split ``text`` into sections at each match of the zero-width ``boundary_pattern``."""
    lengths = F.array_remove(
        F.transform(
            F.split(text_or_empty(), boundary_pattern), lambda part: F.length(part)
        ),
        0,
    )
    return F.transform(
        lengths,
        lambda length: F.struct(F.lit(name).alias("name"), length.alias("length")),
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into one ``text`` column, and return it with ``doc_id`` and its ``sections``.

    Each separator belongs to the preceding field. Null fields are treated as empty strings.
    """
    parts = [
        F.concat_ws("", F.col(name).cast("string"), F.lit(separator))
        for name in fields[:-1]
    ]
    parts.append(F.concat_ws("", F.col(fields[-1]).cast("string")))
    names = [F.lit(name).alias("name") for name in fields]
    sections = [
        F.struct(name, F.length(part).alias("length"))
        for name, part in zip(names, parts)
    ]
    return df.select(
        "doc_id", F.concat(*parts).alias("text"), F.array(*sections).alias("sections")
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_file: str,
    *,
    rule: str = "majority",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id``, ``n_tokens`` and ``sections`` with spans and token counts.

    ``ranks_file`` is a byte-level BPE vocabulary in tiktoken's format; special tokens are encoded as ordinary text.
    A token that overlaps several sections is counted in ``n_crossing`` and assigned to exactly one of them by ``rule``:
    the ``first``, the ``last``, or the one with the ``majority`` of its characters (the earlier on a tie). Tokens
    entirely after the last section are counted in ``n_outside``, so the counts always sum to ``n_tokens``.

    Every input row produces one output row, including duplicates and null ids. Null or empty texts have no tokens. Null
    ``sections`` is treated as empty, null or negative lengths as 0, and sections are truncated at the end of the text.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    ranks = docs.sparkSession.sparkContext.broadcast(
        _parse_ranks(read_vocabulary(ranks_file))
    )
    texts = select_texts(docs, sections.cast(_SECTIONS_TYPE).alias("sections"))
    return texts.mapInArrow(
        partial(_count, ranks=ranks, pattern=pattern, rule=rule), _RESULT_SCHEMA
    )


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


def _count(
    batches: Iterable[pa.RecordBatch], ranks: Broadcast, pattern: str, rule: str
) -> Iterator[pa.RecordBatch]:
    """Count tokens per document and section, concatenating each batch's texts so that it needs only one merge."""
    encode = _build_encoder(ranks.value, pattern)
    token_byte_lengths = np.zeros(max(ranks.value.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.value.values())] = [
        len(token) for token in ranks.value
    ]
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        tokens = [encode(text) for text in texts]
        token_spans = _character_spans(
            "".join(texts).encode(), token_byte_lengths[np.concatenate(tokens)]
        )
        text_offsets = lengths_to_offsets([len(text) for text in texts])

        sections = batch["sections"].flatten()
        section_counts = pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), section_counts)
        section_offsets = lengths_to_offsets(
            pc.struct_field(sections, "length")
            .fill_null(0)
            .to_numpy()
            .clip(0, text_offsets[-1])
        )
        base_offsets = section_offsets[lengths_to_offsets(section_counts)[doc_indices]]
        text_lengths = np.diff(text_offsets)[doc_indices]
        starts = np.minimum(section_offsets[:-1] - base_offsets, text_lengths)
        ends = np.minimum(section_offsets[1:] - base_offsets, text_lengths)
        counts, crossing_counts = allocate_tokens(
            *token_spans,
            starts + text_offsets[doc_indices],
            ends + text_offsets[doc_indices],
            rule,
        )

        totals = np.array([len(ids) for ids in tokens])
        fields = {
            "name": pc.struct_field(sections, "name"),
            "start": starts,
            "end": ends,
            "n_tokens": counts,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": totals,
                "n_crossing": np.bincount(
                    doc_indices, crossing_counts, len(batch)
                ).astype(np.int64),
                "n_outside": totals
                - np.bincount(doc_indices, counts, len(batch)).astype(np.int64),
                "sections": to_list_array(
                    pa.record_batch(fields).to_struct_array(), section_counts
                ),
            }
        )


def _build_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[str], np.ndarray]:
    encoding = tiktoken.Encoding(
        "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million spaces. The regex module gives the same splits.
            fallback_encoding = tiktoken.Encoding(
                "parts", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            parts = regex.findall(pattern, text)
            return np.concatenate(
                [
                    fallback_encoding.encode_to_numpy(part, disallowed_special=())
                    for part in parts
                ]
            )

    return encode


def _character_spans(
    data: bytes, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end in code points. A token containing part of a character spans all of it."""
    cumulative_chars = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(token_byte_lengths)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted tokens to sorted, disjoint sections.

    Returns the number of tokens assigned to each section, and how many of those also overlap another section.
    """
    first_token = np.searchsorted(token_ends, starts, side="right")
    n_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    # Only a section's first and last tokens can cross its boundaries. These are candidate matches, resolved by the rule.
    nonempty_sections = np.flatnonzero(n_overlapping > 0)
    multi_token_sections = np.flatnonzero(n_overlapping > 1)
    section_idx = np.concatenate([nonempty_sections, multi_token_sections])
    token_idx = np.concatenate(
        [
            first_token[nonempty_sections],
            (first_token + n_overlapping - 1)[multi_token_sections],
        ]
    )
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    _, best_idx, n_candidates = np.unique(
        token_idx[order], return_index=True, return_counts=True
    )
    assignments = section_idx[order][best_idx]
    n_assigned, n_crossing = (
        np.bincount(indices, minlength=len(starts))
        for indices in (assignments, assignments[n_candidates > 1])
    )
    return np.maximum(n_overlapping - 2, 0) + n_assigned, n_crossing
