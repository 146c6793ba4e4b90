"""Deduplicate blocks of lines by aligning each document with the earlier documents it overlaps.

1. Each document is reduced to its line hashes. A line too long to repeat by chance is a fingerprint (the ``clue``
   column). A shorter line is extended to that length twice, giving one fingerprint with the following lines and
   another with the preceding lines.
2. The hashes are split into slightly overlapping sections with a bounded number of non-blank lines. Most documents
   fit in one section. A long document that overlaps thousands of others is therefore joined to each of them only on
   the sections where they share a fingerprint.
3. Each section containing a fingerprint is paired with the first section that contains it, so the pair count is
   linear in the number of lines rather than quadratic in group size. No matches are lost, because every line of a
   common block is part of a fingerprint that lies within the block.
4. Each pair's hashes are aligned by patience diff, and the common blocks, including moved ones, are removed from the
   later document.
5. A short line whose document frequency is too high to be coincidental is boilerplate. It needs no alignment and is
   removed from every document except the first that contains it.

Texts are shuffled only once, for the join with the lines to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    iter_lists,
    hash_strings,
    concat_ranges,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from tallyhouse.llm.columns import document_key, with_document_key, let, text_or_empty
from tallyhouse.llm.patience import find_common_blocks, find_moved_blocks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir, materialize

pickle_module_by_value(__name__)

MIN_BLOCK_CHARS = 40
MAX_RARE_DOC_FREQUENCY = 16
FINGERPRINTS_PER_SECTION = 64

_BATCH_BYTES = 4 << 20
# Must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_DOCUMENT_KEY_TYPE = "struct<id: long, text_hash: long>"
_SECTION_KEY_TYPE = f"struct<document: {_DOCUMENT_KEY_TYPE}, first_line: int>"


def remove_repeated_blocks(
    docs: DataFrame,
    *,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, given each row's ``doc_id`` and ``text``.

    Returns ``doc_id``, the remaining ``text``, the original line count ``n_lines``, the zero-based ``removed_lines``
    and a ``row`` struct of all input columns.

    Lines are split on line feeds and compared after trimming whitespace. A block found in any earlier document is
    removed if it has at least ``min_block_chars`` characters, so short coincidental matches are kept. A non-blank line
    that appears in more than ``rare_holders`` documents is removed regardless of length. Documents are aligned with
    the original text of earlier ones, so the first document containing a line always keeps it. Duplicates within a
    single document are ignored.

    Documents are ordered by id, nulls last, with ties broken by text hash. There is one output row per input row.
    Rows with the same id and text are treated as one document and get the same result. Null texts stay null.
    """
    removals = find_repeated_blocks(
        docs, min_block_chars=min_block_chars, rare_holders=rare_holders
    )
    docs_with_removals = with_document_key(docs).join(removals, "document", "left")
    text = F.col("row.text").cast("string")
    removed_lines = F.col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return docs_with_removals.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.when(removed_lines.isNull(), text)
        .otherwise(let(F.split(text, "\n"), join_remaining_lines))
        .alias("text"),
        F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0).alias("n_lines"),
        F.coalesce(removed_lines, F.array()).alias("removed_lines"),
        "row",
    )


def find_repeated_blocks(
    docs: DataFrame,
    *,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
    section_clues: int = FINGERPRINTS_PER_SECTION,
) -> DataFrame:
    """Return the ``document`` key and ``removed_lines`` of each document that ``remove_repeated_blocks`` changes."""
    if min(min_block_chars, section_clues) < 1:
        raise ValueError(
            "a block needs at least one character, and a section at least one clue"
        )
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    sections = texts.mapInArrow(
        partial(
            _fingerprint_sections,
            min_chars=min_block_chars,
            section_clues=section_clues,
        ),
        f"section {_SECTION_KEY_TYPE}, lines array<long>, chars array<int>, clues array<long>",
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sections = scratch.save(sections.dropDuplicates(["section"]))
        fingerprints = sections.select(
            "section", F.explode(F.array_distinct("clues")).alias("clue")
        )
        pairs = scratch.save(_find_candidate_pairs(fingerprints, scratch))
        earlier_sections = sections.select(
            F.col("section").alias("earlier"), F.col("lines").alias("earlier_lines")
        )
        section_pairs = (
            lookup_join(pairs, earlier_sections, ["earlier"])
            .join(sections.drop("clues"), "section")
            .drop("earlier")
        )
        duplicate_lines = section_pairs.mapInArrow(
            partial(_align_section_pairs, min_chars=min_block_chars),
            f"document {_DOCUMENT_KEY_TYPE}, line int",
        )
        removals = duplicate_lines.unionByName(
            _find_short_boilerplate(sections, min_block_chars, rare_holders, scratch)
        )
        return materialize(
            removals.groupBy("document").agg(
                F.sort_array(F.collect_set("line")).alias("removed_lines")
            )
        )


def _find_short_boilerplate(
    sections: DataFrame, min_chars: int, rare_holders: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ``document`` and ``line`` of each occurrence of a short, frequent line after its first document."""
    lines = sections.select(
        "section.*",
        F.posexplode(F.arrays_zip("lines", "chars")).alias("place", "entry"),
    )
    short_lines = lines.filter(F.col("entry.chars").between(1, min_chars - 1)).select(
        "document",
        (F.col("first_line") + F.col("place")).alias("line"),
        F.col("entry.lines").alias("hash"),
    )
    doc_frequencies = short_lines.groupBy("hash").agg(
        F.count_distinct("document").alias("holders"), F.min("document").alias("first")
    )
    frequent_lines = scratch.save(
        doc_frequencies.filter(F.col("holders") > rare_holders)
    )
    return (
        lookup_join(short_lines, frequent_lines, ["hash"])
        .filter(F.col("first") < F.col("document"))
        .select("document", "line")
    )


def _find_candidate_pairs(clues: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Pair each ``section`` with the sections of ``earlier`` documents in which its fingerprints first occur."""
    fingerprint_stats = clues.groupBy("clue").agg(
        F.count("*").alias("holders"), F.min("section").alias("earlier")
    )
    shared_fingerprints = lookup_join(
        clues,
        scratch.save(fingerprint_stats.filter("holders > 1").drop("holders")),
        ["clue"],
    )
    return (
        shared_fingerprints.filter("earlier.document < section.document")
        .select("section", "earlier")
        .distinct()
    )


def _fingerprint_sections(
    batches: Iterable[pa.RecordBatch], min_chars: int, section_clues: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into sections and yield each section's line hashes, line lengths and fingerprints.

    Every line belongs to a section, even if it has no fingerprint.
    """
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        line_counts = pc.list_value_length(doc_lines).to_numpy()
        lines = pc.ascii_trim_whitespace(doc_lines.flatten())
        hashes = hash_strings(lines)
        line_lengths = pc.utf8_length(lines).to_numpy().astype(np.int32)

        line_to_doc = np.repeat(np.arange(len(batch)), line_counts)
        doc_offsets = lengths_to_offsets(line_counts)
        char_offsets = lengths_to_offsets(line_lengths)
        window_ends = np.searchsorted(char_offsets, char_offsets + min_chars)
        starts, stops = _fingerprint_windows(char_offsets, window_ends, min_chars)
        within_document = stops <= doc_offsets[line_to_doc[starts] + 1]
        starts = starts[within_document]
        stops = stops[within_document]
        fingerprints = _hash_windows(hashes, starts, stops)

        # A section owns the fingerprints that start in it, and overlaps the next section enough to cover them fully.
        nonblank_offsets = lengths_to_offsets(line_lengths > 0)
        line_to_section = (
            nonblank_offsets[:-1] - nonblank_offsets[doc_offsets[line_to_doc]]
        ) // section_clues
        section_starts = np.flatnonzero(
            np.diff(line_to_doc, prepend=-1) | np.diff(line_to_section, prepend=-1)
        )
        fingerprint_counts = np.diff(
            np.searchsorted(starts, section_starts), append=len(starts)
        )
        doc_indices = line_to_doc[section_starts]
        section_stops = np.minimum(
            window_ends[np.append(section_starts[1:], len(line_lengths))],
            doc_offsets[doc_indices + 1],
        )
        line_indices = concat_ranges(section_starts, section_stops - section_starts)
        section_key = {
            "document": batch["document"].take(doc_indices),
            "first_line": pa.array(
                section_starts - doc_offsets[doc_indices], pa.int32()
            ),
        }
        yield pa.record_batch(
            {
                "section": pa.record_batch(section_key).to_struct_array(),
                "lines": to_list_array(
                    hashes[line_indices].view(np.int64), section_stops - section_starts
                ),
                "chars": to_list_array(
                    line_lengths[line_indices], section_stops - section_starts
                ),
                "clues": to_list_array(fingerprints.view(np.int64), fingerprint_counts),
            }
        )


def _fingerprint_windows(
    char_offsets: np.ndarray, window_ends: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest windows of at least ``min_chars`` characters that start or end at each line.

    Returns their start and stop indices, sorted by start.
    """
    ends = np.arange(1, len(char_offsets))
    window_starts = (
        np.searchsorted(char_offsets, char_offsets[ends] - min_chars, side="right") - 1
    )
    is_new_window = (window_starts >= 0) & (window_ends[window_starts] != ends)
    starts = np.append(ends - 1, window_starts[is_new_window])
    stops = np.append(window_ends[:-1], ends[is_new_window])
    order = np.argsort(starts, kind="stable")
    return starts[order], stops[order]


def _hash_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash per window. Prefix sums keep this linear even when windows span many blank lines."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.insert(np.cumsum(hashes * powers), 0, 0)
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]


def _align_section_pairs(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per line of each pair's later section that is in a common block of at least ``min_chars``."""
    for batch in batches:
        pair_indices, line_indices = [], []
        for pair_index, pair_arrays in enumerate(
            zip(
                *(
                    iter_lists(batch[name])
                    for name in ("earlier_lines", "lines", "chars")
                )
            )
        ):
            duplicate_lines = _repeated_lines(*pair_arrays, min_chars)
            pair_indices += [pair_index] * len(duplicate_lines)
            line_indices += duplicate_lines
        documents, first_lines = (
            batch["section"].take(pa.array(pair_indices, pa.int32())).flatten()
        )
        yield pa.record_batch(
            {
                "document": documents,
                "line": pc.add(first_lines, pa.array(line_indices, pa.int32())),
            }
        )


def _repeated_lines(
    earlier: np.ndarray, later: np.ndarray, chars: np.ndarray, min_chars: int
) -> list[int]:
    """Return the indices of ``later`` lines in blocks of at least ``min_chars`` that also appear in ``earlier``.

    Alignment preserves line order and so misses moved and repeated blocks. A second pass adds those.
    """
    earlier = earlier.tolist()
    later = later.tolist()
    char_offsets = [0, *accumulate(chars.tolist())]

    def drop_short_blocks(blocks: list[range]) -> list[range]:
        return [
            block
            for block in blocks
            if char_offsets[block.stop] - char_offsets[block.start] >= min_chars
        ]

    aligned_blocks = drop_short_blocks(find_common_blocks(earlier, later))
    moved_blocks = drop_short_blocks(find_moved_blocks(earlier, later, aligned_blocks))
    return sorted(set().union(*aligned_blocks, *moved_blocks))
