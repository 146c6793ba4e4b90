"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity.

These functions process one bounded batch or tile at a time; ``jaccard_join`` distributes the work.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    hash_strings,
    concat_ranges,
    lengths_to_offsets,
    split_words,
)
from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Signatures consist of 16-bit hashes, packed four to a 64-bit band. A pair with similarity 0.8 matches in none of the
# 32 bands with probability 5e-8.
NUM_BANDS = 32
HASHES_PER_BAND = 4
NUM_HASHES = NUM_BANDS * HASHES_PER_BAND
HASHES_PER_STEP = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_COLUMNS = 2048


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, concatenated in ``hashes`` with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct shingles of ``width`` consecutive words.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shingle_counts = np.where(words.counts > 0, np.diff(offsets) - width + 1, 0)
    sets = [
        _distinct(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]
    return ShingleSets(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def compute_signatures(sets: ShingleSets) -> np.ndarray:
    """Compute one MinHash signature of ``NUM_BANDS`` 64-bit bands per set. Rows for empty sets are not meaningful."""
    multipliers = np.random.default_rng(0).integers(
        1 << 32, size=NUM_HASHES, dtype=np.uint32
    ) | np.uint32(1)
    hashes = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    nonempty = np.flatnonzero(np.diff(sets.bounds))
    starts = sets.bounds[nonempty]
    permuted = np.empty_like(hashes)
    min_hashes = np.zeros((NUM_HASHES, len(sets.bounds) - 1), np.uint16)
    for row, multiplier in enumerate(multipliers if len(nonempty) else ()):
        min_hashes[row, nonempty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(min_hashes.T).view(np.int64)


def min_matches_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matching hashes a pair needs after each comparison step to remain a candidate.

    Under a uniform prior, the similarity of a pair that matches on m of n hashes has a Beta(m + 1, n - m + 1)
    posterior. A pair is pruned when its posterior probability of reaching ``threshold`` is below ``tolerance``.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    min_matches = []
    for num_compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP):
        matches = np.arange(num_compared + 1)[:, None]
        density = grid**matches * (1 - grid) ** (num_compared - matches)
        tail_probs = density[:, grid >= min(threshold, grid[-1])].sum(
            axis=1
        ) / density.sum(axis=1)
        min_matches.append(min(int((tail_probs < tolerance).sum()), num_compared))
    return min_matches


def filter_candidate_pairs(
    bands: np.ndarray, sides: np.ndarray, band: int, least: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in a tile whose signatures meet the minimum match count in ``least`` at every step.

    If the tile has members on both ``sides``, only cross-side pairs are considered. A pair that matches in a band
    before ``band`` is handled by that band's tile, so each pair is emitted at most once.
    """
    pair_mask = (
        sides[:, None] < sides
        if sides.any()
        else np.triu(np.ones((len(sides), len(sides)), bool), 1)
    )
    for earlier_band in bands.T[:band]:
        pair_mask &= earlier_band[:, None] != earlier_band
        if not pair_mask.any():
            break
    left, right = np.nonzero(pair_mask)
    hashes = bands.view(np.uint16)
    matches = np.zeros(len(left), np.int64)
    for step, min_matches in enumerate(least):
        if not len(left):
            break
        step_hashes = hashes[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
        matches += (step_hashes[left] == step_hashes[right]).sum(axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def jaccard(sets: ShingleSets, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity by multiplying the sets' incidence matrix by its transpose."""
    sizes = np.diff(sets.bounds)
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = hashes[1:] == hashes[:-1]
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~np.append(False, is_duplicate)[is_shared]) - 1
    intersection_matrix = np.zeros((len(sizes), len(sizes)))
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, _MATRIX_COLUMNS
    ):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - first_column] = 1
        intersection_matrix += incidence @ incidence.T
    intersection_sizes = intersection_matrix[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
