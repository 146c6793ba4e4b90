"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Per-row overhead added to the text size, so that empty texts also count toward the batch limit.
_ROW_BYTES = 64


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with ``target_bytes`` of ``text``. Only a batch's last row may overshoot the target."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start = consumed_bytes = 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would retain their peak usage when idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: flattened token ``codes`` indexing into ``vocabulary``, and token ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_lists(lists: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the rows of a numeric list column as zero-copy views. Null lists are treated as empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    ).tolist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Input must be sorted by a non-null ``key``, and groups must be of bounded size."""
    buffer = []
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        run_ends = runs.run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            if buffer and (start or buffer[0][key][0] != runs.values[0]):
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)
