"""SentencePiece encoding and decoding. Encoding uses a sharded cache of the corpus's distinct chunks.

A chunk is a word together with its leading whitespace markers. As long as no piece of the model extends from a word
into the next marker, a text's ids are the concatenated ids of its chunks, so each distinct chunk is encoded only once.

Shuffling one row per word would move many times the corpus size and cause skew on frequent words like "the". Instead:

1. Each block of documents is dictionary-encoded: it stores its distinct chunks and an index for every word position.
2. A block's chunks are hash-partitioned into one compressed request per shard (the ``parcels`` column). A shard encodes
   each chunk the first time it sees it, and responds to each request with the token ids.
3. The responses are joined back to their block, where the ids are assembled by position. Blocks are stored bucketed,
   so this join does not shuffle them.

Large blocks deduplicate chunks better, but splitting a text and assembling its ids take many times its size in memory.
Both are therefore done for one small part of a block at a time, and only the distinct chunks are shared block-wide.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    iter_lists,
    hash_strings,
    lengths_to_offsets,
    release_memory,
    rebatch_by_bytes,
)
from tallyhouse.llm.columns import select_texts
from tallyhouse.llm.vocabularies import read_vocabulary
from tallyhouse.session import get_initial_shuffle_partitions, pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir

pickle_module_by_value(__name__)

WHITESPACE_MARKER = "▁"
BLOCK_BYTES = 16 << 20
# A shard's cache is reset when it exceeds this size. That repeats work but changes no ids; more shards avoid it.
SHARD_BYTES = 256 << 20
_ENTRY_BYTES = 200
_PART_BYTES = 512 << 10
_DECODE_BATCH_ROWS = 256
_DUMMY_WORD = "a"

_BLOCK_SCHEMA = (
    "parts array<struct<doc_ids: array<long>, chunk_counts: binary, positions: binary>>, "
    "parcels array<struct<shard: int, chunks: binary>>"
)
_PARTS_TYPE = pa.list_(
    pa.struct(
        {
            "doc_ids": pa.list_(pa.int64()),
            "chunk_counts": pa.binary(),
            "positions": pa.binary(),
        }
    )
)
_SHARD_REQUESTS_TYPE = pa.list_(pa.struct({"shard": pa.int32(), "chunks": pa.binary()}))


class _Part(NamedTuple):
    """Dictionary-encoded documents: their ``distinct`` chunks, with packed chunk counts and dictionary indices."""

    doc_ids: list[int | None]
    distinct: pa.Array
    shard_of: np.ndarray
    chunk_counts: bytes
    positions: bytes


def encode(
    docs: DataFrame,
    model_file: str,
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` that SentencePiece produces for each ``text`` without sampling.

    Returns one row per input row, including null ids and duplicate rows. A null or empty text gets only the requested
    BOS and EOS ids. Raises ``ValueError`` if the model has a piece that spans two words.
    """
    spark = docs.sparkSession
    model_proto = read_vocabulary(model_file)
    processor = _load_processor(model_proto)
    validate_word_pieces(map(processor.id_to_piece, range(len(processor))))
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos
    if -1 in bos_ids + eos_ids:
        raise ValueError("the model lacks the start or end id asked for")
    model = spark.sparkContext.broadcast(model_proto)
    shards = get_initial_shuffle_partitions(spark)

    build_blocks = partial(
        _index_blocks, model=model, shards=shards, block_bytes=block_bytes
    )
    blocks = (
        select_texts(docs)
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks = ScratchDir(spark).save_bucketed(blocks, "block")
    requests = (
        blocks.select("block", F.inline("parcels"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard")
    )
    responses = requests.mapInArrow(
        partial(_encode_shard_requests, model=model),
        "block long, shard int, lengths binary, ids binary",
    )
    cogrouped = (
        blocks.drop("parcels").groupBy("block").cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, ids: _assemble_block(block, ids, bos_ids, eos_ids),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``text`` decoded by SentencePiece. Null token ids are skipped."""
    model = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _load_processor(model.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch.slice(start, _DECODE_BATCH_ROWS)
                non_null_ids = (
                    ids[~np.isnan(ids)].astype(np.int32)
                    for ids in iter_lists(rows["ids"])
                )
                texts = [
                    processor.decode(ids.tolist()) if len(ids) else ""
                    for ids in non_null_ids
                ]
                yield rows.append_column("text", pa.array(texts, pa.string()))
            release_memory()

    typed_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return typed_df.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, text string"
    )


def validate_word_pieces(pieces: Iterable[str]) -> None:
    """Raise ``ValueError`` if a piece contains a whitespace marker after a non-marker character."""
    for piece in pieces:
        if WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER):
            raise ValueError(
                f"the piece {piece!r} crosses a whitespace marker, so words cannot be segmented alone"
            )


def _load_processor(model_proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_proto)


def _index_blocks(
    batches: Iterable[pa.RecordBatch], model: Broadcast, shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Each part's text is released as soon as it has been split into chunks."""
    processor = _load_processor(model.value)
    part_bytes = min(block_bytes, _PART_BYTES)
    parts, remaining_bytes = [], block_bytes
    for batch in rebatch_by_bytes(batches, part_bytes):
        parts.append(_index_part(batch, processor, shards))
        remaining_bytes -= max(batch.nbytes, part_bytes)
        if remaining_bytes <= 0:
            yield _merge_parts(parts)
            parts, remaining_bytes = [], block_bytes
            release_memory()
    if parts:
        yield _merge_parts(parts)
        parts.clear()
    release_memory()


def _index_part(
    batch: pa.RecordBatch, processor: sentencepiece.SentencePieceProcessor, shards: int
) -> _Part:
    normalized = (processor.normalize(text.as_py()) for text in batch["text"])
    chunks, counts = _split_into_chunks(
        [text.replace(WHITESPACE_MARKER, " ").encode() for text in normalized]
    )
    shard_ids = (hash_strings(chunks.dictionary) % shards).astype(np.int32)
    positions = _pack_integers(chunks.indices.to_numpy())
    return _Part(
        batch["doc_id"].to_pylist(),
        chunks.dictionary,
        shard_ids,
        _pack_integers(counts),
        positions,
    )


def _merge_parts(parts: list[_Part]) -> pa.RecordBatch:
    """Merge parts into a single block row, indexing its distinct chunks in shard request order."""
    requests, chunk_indices = _build_shard_requests(
        pa.concat_arrays([part.distinct for part in parts]),
        np.concatenate([part.shard_of for part in parts]),
    )
    part_records = [
        {
            "doc_ids": part.doc_ids,
            "chunk_counts": part.chunk_counts,
            "positions": _pack_integers(
                chunk_indices[offset:][_unpack_integers(part.positions)]
            ),
        }
        for part, offset in zip(
            parts, lengths_to_offsets([len(part.distinct) for part in parts])
        )
    ]
    return pa.record_batch(
        {
            "parts": pa.array([part_records], _PARTS_TYPE),
            "parcels": pa.array([requests], _SHARD_REQUESTS_TYPE),
        }
    )


def _build_shard_requests(
    chunks: pa.Array, shard_ids: np.ndarray
) -> tuple[list[dict], np.ndarray]:
    """Return one request of distinct chunks per shard, and each input chunk's index in the concatenated requests."""
    requests = []
    chunk_indices = np.empty(len(chunks), np.int32)
    offset = 0
    shards, sizes = np.unique(shard_ids, return_counts=True)
    for shard, rows in zip(
        shards, np.split(np.argsort(shard_ids, kind="stable"), np.cumsum(sizes))
    ):
        shard_chunks = chunks.take(rows)
        distinct = shard_chunks.unique().sort()
        requests.append(
            {
                "shard": int(shard),
                "chunks": _pack_chunks(distinct.to_numpy(zero_copy_only=False)),
            }
        )
        chunk_indices[rows] = offset + pc.index_in(shard_chunks, distinct).to_numpy()
        offset += len(distinct)
    return requests, chunk_indices


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of spaces. Return all chunks, dictionary-encoded, and the chunk count per text."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    return chunks.dictionary_encode(), np.diff(
        np.searchsorted(chunk_offsets, text_offsets)
    )


def _encode_shard_requests(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode requests that arrive sorted by shard, caching the token ids of one shard at a time."""
    processor = _load_processor(model.value)
    cache, cached_shard, cache_bytes = {}, None, 0
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            if shard != cached_shard or cache_bytes > SHARD_BYTES:
                cache, cached_shard, cache_bytes = {}, shard, 0
            chunks = _unpack_chunks(batch["chunks"][row].as_py())
            if cache_misses := [chunk for chunk in chunks if chunk not in cache]:
                cache.update(zip(cache_misses, _encode_chunks(cache_misses, processor)))
                cache_bytes += _ENTRY_BYTES * len(cache_misses) + 16 * sum(
                    map(len, cache_misses)
                )
            encoded = [cache[chunk] for chunk in chunks]
            lengths = _pack_integers(np.fromiter(map(len, encoded), np.int32) // 4)
            ids = _pack_integers(np.frombuffer(b"".join(encoded), np.int32))
            request_key = batch.slice(row, 1).select(["block", "shard"])
            yield request_key.append_column(
                "lengths", pa.array([lengths])
            ).append_column("ids", pa.array([ids]))
    cache.clear()
    release_memory()


def _encode_chunks(
    chunks: list[str], processor: sentencepiece.SentencePieceProcessor
) -> list[bytes]:
    """Return the token ids of each chunk, serialised as 32-bit integers.

    SentencePiece adds a marker at the start of a text, so a chunk that has its own is prefixed with a dummy word.
    """
    prefix_len = len(processor.encode(_DUMMY_WORD))
    texts = [_DUMMY_WORD + chunk if chunk[0] == " " else chunk for chunk in chunks]
    encoded = processor.encode(texts, num_threads=1)
    return [
        array("i", ids[prefix_len:] if chunk[0] == " " else ids).tobytes()
        for chunk, ids in zip(chunks, encoded)
    ]


def _assemble_block(
    block: pa.Table, responses: pa.Table, bos_ids: list[int], eos_ids: list[int]
) -> pa.Table:
    """Assemble each document's token ids from those of the block's distinct chunks, in one batch per part."""
    release_memory()
    responses = responses.sort_by("shard")
    lengths, ids = (
        [_unpack_integers(packed) for packed in responses[name].to_pylist()]
        for name in ("lengths", "ids")
    )
    # Append the BOS and EOS ids as two extra lookup entries, used at the start and end of every document.
    ids = [*ids, np.array(bos_ids + eos_ids, np.int32)]
    lengths = [*lengths, [len(bos_ids), len(eos_ids)]]
    token_lookup = to_list_array(np.concatenate(ids), np.concatenate(lengths))
    return pa.Table.from_batches(
        [_assemble_part(part, token_lookup) for part in block["parts"][0]]
    )


def _assemble_part(part: pa.StructScalar, token_lookup: pa.ListArray) -> pa.RecordBatch:
    counts = _unpack_integers(part["chunk_counts"].as_py())
    doc_offsets = lengths_to_offsets(counts)
    doc_boundaries = np.column_stack([doc_offsets[:-1], doc_offsets[1:]]).ravel()
    bos_eos_indices = np.tile(
        [len(token_lookup) - 2, len(token_lookup) - 1], len(counts)
    )
    ids_by_position = token_lookup.take(
        np.insert(
            _unpack_integers(part["positions"].as_py()), doc_boundaries, bos_eos_indices
        )
    )
    ids_by_document = pa.ListArray.from_arrays(
        ids_by_position.offsets.take(lengths_to_offsets(counts + 2)),
        ids_by_position.values,
    )
    return pa.record_batch({"doc_id": part["doc_ids"].values, "ids": ids_by_document})


def _pack_chunks(chunks: Iterable[bytes]) -> bytes:
    """Join and compress chunks. Their markers are stored as spaces, so the marker itself is a safe delimiter."""
    return zstandard.compress(WHITESPACE_MARKER.encode().join(chunks))


def _unpack_chunks(packed: bytes) -> list[str]:
    return zstandard.decompress(packed).decode().split(WHITESPACE_MARKER)


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, as the high-order bytes are nearly all zero."""
    packed = zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()
    )
    # Copy the result, which otherwise retains a buffer as large as the input.
    return bytes(memoryview(packed))


def _unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<i4")
