import tracemalloc
from hashlib import sha256
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece

from tallyhouse.llm import pieces
from tallyhouse.llm.queries import PIECE_MODEL, piece_round_trip
from tallyhouse.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_DOCUMENTS, sort_rows, prose, read_input_rows
from tests.support import executed_plan, rows_of


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(PIECE_MODEL)
    )


def test_round_trip_matches_sentencepiece_for_edge_cases_across_blocks(
    documents, library
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, " " * n + "x" + " " * n) for n in range(40)),
        (9, " "),
        (10, "▁"),
    ]
    encoded = pieces.encode(
        documents(*rows).repartition(3), PIECE_MODEL, add_bos=True, block_bytes=500
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert rows_of(pieces.decode(encoded, PIECE_MODEL)) == sort_rows(
        (*row, library.decode(row[1])) for row in expected
    )


def test_encoding_matches_sentencepiece_for_blocks_with_many_slices(documents, library):
    """Cover block slices with only empty texts (and so no chunks), and a text larger than one slice."""
    prose_rows = [(100 + n, prose(n, words=3000)) for n in range(120)]
    rows = [
        *prose_rows,
        *[(3, "")] * 17_000,
        (9, prose(9, words=120_000)),
        *EDGE_CASE_DOCUMENTS,
        *prose_rows[:30],
    ]
    encoded = pieces.encode(
        documents(*rows).coalesce(1), PIECE_MODEL, add_bos=True, block_bytes=4 << 20
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert rows_of(encoded) == sort_rows(expected)


def test_peak_memory_to_index_and_assemble_full_block_is_below_input_size(library):
    def measure_peak_memory(func):
        tracemalloc.start()
        try:
            return func(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    texts = [prose(seed, words=1000) for seed in range(100)]
    copies = 27
    batch = pa.record_batch(
        {"doc_id": range(len(texts) * copies), "text": texts * copies}
    )
    model = SimpleNamespace(value=read_vocabulary(PIECE_MODEL))
    (block,), index_peak = measure_peak_memory(
        lambda: list(pieces._index_blocks([batch], model, 4, pieces.BLOCK_BYTES))
    )
    requests = pa.RecordBatch.from_pylist(
        [{"block": 0, **request} for request in block["parcels"][0].as_py()]
    )
    responses = pa.Table.from_batches(pieces._encode_shard_requests([requests], model))
    encoded, assembly_peak = measure_peak_memory(
        lambda: pieces._assemble_block(pa.table(block), responses, [], [])
    )

    assert max(index_peak, assembly_peak) < batch.nbytes
    assert (
        max(output_batch.nbytes for output_batch in encoded.to_batches())
        < batch.nbytes / 8
    )
    chunks = [
        chunk
        for packed in requests["chunks"].to_pylist()
        for chunk in pieces._unpack_chunks(packed)
    ]
    assert len(chunks) == len(set(chunks)), "a chunk travels once for the whole block"
    assert (
        encoded["ids"]
        .combine_chunks()
        .equals(pa.array(library.encode(texts) * copies, pa.list_(pa.int32())))
    )


def test_supplied_document_digests_match_sentencepiece(spark, supplied, library):
    def compute_digests(text):
        ids = library.encode(text, add_eos=True)
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), library.decode(ids))
        )

    rows = read_input_rows(supplied, "documents", "doc_id", "text")
    assert rows_of(piece_round_trip(spark, supplied)) == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in rows
    )


def test_handles_empty_texts_and_empty_input(documents):
    assert rows_of(
        pieces.encode(documents((1, None), (2, "")), PIECE_MODEL, add_eos=False)
    ) == [(1, []), (2, [])]
    empty_df = pieces.encode(documents(), PIECE_MODEL)
    assert (
        executed_plan(empty_df).count("Exchange") == 2
    ), "only the parcels and their answers travel"
    assert pieces.decode(empty_df, PIECE_MODEL).isEmpty()


def test_decoding_skips_null_ids(cluttered, library):
    first, second = library.encode("the cat")
    encoded = cluttered(
        "doc_id bigint, tokens array<int>", (1, [first, None, second]), (2, None)
    ).drop("ids")
    decoded = pieces.decode(encoded.withColumnRenamed("tokens", "ids"), PIECE_MODEL)
    assert rows_of(decoded.drop("ids")) == [(1, "the cat"), (2, "")]


def test_rejects_pieces_that_cross_word_boundaries():
    pieces.validate_word_pieces(["▁▁▁", "▁the", "ing"])
    with pytest.raises(ValueError, match="crosses"):
        pieces.validate_word_pieces(["▁of▁the"])
