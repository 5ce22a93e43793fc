"""Test that chunked encoding matches SentencePiece encoding of the full text."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlace.llm import jobs
from ledgerlace.llm.pieces import decode, encode, read_piece_model
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.support import create_df, sort_rows, rows


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_piece_model())


@pytest.mark.parametrize("max_table_chunks", [0, 20, 1_000_000])
def test_edge_cases_match_sentencepiece_for_any_lookup_table_size(
    spark, processor, max_table_chunks
):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "in",
        "a",
        ");",
        "é",
        "😀",
        "梦",
        "7",
    ]
    docs = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(parts, k=n % 25))) for n in range(1_500)
    ]
    model = read_piece_model()
    result_df = decode(
        encode(
            make_documents_df(spark, docs), model, max_table_chunks=max_table_chunks
        ),
        model,
    )
    encoded = [(doc_id, text, processor.encode(text or "")) for doc_id, text in docs]
    assert rows(result_df) == sort_rows(
        (*row, processor.decode(row[2]) or "") for row in encoded
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, processor):
    id_sequences = [
        None,
        [],
        [None],
        [1, 272, None, 2],
        [0],
        [243, 162],
        [28705, 28705, 272],
    ]
    decoded_df = decode(
        create_df(spark, enumerate(id_sequences), "n long, ids array<int>"),
        read_piece_model(),
    )
    expected = [
        processor.decode([i for i in ids or [] if i is not None]) or ""
        for ids in id_sequences
    ]
    assert rows(decoded_df.drop("ids")) == list(enumerate(expected))


def test_rejects_model_with_pieces_crossing_word_boundaries(spark):
    # Patch the model so that one piece has a word-boundary marker in the middle.
    invalid_model = read_piece_model().replace("▁Device".encode(), "Dev▁ice".encode())
    with pytest.raises(ValueError, match="cross"):
        encode(make_documents_df(spark, [(1, "a")]), invalid_model)


def test_sample_documents_match_sentencepiece(spark, sample, processor):
    def summarize_encoding(text: str) -> tuple:
        ids = processor.encode(text)
        parts = ",".join(map(str, ids)), processor.decode(ids)
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        (doc_id, *summarize_encoding(text))
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    ]
    assert rows(jobs.tokenize_documents(spark, sample)) == sorted(expected)
