"""SentencePiece encoding via a lookup table of distinct chunks, plus decoding.

SentencePiece replaces spaces with word boundary markers and prepends one to the text. A chunk is a
word together with its leading markers. As long as no piece crosses from a word into the following
marker, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk is therefore
tokenized once, and its ids are mapped back to every position where it occurs.

Spark counts the chunks in the corpus and tokenizes the most frequent ones into a size-limited
broadcast table. Each task tokenizes the distinct rare chunks of its current texts locally: shuffling
those would cost more than tokenizing them, and would require shuffling the texts as well.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlace.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_slices,
    iter_slices,
    to_utf8_bytes,
)
from ledgerlace.llm.rows import with_struct_fields
from ledgerlace.llm.words import MAX_FREQUENT_WORDS, Occurrences, select_frequent_words
from ledgerlace.plans.checkpoints import checkpoint_scope, materialize

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(
    docs: DataFrame,
    model: bytes,
    with_decoded: bool = False,
    max_table_chunks: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Add ``ids``, the exact SentencePiece token ids of each ``text``, without BOS or EOS tokens.

    Null or empty text produces no ids. ``with_decoded`` also adds the ``decoded`` column of
    :func:`decode` in the same pass. ``max_table_chunks`` limits the size of the broadcast lookup table
    and only affects performance. Raises ``ValueError`` if the model normalizes text or has pieces
    that cross word boundaries.
    """
    _require_no_cross_word_pieces(SentencePieceProcessor(model_proto=model))
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _build_chunk_lookup(docs, model, max_table_chunks)
    )
    result_type = pa.struct(
        {"ids": _TOKEN_IDS_TYPE} | ({"decoded": pa.string()} if with_decoded else {})
    )

    def encode_slices(slices: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for texts in slices:
            ids = _assemble_token_ids(
                _split_chunks(texts), len(texts), broadcast_lookup.value, processor
            )
            arrays = [ids, _decode(ids, processor)] if with_decoded else [ids]
            yield pa.StructArray.from_arrays(arrays, fields=list(result_type))

    return with_struct_fields(docs, map_slices("text", encode_slices, result_type))


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the SentencePiece decoding of ``ids``. Null or empty ids produce no text."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield _decode(ids, processor)

    decoded = F.arrow_udf(decode_batches, "string")(F.array_compact("ids"))
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def _require_no_cross_word_pieces(processor: SentencePieceProcessor) -> None:
    probe = " A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\n "
    if processor.normalize(probe) != WORD_BOUNDARY_MARKER + probe.replace(
        " ", WORD_BOUNDARY_MARKER
    ):
        raise ValueError(
            "The model must leave text as it is, but for marking spaces and the start."
        )
    pieces = processor.id_to_piece(list(range(len(processor))))
    if any(
        re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        for piece in pieces
    ):
        raise ValueError("The model has pieces that cross from one word into the next.")


def _build_chunk_lookup(docs: DataFrame, model: bytes, limit: int) -> pa.Table:
    """Build a ``(word, ids)`` lookup table for up to ``limit`` of the most frequent repeated chunks."""

    def encode_chunk_slices(slices: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for chunks in slices:
            yield _encode_chunks(chunks, processor)

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        _count_chunks, "word binary, n long"
    )
    with checkpoint_scope():
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
        )
        lookup = select_frequent_words(counts, limit).select(
            "word",
            map_slices("word", encode_chunk_slices, _TOKEN_IDS_TYPE).alias("ids"),
        )
        return lookup.toArrow().combine_chunks()


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            chunks = _split_chunks(batch["text"][row_slice])
            yield pa.record_batch(
                [chunks.distinct, np.bincount(chunks.numbers)], ["word", "n"]
            )


def _split_chunks(texts: pa.BinaryArray) -> Occurrences:
    """Split texts into chunks, representing markers as spaces. Empty text yields no marker or chunk."""
    data, offsets = flatten_bytes(
        pc.replace_substring(texts, WORD_BOUNDARY_MARKER.encode(), b" ")
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[nonempty_rows], ord(" "))
    text_starts = offsets[nonempty_rows] + np.arange(len(nonempty_rows))
    is_marker = data == ord(" ")
    is_chunk_start = is_marker & ~np.roll(is_marker, 1)
    is_chunk_start[text_starts] = True
    chunk_starts = np.flatnonzero(is_chunk_start)
    chunks_per_text = np.diff(
        np.searchsorted(chunk_starts, text_starts), append=len(chunk_starts)
    )
    return Occurrences.of(
        unflatten_bytes(data, np.append(chunk_starts, len(data))),
        np.repeat(nonempty_rows, chunks_per_text),
    )


def _encode_chunks(
    chunks: pa.BinaryArray, processor: SentencePieceProcessor
) -> pa.ListArray:
    """Tokenize each chunk. The processor restores the stripped leading marker, except on empty input."""
    marker_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]
    stripped_chunks = pc.binary_slice(chunks, 1, 2**31).view(pa.string()).to_pylist()
    return pa.array(
        [ids or marker_ids for ids in processor.encode(stripped_chunks, num_threads=1)],
        _TOKEN_IDS_TYPE,
    )


def _assemble_token_ids(
    chunks: Occurrences,
    n_texts: int,
    lookup: pa.Table,
    processor: SentencePieceProcessor,
) -> pa.ListArray:
    """Concatenate the token ids of each text's chunks, tokenizing any chunks missing from ``lookup``."""
    lookup_indices = (
        pc.index_in(chunks.distinct, lookup["word"]).fill_null(-1).to_numpy().copy()
    )
    is_missing = lookup_indices < 0
    lookup_indices[is_missing] = lookup.num_rows + np.arange(is_missing.sum())
    ids_by_chunk = pa.concat_arrays(
        [
            *lookup["ids"].chunks,
            _encode_chunks(chunks.distinct.filter(is_missing), processor),
        ]
    )
    ids_by_position = ids_by_chunk.take(lookup_indices[chunks.numbers])
    offsets = ids_by_position.offsets.take(
        np.searchsorted(chunks.rows, np.arange(n_texts + 1))
    )
    return pa.ListArray.from_arrays(offsets, ids_by_position.values)


def _decode(ids: pa.ListArray, processor: SentencePieceProcessor) -> pa.StringArray:
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_pylist()
    texts = [
        processor.decode(values[start:stop].tolist())
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.array([text or "" for text in texts], pa.string())
