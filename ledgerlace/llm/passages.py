"""Deduplicate passages using content-defined chunking with a gear hash (Xia et al., 2016).

A chunk boundary is placed before the word with the smallest gear hash in each sliding window of
words. Boundaries therefore depend only on nearby text: a passage splits into the same chunks
wherever it appears, and an insertion affects only adjacent chunks. Taking the window minimum, rather
than testing the hash against a mask, bounds the chunk length while preserving that property.

Hashes and digests are computed after normalising whitespace, so copies with different line wrapping
still match. For each digest, the first chunk in the corpus is the original and the rest are duplicates.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest, xxh32_intdigest

from ledgerlace.llm.batches import map_texts, to_utf8_bytes
from ledgerlace.llm.rows import (
    row_key,
    unique_column_name,
    with_struct_fields,
    join_findings,
)

# Each byte shifts the 32-bit gear hash by two bits, so the hash depends only on the last 16 bytes.
GEAR_SHIFT = 2
GEAR_BYTES = 32 // GEAR_SHIFT

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# UTF-8 lead bytes of Thai, Japanese and Chinese characters, among others. Each character counts as a word.
_UNSPACED_SCRIPT_LEAD_BYTES = [0xE0, *range(0xE3, 0xEA)]
_IS_UNSPACED_SCRIPT_LEAD = np.isin(np.arange(256), _UNSPACED_SCRIPT_LEAD_BYTES)
_SPACE_BEFORE_UNSPACED_SCRIPT_PATTERN = re.compile(
    b" (?=[%b])" % bytes(_UNSPACED_SCRIPT_LEAD_BYTES)
)

_CHUNKS_TYPE = pa.list_(pa.struct({"digest": pa.binary(), "number": pa.int32()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "n_removed_chars": pa.int64(), "removed_spans": _SPANS_TYPE}
)


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 20, max_chunk_words: int = 14
) -> DataFrame:
    """Remove runs of duplicate chunks with at least ``min_words`` words from each ``text``.

    Adds ``n_removed_chars`` and ``removed_spans``, half-open code point ranges in the original text.
    The first occurrence of a passage is kept, ordered by ``doc_id`` and then by position. A later copy
    is guaranteed to be removed if it has ``min_words + 2 * max_chunk_words - 1`` words after its first
    16 bytes (about 50 words in total by default). Up to one chunk may remain at either end. Matching
    ignores the type and amount of ASCII whitespace between words, and the remaining text keeps its
    whitespace. A line break right after a removed span is kept, unless the span starts a line.

    No row is dropped, even if all its text is. A null or empty text is unchanged. Rows with the same
    id and text count as one document and get the same result; other id ties are broken by a hash of
    the text. Only digests are shuffled by content, and each task emits at most one row per digest.
    """
    chunks = map_texts(
        "text",
        partial(_distinct_chunk_digests, max_words=max_chunk_words),
        _CHUNKS_TYPE,
    )
    occurrences = docs.select(row_key(), F.inline(chunks))
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(F.struct("row_key", "number")).alias("place")
    )
    originals = (
        first_occurrences.select("place.*")
        .groupBy("row_key")
        .agg(F.collect_list("number").alias("found"))
    )

    def deduplicate_batch(texts: pa.Array, original_indices: pa.Array) -> pa.Array:
        rows = zip(texts, original_indices.fill_null([]).to_numpy(zero_copy_only=False))
        results = [
            _remove_duplicate_chunks(text.as_py(), indices, min_words, max_chunk_words)
            for text, indices in rows
        ]
        return pa.array(results, _CLEANED_TYPE)

    temp_column = unique_column_name(docs, "passages")
    result = F.arrow_udf(deduplicate_batch, from_arrow_type(_CLEANED_TYPE))(
        to_utf8_bytes("text"), temp_column
    )
    cleaned = with_struct_fields(
        join_findings(docs, originals, temp_column), F.struct(result.alias(temp_column))
    )
    columns = {field: F.col(temp_column)[field] for field in _CLEANED_TYPE.names}
    return cleaned.withColumns(
        columns | {"text": F.coalesce(columns["text"], "text")}
    ).drop(temp_column)


def find_chunk_boundaries(text: bytes, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk boundaries as byte offsets and word offsets, including the text's start and end."""
    _, word_offsets = _find_normalized_chunk_boundaries(
        _normalize_whitespace(text), max_words
    )
    return _find_word_boundaries(text)[word_offsets], word_offsets


def _normalize_whitespace(text: bytes) -> bytes:
    """Leave one space after each word, except before unspaced-script characters, which always start a word."""
    return (
        text
        and _SPACE_BEFORE_UNSPACED_SCRIPT_PATTERN.sub(b"", b" ".join(text.split()))
        + b" "
    )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the byte offsets of word starts and the text's end. Leading whitespace is part of the first word."""
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE.take(data)
    starts_word = _IS_UNSPACED_SCRIPT_LEAD.take(data)
    starts_word[1:] |= is_space[:-1] & ~is_space[1:]
    starts_word[: len(text) - len(text.lstrip()) + 1] = False
    starts_word[:1] = True
    return np.append(np.flatnonzero(starts_word), len(data))


def _find_normalized_chunk_boundaries(
    normalized_text: bytes, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`find_chunk_boundaries`, but for the output of :func:`_normalize_whitespace`."""
    byte_offsets = _find_word_boundaries(normalized_text)
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[[0, -1]] = True
    if len(byte_offsets) - 1 > max_words:
        hashes = gear_hashes(np.frombuffer(normalized_text, np.uint8))
        windows = sliding_window_view(hashes[byte_offsets[1:-1] - 1], max_words)
        is_boundary[1 + np.arange(len(windows)) + windows.argmin(axis=1)] = True
    word_offsets = np.flatnonzero(is_boundary)
    return byte_offsets[word_offsets], word_offsets


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + gear[byte]`` at each byte, doubling the window on each pass."""
    hashes = _GEAR_TABLE.take(data)
    window_bytes = 1
    while window_bytes < GEAR_BYTES:
        hashes[window_bytes:] += hashes[:-window_bytes] << GEAR_SHIFT * window_bytes
        window_bytes *= 2
    return hashes


def _distinct_chunk_digests(text: bytes, max_words: int) -> list[tuple[bytes, int]]:
    """Return each distinct chunk digest in a text with the index of its first chunk.

    A digest also covers the preceding bytes that determined the chunk's start, so that short chunks
    of common words do not match by chance.
    """
    normalized_text = _normalize_whitespace(text)
    byte_offsets = _find_normalized_chunk_boundaries(normalized_text, max_words)[
        0
    ].tolist()
    first_index_by_digest: dict[bytes, int] = {}
    for i, (start, stop) in enumerate(zip(byte_offsets, byte_offsets[1:])):
        first_index_by_digest.setdefault(
            xxh3_128_digest(normalized_text[max(0, start - GEAR_BYTES) : stop]), i
        )
    return list(first_index_by_digest.items())


def _remove_duplicate_chunks(
    text: bytes, original_indices: np.ndarray, min_words: int, max_words: int
) -> tuple:
    """Remove long runs of chunks not in ``original_indices``. The returned text is null if nothing is removed."""
    byte_offsets, word_offsets = find_chunk_boundaries(text, max_words)
    is_duplicate = np.ones(len(byte_offsets) - 1, bool)
    is_duplicate[original_indices] = False
    runs = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
        -1, 2
    )
    long_runs = runs[word_offsets[runs[:, 1]] - word_offsets[runs[:, 0]] >= min_words]
    if not len(long_runs):
        return None, 0, []
    spans = [
        (start, _find_removal_end(text, start, stop))
        for start, stop in byte_offsets[long_runs].tolist()
    ]
    split_offsets = [0, *(offset for span in spans for offset in span), len(text)]
    segments = [
        text[start:stop].decode()
        for start, stop in zip(split_offsets, split_offsets[1:])
    ]
    segment_ends = np.cumsum([len(segment) for segment in segments]).tolist()
    return (
        "".join(segments[::2]),
        sum(map(len, segments[1::2])),
        list(zip(segment_ends[::2], segment_ends[1::2])),
    )


def _find_removal_end(text: bytes, start: int, stop: int) -> int:
    """Return a removed span's end, including trailing whitespace unless it ends a line begun before the span."""
    last_word_end = start + len(text[start:stop].rstrip())
    starts_line = text[start - 1 : start] in (b"", b"\n")
    return (
        last_word_end if not starts_line and b"\n" in text[last_word_end:stop] else stop
    )
