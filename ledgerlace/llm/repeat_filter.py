"""Detect candidate duplicate hashes with two Bloom filters, without shuffling the input rows.

The seen-once filter holds the bits set at least once, and the seen-twice filter holds those set at
least twice. A duplicate hash sets all its bits twice, so the seen-twice filter has no false negatives.
Per-task filters are merged by the same rule. Each hash sets one bit in each 16-bit quarter of a
single 64-bit word.

The filters grow with the data, but no machine holds them in full: each task stores only its nonzero
words, and these are merged by segment. Only the seen-twice filter is broadcast, after being folded
with bitwise OR to a size proportional to the number of duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import checkpoint

HASHES_PER_WORD = 2
MAX_FILTER_BYTES = 64 * 1024**2
# Use enough segments to distribute across all tasks, each small enough to fit in a task's memory.
MIN_SEGMENTS = 4_096
MAX_SEGMENT_WORDS = 1 << 20

_QUARTER_SHIFTS = (0, 16, 32, 48)
_SEGMENTS_SCHEMA = (
    "segment long, words array<long>, once array<long>, twice array<long>"
)


def find_duplicate_candidates(
    df: DataFrame,
    hash_column: Column,
    n_rows: int,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return all rows with a duplicate 64-bit hash, plus a few false positives per thousand other rows.

    ``df`` has ``n_rows`` rows and is scanned twice. The broadcast filter takes about four bytes per
    distinct duplicate hash, capped at ``max_filter_bytes``. Reaching the cap increases the false
    positive rate but never causes false negatives.
    """
    n_words = n_rows // HASHES_PER_WORD + 1
    partial_filters = df.select(hash_column.alias("hash")).mapInArrow(
        partial(_build_partial_filters, n_words=n_words), _SEGMENTS_SCHEMA
    )
    seen_twice = checkpoint(
        partial_filters.repartition("segment").mapInArrow(
            _merge_partial_filters, "word long, bits long"
        )
    )

    folded_filter = np.zeros(
        min(seen_twice.count // HASHES_PER_WORD + 1, max_filter_bytes // 8), np.int64
    )
    word_indices, bits = (
        seen_twice.rows.groupBy(F.col("word") % len(folded_filter))
        .agg(F.bit_or("bits"))
        .toArrow()
        .columns
    )
    folded_filter[word_indices.to_numpy()] = bits.to_numpy()
    seen_twice.release()
    broadcast_filter = df.sparkSession.sparkContext.broadcast(folded_filter)

    def is_candidate(hashes: pa.Array) -> pa.Array:
        probes = _Filters.of(hashes.to_numpy(), n_words)
        return pa.array(
            broadcast_filter.value[probes.words % len(broadcast_filter.value)]
            & probes.once
            == probes.once
        )

    return df.filter(F.arrow_udf(is_candidate, "boolean")(hash_column))


class _Filters(NamedTuple):
    """A sparse pair of Bloom filters: the bits seen ``once`` and ``twice`` at each index in ``words``."""

    words: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, n_words: int) -> "_Filters":
        """Build one entry per hash. Its low 16 bits select one bit per quarter; the rest select the word."""
        bits = sum(
            1 << shift + (hashes >> shift // 4 & 15) for shift in _QUARTER_SHIFTS
        )
        return cls((hashes >> 16) % n_words, bits, np.zeros_like(bits))

    @classmethod
    def merged(cls, partial_filters: Iterable["_Filters"]) -> "_Filters":
        """Merge into one entry per word, buffering new entries until they outnumber the merged ones."""
        buffer = [cls(*np.zeros((3, 0), np.int64))]
        for partial_filter in partial_filters:
            buffer.append(partial_filter)
            if sum(len(filters.words) for filters in buffer) > 2 * len(buffer[0].words):
                buffer = [cls._combined(buffer)]
        return cls._combined(buffer)

    @classmethod
    def _combined(cls, partial_filters: list["_Filters"]) -> "_Filters":
        entries = np.concatenate(partial_filters, axis=1)
        word_indices, seen_once, seen_twice = entries[:, np.argsort(entries[0])]
        starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        seen_twice |= seen_once & _exclusive_prefix_or(word_indices, seen_once)
        return cls(
            word_indices[starts],
            np.bitwise_or.reduceat(seen_once, starts),
            np.bitwise_or.reduceat(seen_twice, starts),
        )


def _exclusive_prefix_or(word_indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each entry, OR the ``bits`` of earlier entries for its word. ``word_indices`` must be sorted."""
    prefix_or = np.zeros_like(bits)
    prefix_or[1:] = np.where(word_indices[1:] == word_indices[:-1], bits[:-1], 0)
    stride = 1
    while (is_same_word := word_indices[stride:] == word_indices[:-stride]).any():
        prefix_or[stride:] |= np.where(is_same_word, prefix_or[:-stride], 0)
        stride *= 2
    return prefix_or


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Build the filters for one partition, emitting one row per non-empty segment."""
    filters = _Filters.merged(
        _Filters.of(batch["hash"].to_numpy(), n_words) for batch in batches
    )
    words_per_segment = min(n_words // MIN_SEGMENTS + 1, MAX_SEGMENT_WORDS)
    segments, starts = np.unique(filters.words // words_per_segment, return_index=True)
    list_arrays = [
        pa.ListArray.from_arrays(np.append(starts, len(values)), values)
        for values in filters
    ]
    yield pa.record_batch([segments, *list_arrays], ["segment", *_Filters._fields])


def _merge_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial filters and emit the seen-twice words, dropping those that no hash can match."""
    partial_filters = (
        _Filters(*(batch[name].flatten().to_numpy() for name in _Filters._fields))
        for batch in batches
    )
    word_indices, _, seen_twice = _Filters.merged(partial_filters)
    can_match = np.all(
        [seen_twice >> shift & 0xFFFF for shift in _QUARTER_SHIFTS], axis=0
    )
    yield pa.record_batch(
        [word_indices[can_match], seen_twice[can_match]], ["word", "bits"]
    )
