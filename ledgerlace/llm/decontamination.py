"""Detection of test set contamination in training documents using an Aho-Corasick automaton.

Text is tokenised into words (runs of digits, letters and non-ASCII characters), with A-Z
lower-cased. The automaton contains every sliding window (word n-gram) of every test item, so a single
scan of a document finds all matches. These are then mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlace.llm.batches import map_texts, to_utf8_bytes
from ledgerlace.llm.rows import unique_column_name, with_struct_fields
from ledgerlace.plans.checkpoints import checkpoint, materialize

WINDOW_WORDS = 10
# An automaton uses about 50 bytes of task memory per byte of window text.
MAX_AUTOMATON_BYTES = 4 * 1024**2

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _RANGES_TYPE,
        "spans": _RANGES_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    test_items: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``test_items (item_id, *text_columns)``.

    Each text column of an item, such as its question or answer, is split into sliding windows of
    ``window_words`` words. Shorter text yields one window; text that is null or has no words yields
    none. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the count of words inside matched windows.
    - ``contaminated``: whether any window matched.
    - ``item_ids``: the distinct IDs of matched items, as sorted strings. A shared window matches all
      of its items. An item with a null ID still produces hits but is not listed.
    - ``spans``: the matched passages as half-open code point ranges in the original text.

    Null text has zero words. Documents are not shuffled. If the windows exceed
    ``max_automaton_bytes``, they are sharded across multiple automata that run sequentially.
    """
    hits_col = unique_column_name(docs, "hits")
    hits = F.col(hits_col)
    n_hit = F.aggregate(
        hits["words"],
        F.lit(0).cast("long"),
        lambda acc, hit: acc + hit["end"] - hit["start"],
    )
    columns = {
        "n_words": hits["n_words"],
        "n_hit": n_hit,
        "contaminated": n_hit > 0,
        "item_ids": hits["item_ids"],
        "spans": hits["spans"],
    }
    shards = _broadcast_window_shards(
        test_items, text_columns, window_words, max_automaton_bytes
    )
    return _with_hits(docs, shards, hits_col).withColumns(columns).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    test_items: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, leaving other rows unchanged."""
    hits_col = unique_column_name(docs, "hits")
    shards = _broadcast_window_shards(
        test_items, text_columns, window_words, max_automaton_bytes
    )
    return (
        _with_hits(docs, shards, hits_col)
        .where(F.size(F.col(hits_col)["words"]) == 0)
        .drop(hits_col)
    )


def _broadcast_window_shards(
    test_items: DataFrame,
    text_columns: Sequence[str],
    window_words: int,
    max_bytes: int,
) -> Iterator[Broadcast]:
    """Yield the distinct ``(window, item_id)`` pairs as broadcast shards of up to about ``max_bytes``."""
    texts = test_items.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_columns)).alias("text")
    )
    window_array = map_texts(
        "text", partial(_sliding_windows, size=window_words), pa.list_(pa.string())
    )
    pairs = texts.select(F.explode(window_array).alias("window"), "item_id").distinct()
    windows = checkpoint(pairs, F.sum(F.octet_length("window")).alias("n_bytes"))
    n_shards = (windows.measured["n_bytes"] or 0) // max_bytes + 1
    for shard_id in range(n_shards):
        shard = windows.rows.where(
            f"pmod(xxhash64(window, item_id), {n_shards}) = {shard_id}"
        )
        yield test_items.sparkSession.sparkContext.broadcast(shard.toArrow())
    windows.release()


def _with_hits(
    docs: DataFrame, shards: Iterator[Broadcast], hits_col: str
) -> DataFrame:
    """Scan the documents against each shard, accumulating the hits in a new column ``hits_col``."""
    scanned_docs = docs.withColumn(
        hits_col, F.lit(None).cast(from_arrow_type(_HITS_TYPE))
    )
    for shard_id, shard in enumerate(shards):
        # Materialize between scans so that a task never holds two automata in memory.
        input_docs = materialize(scanned_docs) if shard_id else scanned_docs
        scanned_docs = with_struct_fields(
            input_docs, F.struct(_scan_shard(shard, F.col(hits_col)).alias(hits_col))
        )
    return scanned_docs


def _scan_shard(shard: Broadcast, prev_hits: Column) -> Column:
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _build_automaton(shard.value)
        for texts, hits in batches:
            results = [
                _scan_text(automaton, text.as_py(), row_hits)
                for text, row_hits in zip(texts, hits.to_pylist())
            ]
            yield pa.array(results, _HITS_TYPE)

    return F.arrow_udf(scan, from_arrow_type(_HITS_TYPE))(
        to_utf8_bytes("text"), prev_hits
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that matches align with word boundaries."""
    return b" ".join([b"", *words, b""]).decode()


def _sliding_windows(text: bytes, size: int) -> list[str]:
    words = _words(text)
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return [_join_with_padding(words[start : start + size]) for start in starts]


def _build_automaton(windows: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton that maps each window to its word count and item IDs."""
    item_ids_by_window = defaultdict(set)
    for window, item_id in zip(
        windows["window"].to_pylist(), windows["item_id"].to_pylist()
    ):
        item_ids_by_window[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            window, (window.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, prev_hits: dict | None
) -> tuple:
    """Scan one text and merge its hits with ``prev_hits`` from earlier shards."""
    words = _words(text)
    normalised = _join_with_padding(words)
    hit_ranges = (
        [(r["start"], r["end"]) for r in prev_hits["words"]] if prev_hits else []
    )
    item_id_sets = {frozenset(prev_hits["item_ids"])} if prev_hits else set()
    char_offset = word_offset = 0
    for end_index, (n_words, item_ids) in (
        automaton.iter(normalised) if len(automaton) else ()
    ):
        word_offset += normalised.count(" ", char_offset, end_index)
        char_offset = end_index
        hit_ranges.append((word_offset - n_words, word_offset))
        item_id_sets.add(item_ids)
    if not hit_ranges:
        return len(words), [], [], []
    merged_ranges = _merge_ranges(sorted(hit_ranges))
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
    spans = [
        (word_spans[start][0], word_spans[end - 1][1]) for start, end in merged_ranges
    ]
    return len(words), merged_ranges, spans, sorted(frozenset().union(*item_id_sets))


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = ranges[:1]
    for start, end in ranges[1:]:
        if start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
