"""Per-document text statistics, computed with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.llm.rows import bind_once, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts for each ``text``. All are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace;
    - ``word_chars``: code points in those words;
    - ``n_symbols``, ``n_digits``, ``n_capitals``, ``n_stops``: characters of each class;
    - ``n_non_letters``: non-letter characters in words;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 5-word window that occurs more than once.

    Requires no shuffle and runs in O(n log n) time for a text of n words.
    """
    text = text_or_empty()
    words_expr = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_statistics(words: Column, lines: Column) -> Column:
        statistics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stops": F.regexp_count(text, F.lit("[.!?]")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in statistics.items())
        )

    return with_struct_fields(
        docs,
        bind_once(
            words_expr,
            lambda words: bind_once(
                lines_expr, lambda lines: build_statistics(words, lines)
            ),
        ),
    )


def _count_repeat_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_window_text(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_words_in_repeats(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda text, start: F.struct(text.alias("text"), start.alias("start")),
        )
        n_covered_words = bind_once(
            bind_once(F.sort_array(indexed_windows), _find_repeated_window_starts),
            _count_covered_words,
        )
        # Most texts have no repeated windows, so a hash-based distinct check usually avoids the sort.
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_covered_words
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW,
        bind_once(F.transform(starts, get_window_text), count_words_in_repeats),
    ).otherwise(0)


def _find_repeated_window_starts(by_text: Column) -> Column:
    """Return the ascending start offsets of repeated windows. ``by_text`` must be sorted by window text."""

    def is_repeated(window: Column, index: Column) -> Column:
        previous_window = F.get(by_text, index - 1)
        next_window = F.get(by_text, index + 1)
        return (window["text"] == previous_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.sort_array(F.filter(by_text, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the ascending ``starts``, counting overlaps once."""

    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_non_overlapping_words),
        F.lit(0),
        lambda total, n: total + n,
    )
