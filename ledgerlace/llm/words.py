"""Tokenize batches of text into words and select the most frequent words in a corpus."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Together, these limits cap the size of the word table broadcast to every executor.
MAX_FREQUENT_WORDS = 300_000
MAX_FREQUENT_WORD_BYTES = 64


class Occurrences(NamedTuple):
    """Dictionary-encoded words in order: word i is ``distinct[numbers[i]]``, from text ``rows[i]``."""

    distinct: pa.BinaryArray
    numbers: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, words: pa.BinaryArray, row_indices: np.ndarray) -> "Occurrences":
        """Build an instance by dictionary-encoding ``words``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def split_words(texts: pa.StringArray) -> Occurrences:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return Occurrences.of(
        words.filter(is_word),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def select_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of ``counts (word, n, ...)`` for the most frequent short words.

    The cutoff comes from a histogram of at most 256 frequency buckets, which avoids a global sort.
    """
    bucket_expr = F.floor(4 * F.log2("n"))
    eligible = counts.filter(
        f"n > 1 AND octet_length(word) <= {MAX_FREQUENT_WORD_BYTES}"
    )
    running_total = 0
    for bucket, n_words in sorted(
        eligible.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total > limit:
            return eligible.filter(bucket_expr > bucket)
    return eligible
