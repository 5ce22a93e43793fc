"""Score documents by their likelihood under a unigram model of subword pieces.

The model samples pieces independently until it emits the end token. A text's probability is the sum
over all its segmentations. No piece spans two words, so that sum factorises into a product over
words, and the lattice of each distinct word in the corpus is evaluated only once.

Words are split on ASCII whitespace, with A-Z lower-cased. A null text has no words.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlace.llm.batches import map_slices, iter_slices, to_utf8_bytes
from ledgerlace.llm.lattice import Lattice, PieceTrie
from ledgerlace.llm.pieces import WORD_BOUNDARY_MARKER
from ledgerlace.llm.words import (
    MAX_FREQUENT_WORDS,
    Occurrences,
    select_frequent_words,
    split_words,
)
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import skew_join

# The end of a text is counted as the empty word and encoded as the empty piece (id 0).
END_TOKEN = b""
# When fitting to a corpus, the vocabulary's initial scores act as a prior with this total pseudocount.
PRIOR_PIECES = 1_000
# A lattice uses a few hundred times as much memory as its input words.
LATTICE_BYTES = 128 * 1024

_SUM_COLUMNS = ("n_known", "log_counts", "score")
_PARTIAL_SUMS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        **dict.fromkeys(_SUM_COLUMNS, pa.float64()),
        "rare_words": pa.list_(pa.binary()),
    }
)


class Vocabulary(NamedTuple):
    """Distinct byte pieces with natural-log scores. Includes the end token (first) and every single byte."""

    pieces: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Normalise log ``scores``. The end token and single bytes default to the lowest score."""
        fallbacks = [END_TOKEN, *(bytes([byte]) for byte in range(256))]
        all_scores = (
            dict.fromkeys(fallbacks, min(scores.values(), default=0.0)) | scores
        )
        log_weights = np.array(list(all_scores.values()), float)
        return cls(list(all_scores), log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "Vocabulary":
        """Build a vocabulary from the non-special pieces of a SentencePiece model.

        A unigram model's scores are log probabilities. A BPE model has integer merge ranks
        instead, which are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = processor.get_score(ids)
        if all(score.is_integer() for score in scores):
            scores = [-math.log(rank) for rank in range(1, len(ids) + 1)]
        pieces = (
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece in processor.id_to_piece(ids)
        )
        return cls.of(dict(zip(pieces, scores)))


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_steps: int = 2,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, then score every row.

    The set of pieces is fixed. Their scores are fitted to the training texts with ``em_steps`` of
    expectation maximisation, and are unchanged with 0 steps or no training texts. A text's tokens
    are its words plus the end token, and duplicate rows each count. The result has ``doc_id``,
    ``held_out`` (null is treated as false) and the following columns:

    - ``score`` is the log10 of the text's marginal probability;
    - ``n_tokens`` is its token count, and ``n_known`` counts its tokens seen in training;
    - ``base_score`` is its log10 probability under a word-level unigram model with add-one smoothing
      and a single bucket for unknown tokens, and ``train_tokens`` is the training token count.

    Texts are not shuffled. The ``max_frequent_words`` most frequent words are broadcast for map-side
    lookup, so only rare words need a join. This setting does not affect the results.
    """
    texts = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    partial_counts = texts.select(
        to_utf8_bytes("text").alias("text"), "held_out"
    ).mapInArrow(_count_tokens, "word binary, n long, n_train long")
    counts = checkpoint(
        partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("n_train").alias("n_train")
        ),
        F.coalesce(F.sum("n_train"), F.lit(0)).alias("tokens"),
        F.count_if(F.col("n_train") > 0).alias("distinct_tokens"),
    )
    trie = PieceTrie.of(vocabulary.pieces)
    log_probs = _fit_scores(
        counts.rows.filter("n_train > 0"), trie, vocabulary.log_probs, em_steps
    )
    sums = _sum_by_row(
        texts, _score_words(counts.rows, trie, log_probs), max_frequent_words
    )
    counts.release()

    log_total = math.log10(
        counts.measured["tokens"] + counts.measured["distinct_tokens"] + 1
    )
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(counts.measured["tokens"]).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _tokenize(texts: pa.BinaryArray) -> Occurrences:
    """Return the lower-cased words of all texts, followed by one end token per text."""
    words = split_words(pc.ascii_lower(texts.view(pa.string())))
    return Occurrences(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.append(words.numbers, np.full(len(texts), len(words.distinct))),
        np.append(words.rows, np.arange(len(texts))),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for rows in iter_slices(batch["text"]):
            tokens = _tokenize(batch["text"][rows])
            n = np.bincount(tokens.numbers)
            n_train = np.bincount(
                tokens.numbers[is_training[rows][tokens.rows]], minlength=len(n)
            )
            yield pa.record_batch(
                [tokens.distinct, n, n_train], ["word", "n", "n_train"]
            )


def _fit_scores(
    train_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray, em_steps: int
) -> np.ndarray:
    """Re-estimate piece scores from ``train_counts (word, n_train)``. Each task emits one count per piece."""
    prior = PRIOR_PIECES * np.exp(log_probs)
    for _ in range(em_steps):
        e_step = partial(_expected_piece_counts, trie=trie, log_probs=log_probs)
        expected_counts = train_counts.select("word", "n_train").mapInArrow(
            e_step, "piece long, n double"
        )
        totals = expected_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = prior + np.bincount(
            totals["piece"].to_numpy(), totals["n"].to_numpy(), len(prior)
        )
        log_probs = np.log(counts / counts.sum())
    return log_probs


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(log_probs))
    for batch in batches:
        counts = batch["n_train"].to_numpy()
        is_end = _is_end_token(batch["word"])
        expected_counts[0] += counts[is_end].sum()
        word_counts = np.where(is_end, 0, counts)
        for rows in iter_slices(batch["word"], LATTICE_BYTES):
            expected_counts += Lattice(batch["word"][rows], trie).expected_counts(
                log_probs, word_counts[rows]
            )
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch([piece_ids, expected_counts[piece_ids]], ["piece", "n"])


def _is_end_token(words: pa.BinaryArray) -> np.ndarray:
    return pc.equal(words, END_TOKEN).to_numpy(zero_copy_only=False)


def _score_words(
    counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> DataFrame:
    """Return ``(word, n)`` with one occurrence's contribution to each per-document sum."""

    def compute_log_marginals(parts: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        for words in parts:
            log_marginals = Lattice(words, trie).log_marginals(log_probs)
            yield pa.array(
                np.where(_is_end_token(words), log_probs[0], log_marginals)
                / math.log(10)
            )

    return materialize(
        counts.select(
            "word",
            "n",
            F.signum("n_train").alias("n_known"),
            F.log10(F.col("n_train") + 1).alias("log_counts"),
            map_slices(
                "word", compute_log_marginals, pa.float64(), LATTICE_BYTES
            ).alias("score"),
        )
    )


def _sum_by_row(
    texts: DataFrame, word_scores: DataFrame, max_frequent_words: int
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``n_tokens`` and ``word_scores`` summed over each row's tokens."""
    lookup_table = (
        select_frequent_words(word_scores, max_frequent_words)
        .drop("n")
        .toArrow()
        .combine_chunks()
    )
    sum_frequent = partial(
        _sum_frequent_tokens,
        frequent=texts.sparkSession.sparkContext.broadcast(lookup_table),
    )
    # Materialize the row ids before they are used, so a task retry cannot change them.
    partial_sums = materialize(
        texts.withColumn(
            "sums", map_slices("text", sum_frequent, _PARTIAL_SUMS_TYPE)
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "held_out",
            F.inline(F.array("sums")),
        )
    )
    rare_scores = skew_join(
        partial_sums.select("row", F.explode("rare_words").alias("word")),
        word_scores,
        "word",
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    total_exprs = (
        f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in _SUM_COLUMNS
    )
    return partial_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "held_out", "n_tokens", *total_exprs
    )


def _sum_frequent_tokens(
    parts: Iterator[pa.BinaryArray], frequent: Broadcast
) -> Iterator[pa.Array]:
    """Yield each text's partial sums over tokens in the broadcast table, and a list of its unmatched tokens."""
    table = frequent.value
    for texts in parts:
        tokens = _tokenize(texts)
        indices = (
            pc.index_in(tokens.distinct, table["word"])
            .fill_null(-1)
            .to_numpy()[tokens.numbers]
        )
        is_frequent = indices >= 0
        rows, indices = tokens.rows[is_frequent], indices[is_frequent]
        sums = [
            np.bincount(rows, table[name].to_numpy()[indices], len(texts)).astype(float)
            for name in _SUM_COLUMNS
        ]

        rare_indices = np.flatnonzero(~is_frequent)
        rare_indices = rare_indices[
            np.argsort(tokens.rows[rare_indices], kind="stable")
        ]
        offsets = np.searchsorted(tokens.rows[rare_indices], np.arange(len(texts) + 1))
        rare_words = pa.ListArray.from_arrays(
            offsets, tokens.distinct.take(tokens.numbers[rare_indices])
        )
        fields = [np.bincount(tokens.rows), *sums, rare_words]
        yield pa.StructArray.from_arrays(fields, fields=list(_PARTIAL_SUMS_TYPE))
