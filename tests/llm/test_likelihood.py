"""Test lattice scores against brute-force enumeration and evaluate the model on held-out texts."""

import math
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlace.llm import jobs
from ledgerlace.llm.lattice import Lattice, PieceTrie
from ledgerlace.llm.likelihood import Vocabulary, score_likelihood
from ledgerlace.llm.pieces import read_piece_model
from ledgerlace.sources.stores import read_table
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    read_stored_rows,
    split_on_whitespace,
)
from tests.support import sort_rows, rows

SMALL_VOCABULARY = Vocabulary.of(
    {b" ": -2, b"a": -1, b"b": -2, b" a": -3, b"ab": -2.5, b"bab": -4, "é".encode(): -9}
)


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if piece and word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def reference_base_scores(docs: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(lower_ascii(text)), None])
        for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()

    def score_document(doc_id: int | None, tokens: list) -> tuple:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return doc_id, is_held_out(doc_id), len(tokens), n_known, total, score

    return sort_rows(score_document(*doc) for doc in tokenized_docs)


def make_unigram_model(probabilities: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece model with the given piece probabilities as protobuf."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    normal_type, unknown_type = 1, 2
    entries = (
        serialize_piece(piece, math.log(prob), normal_type)
        for piece, prob in probabilities.items()
    )
    return b"".join([serialize_piece("<unk>", 0, unknown_type), *entries])


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"abab", b"bababab", "aéb".encode(), b"?"]
    word_counts = np.array([3, 1, 2, 1, 5])
    marginals = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in zip(words, word_counts):
        paths = [
            (path, math.exp(SMALL_VOCABULARY.log_probs[path].sum()))
            for path in segmentations(b" " + word)
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / marginals[-1])
    lattice = Lattice(pa.array(words), PieceTrie.of(SMALL_VOCABULARY.pieces))
    assert lattice.log_marginals(SMALL_VOCABULARY.log_probs) == pytest.approx(
        np.log(marginals)
    )
    assert lattice.expected_counts(
        SMALL_VOCABULARY.log_probs, word_counts
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("max_frequent_words", [0, 500])
def test_edge_case_scores_match_reference_without_em(spark, max_frequent_words):
    scores = dict(zip(*SMALL_VOCABULARY))

    @cache
    def log_marginal(word: str) -> float:
        word_bytes = b" " + word.encode()
        log_alpha = [0.0]
        for stop in range(1, len(word_bytes) + 1):
            starts = [
                start
                for start in range(max(0, stop - 3), stop)
                if word_bytes[start:stop] in scores
            ]
            log_alpha.append(
                np.logaddexp.reduce(
                    [log_alpha[i] + scores[word_bytes[i:stop]] for i in starts]
                )
            )
        return log_alpha[-1]

    docs = make_edge_case_documents()
    scored_df = score_likelihood(
        make_documents_df(spark, docs),
        SMALL_VOCABULARY,
        F.col("doc_id") > 10,
        0,
        max_frequent_words,
    )
    assert_close(
        rows(scored_df.drop("score")),
        reference_base_scores(docs, lambda doc_id: (doc_id or 0) > 10),
    )
    log_probs = [
        (
            i,
            scores[b""]
            + sum(map(log_marginal, split_on_whitespace(lower_ascii(text)))),
        )
        for i, text in docs
    ]
    assert_close(
        rows(scored_df.select("doc_id", "score")),
        sort_rows((i, log_prob / math.log(10)) for i, log_prob in log_probs),
    )


def test_piece_scores_are_unchanged_without_training_data(spark):
    scored_df = score_likelihood(
        make_documents_df(spark, [(1, None)]), SMALL_VOCABULARY, F.lit(True)
    )
    assert_close(
        rows(scored_df),
        [(1, True, 1, 0, 0, 0.0, SMALL_VOCABULARY.log_probs[0] / math.log(10))],
    )


def test_fitting_improves_held_out_likelihood_on_sample_documents(spark, sample):
    scored_df = jobs.rate_likelihood(spark, sample)
    docs = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = reference_base_scores(
        docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_close(rows(scored_df.drop("score")), expected)

    held_out_scores_df = scored_df.filter("held_out")
    held_out_docs_df = read_table(spark, sample, "documents").join(
        held_out_scores_df, "doc_id", "left_semi"
    )
    unfitted_scores_df = score_likelihood(
        held_out_docs_df,
        Vocabulary.from_sentencepiece(read_piece_model()),
        F.lit(True),
        0,
    )
    before, after = (
        df.agg(F.sum("score")).first()[0]
        for df in (unfitted_scores_df, held_out_scores_df)
    )
    assert before < 1.3 * after < 0


def test_unigram_scores_match_sum_over_sentencepiece_segmentations(spark):
    min_prob = 1e-12
    piece_probs = {
        "▁": 0.2,
        "a": 0.3,
        "b": 0.1,
        "▁a": 0.15,
        "ab": 0.15,
        "bab": 0.1,
        "z": min_prob,
    }
    model = make_unigram_model(piece_probs)
    processor = SentencePieceProcessor(model_proto=model)

    def log10_marginal(text: str) -> float:
        nbest = processor.nbest_encode_as_pieces(text, 512)
        return math.log10(
            min_prob * sum(math.prod(map(piece_probs.get, pieces)) for pieces in nbest)
        )

    docs = list(enumerate(["a", "abab", "bab ab abba"]))
    vocabulary = Vocabulary.from_sentencepiece(model)
    scored_df = score_likelihood(
        make_documents_df(spark, docs), vocabulary, F.lit(False), em_steps=0
    )
    assert dict(rows(scored_df.select("doc_id", "score"))) == pytest.approx(
        {n: log10_marginal(text) for n, text in docs}
    )
