"""Test the toxicity model on held-out labels and unseen spellings. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlace.llm import jobs, toxicity
from ledgerlace.llm.subwords import N_BUCKETS, NgramBags
from ledgerlace.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    is_held_out,
    score_toxicity,
)
from ledgerlace.sources.stores import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, sort_rows, rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_comment(seed: int, insult: str = "") -> str:
    return f"{generate_text(seed, 15)} {insult} {generate_text(-seed - 1_000, 15)} {insult}"


@pytest.fixture(scope="module")
def examples(spark):
    insults = ["", "", "", "Blockhead!", "nincompoop,"]
    docs_df = make_documents_df(
        spark, [(n, make_comment(n, insults[n % 5])) for n in range(300)]
    )
    label_rows = [
        *((n, int(n % 5 > 2)) for n in range(300)),
        (None, 1),
        (0, None),
        (999, 1),
    ]
    return docs_df, create_df(spark, label_rows, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_model_generalizes_to_unseen_misspellings(spark, model):
    expected_labels = {
        "blockheaad": 1,
        "BLOCKHEADS": 1,
        "nincompooop": 1,
        "nnincompoop": 1,
        "friend": 0,
        "": 0,
    }
    docs_df = make_documents_df(
        spark,
        [(n, make_comment(500 + n, word)) for n, word in enumerate(expected_labels)],
    )
    predictions_df = score_toxicity(docs_df, model).select("doc_id", "predicted")
    assert rows(predictions_df) == list(enumerate(expected_labels.values()))


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs = make_edge_case_documents()
    scored_rows = score_toxicity(make_documents_df(spark, docs), model).collect()
    assert len(scored_rows) == len(docs) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    with_toxic_df = make_documents_df(
        spark, [*docs, (None, make_comment(7, "blockhead"))]
    )
    assert rows(drop_toxic(with_toxic_df, model)) == sort_rows(docs)


def test_long_text_score_is_independent_of_insult_position(spark, model):
    filler = generate_text(1, 300_000)
    insults = " blockhead " * 30_000
    docs_df = make_documents_df(spark, [(1, filler + insults), (2, insults + filler)])
    suffix_score, prefix_score = (
        row.score for row in score_toxicity(docs_df, model).collect()
    )
    assert suffix_score == pytest.approx(prefix_score) and suffix_score > 0.5


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_prediction_is_constant_for_empty_or_single_class_labels(
    spark, examples, labels, predicted
):
    docs_df, _ = examples
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert rows(scored_df.select("predicted").distinct()) == [(predicted,)]


def test_training_sample_respects_limits_regardless_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "fit_subword_model", lambda x, y, _: (x.to_pylist(), list(y))
    )
    docs_df, labels_df = examples
    texts, classes = fit_toxicity(docs_df, labels_df, max_examples=40)
    assert classes == [False] * 20 + [True] * 20
    assert (
        fit_toxicity(docs_df.union(docs_df).repartition(5), labels_df, max_examples=40)[
            0
        ]
        == texts
    )
    assert (
        0 < sum(map(len, fit_toxicity(docs_df, labels_df, max_bytes=2_000)[0])) <= 2_000
    )


def test_ngram_bag_shares_average_and_spread_are_consistent():
    bags = NgramBags(pa.array([(text or "").encode() for text in EDGE_CASE_TEXTS]))
    rng = np.random.default_rng(0)
    bucket_values = rng.normal(size=N_BUCKETS)
    text_values = rng.normal(size=bags.n_texts)
    text_indices, buckets, weights = bags.shares(np.arange(N_BUCKETS))
    assert bags.average(bucket_values) == pytest.approx(
        np.bincount(text_indices, weights * bucket_values[buckets])
    )
    bags.spread(text_values, bucket_totals := np.zeros(N_BUCKETS))
    assert bags.average(bucket_values) @ text_values == pytest.approx(
        bucket_totals @ bucket_values
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scored_rows = rows(jobs.rate_toxicity(spark, sample))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scored_rows
    )
    true_labels = dict(read_stored_rows(sample, "labels", "doc_id", "toxic"))
    outcomes = np.array(
        [
            (true_labels[i], predicted)
            for i, held_out, _, predicted in scored_rows
            if held_out and i in true_labels
        ]
    )
    assert (
        outcomes[outcomes[:, 0] == 1, 1].mean() >= 0.7
        and outcomes[outcomes[:, 0] == 0, 1].mean() <= 0.05
    )

    labels_df = read_table(spark, sample, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert rows(jobs.rate_toxicity(spark, str(tmp_path))) == scored_rows
