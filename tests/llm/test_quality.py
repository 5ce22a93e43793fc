"""Test text statistics against a Python reference and learned rules against held-out labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlace.llm import jobs
from ledgerlace.llm.decision_lists import learn_decision_list
from ledgerlace.llm.quality import apply_quality_rules, learn_quality_rules
from ledgerlace.llm.rows import majority_labels
from ledgerlace.llm.text_statistics import with_text_statistics
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.sources.stores import read_table
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    split_on_whitespace,
)
from tests.support import create_df, sort_rows, get_physical_plan, rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(repeated_positions),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def test_edge_cases_match_reference_without_labels(spark):
    rng = random.Random(0)
    repetitive_docs = [
        (100 + n, "".join(rng.choices(["a ", "b ", "B\n"], k=n))) for n in range(60)
    ]
    boundary_docs = [
        (200 + n, f"a b c d e {generate_text(1, n)} a b c d e") for n in (39, 40)
    ]
    docs = make_edge_case_documents() + repetitive_docs + boundary_docs
    stats_df = with_text_statistics(make_documents_df(spark, docs))
    result_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, create_df(spark, [], LABELS_SCHEMA))
    )
    expected = sort_rows(reference_counts(*doc) for doc in docs)
    assert rows(result_df.select(*BASE_COLUMNS, "kept")) == [
        (*row, not row[-1]) for row in expected
    ]


def test_sample_documents_match_reference(spark, sample):
    expected = [
        reference_counts(*doc)
        for doc in read_stored_rows(sample, "documents", "doc_id", "text")
    ]
    assert rows(jobs.judge_quality(spark, sample).select(*BASE_COLUMNS)) == sorted(
        expected
    )


def test_rules_generalize_to_held_out_labels(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    labels_df = read_table(spark, sample, "labels")
    rules = learn_quality_rules(
        materialize(with_text_statistics(docs_df)), labels_df.filter("doc_id % 4 > 0")
    )
    result_df = apply_quality_rules(with_text_statistics(docs_df), rules)
    held_out_df = result_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        rows(held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.35
    plan = get_physical_plan(result_df.filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("array(regexp_extract_all") == 1
    )


@pytest.mark.parametrize("noise_percent", [0, 4])
def test_recovers_known_rules_and_prunes_noise(spark, noise_percent):
    def uniform(seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(100))

    features = {
        "x": uniform(1),
        "y": uniform(2),
        "z": uniform(3),
        "missing": F.lit(None).cast("double"),
    }
    true_label = (features["x"] > 60) & (features["y"] <= 30) | (features["z"] <= 8)
    noisy_label = true_label != (uniform(4) < noise_percent)
    decision_list = learn_decision_list(
        spark.range(6_000), features, noisy_label, F.col("id")
    )
    rule_conditions = {
        tuple(sorted(condition[:2] for condition in rule.conditions))
        for rule in decision_list.rules[:2]
    }
    assert rule_conditions == {(("x", True), ("y", False)), (("z", False),)}
    assert (
        spark.range(6_000, 9_000)
        .filter(decision_list.first_match().isNotNull() != true_label)
        .count()
        <= 30
    )


def test_threshold_is_midpoint_between_classes(spark):
    is_low_quality = F.col("id") % 4 == 0
    decision_list = learn_decision_list(
        spark.range(100),
        {"symbols": is_low_quality.cast("int")},
        is_low_quality,
        F.col("id"),
    )
    (condition,) = decision_list.rules[0].conditions
    assert condition.above and condition.threshold == pytest.approx(0.5, abs=0.02)


def test_labels_use_majority_vote_and_drop_ties(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, None),
    ]
    assert rows(
        majority_labels(create_df(spark, label_rows, LABELS_SCHEMA), "quality")
    ) == [(1, True), (4, False)]
