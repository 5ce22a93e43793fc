"""Tests that evaluate models against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlace.errors import NotConvergedError
from ledgerlace.jobs import learning
from ledgerlace.models import addresses, change, coinjoins, merges, segments
from ledgerlace.models.behaviour import Behaviour
from ledgerlace.operators.owners import Ownership, cluster_totals
from ledgerlace.sources.stores import read_table
from ledgerlace.sources.tables import read_ledger
from tests.support import (
    connect_duckdb,
    make_ledger_tables,
    rows,
    make_tx,
    write_tables,
)


def get_latest_labels(
    source: str, table: str, key_col: str, label_col: str, label_id_col: str
) -> dict:
    """Map each key to its latest (label, label ID), omitting keys whose latest label is null."""
    records = (
        connect_duckdb(source)
        .sql(f"SELECT {key_col}, {label_col}, {label_id_col} FROM {table} ORDER BY 3")
        .fetchall()
    )
    labels = {row[0]: row[1:] for row in records}
    return {key: entry for key, entry in labels.items() if entry[0] is not None}


def read_report(spark, folder, job: str):
    return spark.read.parquet(str(folder / f"{job}_report.parquet")).first()


def test_address_classifier_beats_majority_class_baseline(spark, sample, tmp_path):
    tags = get_latest_labels(sample, "address_tags", "address", "category", "tag_id")
    predictions = rows(learning.classify_addresses(spark, sample, str(tmp_path)))
    for address, role, _ in predictions:
        assert role == (
            "unlabelled"
            if address not in tags
            else "train" if tags[address][1] % 5 else "test"
        )
    held_out = [
        (tags[address][0], pred)
        for address, role, pred in predictions
        if role == "test"
    ]
    accuracy = np.mean([label == pred for label, pred in held_out])
    baseline_accuracy = max(Counter(label for label, _ in held_out).values()) / len(
        held_out
    )
    assert accuracy >= baseline_accuracy + 0.35
    assert read_report(spark, tmp_path, "classify_addresses") == (
        len(held_out),
        pytest.approx(accuracy),
    )


def test_coinjoin_classifier_meets_precision_and_recall_thresholds(
    spark, samples, tmp_path
):
    source = str(samples / "sf0.1")
    labels = get_latest_labels(source, "tx_reviews", "txid", "is_coinjoin", "review_id")
    predictions = rows(learning.classify_coinjoins(spark, source, str(tmp_path)))
    assert all(
        0 <= score <= 1 and pred == (score >= 0.5) for _, _, score, pred in predictions
    )
    confusion = Counter(
        (labels[txid][0], pred) for txid, role, _, pred in predictions if role == "test"
    )
    precision = confusion[True, True] / (confusion[True, True] + confusion[False, True])
    recall = confusion[True, True] / (confusion[True, True] + confusion[True, False])
    assert min(precision, recall) >= 0.8
    assert read_report(spark, tmp_path, "classify_coinjoins")[1:] == pytest.approx(
        (precision, recall)
    )


def test_change_output_prediction_meets_accuracy_threshold(spark, sample):
    labels = get_latest_labels(sample, "tx_reviews", "txid", "change_n", "review_id")
    predictions = rows(learning.predict_change_output(spark, sample))
    is_correct = [
        labels[txid][0] == n for txid, role, n in predictions if role == "test"
    ]
    assert len(is_correct) >= 30 and np.mean(is_correct) >= 0.85


@pytest.fixture(scope="module")
def behaviour(spark, awkward) -> Behaviour:
    return Behaviour(read_ledger(spark, awkward))


@pytest.mark.parametrize(
    "model, table, label, altered",
    [
        (addresses.classify_addresses, "address_tags", "category", "'leaked'"),
        (coinjoins.classify_coinjoins, "tx_reviews", "is_coinjoin", "NOT is_coinjoin"),
        (change.predict_change, "tx_reviews", "change_n", "1 - change_n"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, behaviour, model, table, label, altered
):
    labels = read_table(spark, awkward, table)
    altered_labels = labels.withColumn(
        label, F.expr(f"if({labels.columns[0]} % 5 = 0, {altered}, {label})")
    )
    before, after = (
        rows(model(behaviour, input_labels).drop("role", "label", label))
        for input_labels in (labels, altered_labels.repartition(3))
    )
    assert before == after


def test_single_class_training_data_yields_zero_scores(spark, awkward, behaviour):
    reviews = read_table(spark, awkward, "tx_reviews").where("is_coinjoin")
    assert rows(
        coinjoins.classify_coinjoins(behaviour, reviews).select("score").distinct()
    ) == [(0,)]


def test_segments_explain_most_of_the_variance(spark, sample):
    totals = cluster_totals(Ownership(read_ledger(spark, sample)))
    segmented = totals.join(
        segments.segment_clusters(totals), ["component", "n_addresses"]
    ).toPandas()
    features = np.log1p(segmented[list(segments.FEATURE_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(segmented.segment).transform("mean")
    ) ** 2
    assert squared_errors.to_numpy().mean() <= 0.25
    assert set(segmented.segment) <= set(range(8))
    assert (
        segmented.groupby(list(segments.FEATURE_COLUMNS)).segment.nunique().max() == 1
    )


def test_anomaly_scores_are_relative_to_sender_history(spark, tmp_path):
    txs = []
    for sender, typical_amount in [("small", 1_000), ("large", 10**9)]:
        for day in range(30):
            txid = f"{sender}{day}"
            amount = 10**9 if txid == "small20" else typical_amount + day
            time = 86_400 * day + 3_600 * (23 if txid == "large10" else 11)
            txs.append(make_tx(f"to-{txid}", pays=[(sender, amount)], time=time - 600))
            txs.append(
                make_tx(txid, f"to-{txid}:0", [("shop", amount - 100)], time=time)
            )
    scored = learning.score_unusual_transactions(
        spark, write_tables(tmp_path, **make_ledger_tables(*txs))
    )
    assert sorted(row.rank for row in scored.collect()) == list(range(1, 61))
    top_anomalies = scored.where("rank <= 2").select("txid", "reason")
    assert rows(top_anomalies) == [("large10", "time_of_day"), ("small20", "amount")]


def test_anomaly_scores_meet_auc_threshold_on_audit_labels(spark, samples):
    source = str(samples / "sf0.1")
    audits = read_table(spark, source, "tx_audits").dropna()
    audited = (
        learning.score_unusual_transactions(spark, source)
        .join(audits, "txid")
        .toPandas()
    )
    unusual, normal = (
        audited.score[audited.is_unusual == label].to_numpy() for label in (True, False)
    )
    assert np.mean(unusual[:, None] > normal) >= 0.7


@pytest.mark.parametrize(
    "tags_in_fit", ["false", "xxhash64(component) % 2 = 0"], ids=["prior", "fitted"]
)
def test_merge_suggestions_meet_precision_threshold_on_held_out_tags(
    spark, samples, tags_in_fit
):
    source = str(samples / "sf0.1")
    ledger = read_ledger(spark, source)
    tags = read_table(spark, source, "address_tags")
    ownership = Ownership(ledger)
    tagged = tags.dropna().join(
        ownership.clusters.toDF("address", "component"), "address"
    )
    entities = dict(
        tagged.groupBy("component").agg(F.collect_set(F.lower("entity"))).collect()
    )
    train_tags = tagged.where(tags_in_fit)
    train_ids = {component for (component,) in rows(train_tags.select("component"))}

    suggested = rows(
        merges.suggest_merges(
            Behaviour(ledger), ownership, train_tags.drop("component")
        )
    )
    assert all(a < b and 0.5 <= score <= 1 for a, b, score, *_ in suggested)
    test_pairs = [
        (a, b)
        for a, b, *_ in suggested
        if {a, b} <= entities.keys() and not {a, b} <= train_ids
    ]
    assert len(test_pairs) >= 20
    assert (
        np.mean([bool(set(entities[a]) & set(entities[b])) for a, b in test_pairs])
        >= 0.7
    )


def test_non_consecutive_payers_with_shared_payees_are_merge_candidates(
    spark, tmp_path
):
    txs = []
    for shop in range(5):
        for i, payer in enumerate(["A", f"other{shop}", "B"]):
            txid = f"{payer}-{shop}"
            txs.append(make_tx(f"to-{txid}", pays=[payer]))
            txs.append(
                make_tx(
                    txid,
                    f"to-{txid}:0",
                    [f"shop{shop}", f"change-{txid}"],
                    time=10 * shop + i,
                )
            )
    tags = [
        {"tag_id": n, "address": address, "entity": "One"}
        for n, address in enumerate("AB")
    ]
    source = write_tables(tmp_path, **make_ledger_tables(*txs), address_tags=tags)
    candidates = learning.suggest_cluster_merges(spark, source, min_score=0)
    assert rows(candidates.select("component_a", "component_b", "n_shared_payees")) == [
        ("A", "B", 5)
    ]


def test_segmentation_raises_when_unexplained_variance_is_too_high(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_STARTS", 1)
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) AS {name}"
        for name in segments.FEATURE_COLUMNS
    )
    with pytest.raises(NotConvergedError, match="unexplained"):
        segments.segment_clusters(
            spark.range(200).selectExpr("string(id) AS component", *feature_exprs), 2
        )
