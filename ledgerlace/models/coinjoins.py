"""Detect CoinJoin transactions, including those with only approximately equal output amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.models.behaviour import Behaviour
from ledgerlace.models.training import (
    get_latest_reviews,
    feature_array,
    assign_split,
    with_class_chances,
)

FEATURES = (
    "n_inputs",
    "n_input_addresses",
    "n_outputs",
    "n_equal",
    "least(n_inputs, n_outputs)",
    "least(n_input_addresses, n_equal)",
    "n_outputs / n_inputs",
    "n_equal / n_outputs",
    "n_amounts / n_outputs",
    "n_chosen / n_outputs",
    "bit_count(input_scripts)",
    "bit_count(output_scripts)",
    "try_divide(most_out, out_sat)",
    "try_divide(most_out, most_in)",
    "input_rest",
)


def classify_coinjoins(behaviour: Behaviour, reviews: DataFrame) -> DataFrame:
    """Return ``(txid, role, score, predicted, label)`` for each transaction that has outputs.

    All scores are 0 unless the training labels include both classes.
    """
    labels = behaviour.txids.encode(get_latest_reviews(reviews), "txid")
    txs = behaviour.transactions.filter("n_outputs > 0").join(labels, "txid", "left")
    examples = txs.select(
        "txid",
        assign_split("is_coinjoin", "review_id"),
        F.col("is_coinjoin").alias("label"),
        feature_array(FEATURES),
    )
    predictions = (
        with_class_chances(examples, ["txid"], behaviour.txids, max_depth=6)
        .withColumn("score", F.expr("if(size(chances) = 2, chances['true'], 0D)"))
        .selectExpr("txid", "role", "score", "score >= 0.5 AS predicted", "label")
    )
    return behaviour.txids.decode(predictions, "txid")


def precision_report(predictions: DataFrame) -> DataFrame:
    """Return a single row of ``(n_test, precision, recall)`` for the test split."""
    true_positives = "count_if(predicted AND label)"
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS n_test",
        f"try_divide({true_positives}, count_if(predicted)) AS precision",
        f"try_divide({true_positives}, count_if(label)) AS recall",
    )
