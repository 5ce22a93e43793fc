"""Distinguish change outputs from payment outputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.models.behaviour import Behaviour
from ledgerlace.models.training import (
    get_latest_reviews,
    feature_array,
    assign_split,
    with_class_chances,
)
from ledgerlace.plans.skew import skew_join, union_all

FEATURES = (
    "n_inputs",
    "n_outputs",
    "n / (n_outputs - 1)",
    "log1p(value_sat)",
    "try_divide(value_sat, out_sat)",
    "value_sat = most_out",
    "n_inputs > 1 AND value_sat < least_in",
    "zeros",
    "abs(zeros - fewest_zeros)",
    "(n_chosen - int(zeros >= 2)) / (n_outputs - 1)",
    "(script & input_scripts) <> 0",
    "(output_scripts & ~input_scripts) <> 0",
    "funds_it IS TRUE",
    "height = first_height",
    "n_receipts",
    "log_rest",
)


def predict_change(behaviour: Behaviour, reviews: DataFrame) -> DataFrame:
    """Return ``(txid, role, predicted_n, change_n)`` for each payment with at least two outputs.

    Outputs are scored independently, and the highest-scoring one in each transaction is selected.
    """
    labels = behaviour.txids.encode(get_latest_reviews(reviews), "txid").join(
        behaviour.outputs.selectExpr("txid", "n AS change_n"),
        ["txid", "change_n"],
        "left_semi",
    )
    payments = behaviour.transactions.filter("n_outputs >= 2 AND mints IS NOT TRUE")
    address_stats = behaviour.outputs.groupBy("address").agg(
        F.min("height").alias("first_height"), F.count("*").alias("n_receipts")
    )

    # Join the wide transaction table last to avoid shuffling its columns with every output.
    outputs = skew_join(behaviour.outputs_with_rest(), address_stats, "address", "left")
    outputs = _flag_input_address_reuse(outputs, behaviour.spends())
    examples = outputs.join(payments.join(labels, "txid", "left"), "txid").select(
        "txid",
        "n",
        "change_n",
        assign_split("change_n", "review_id"),
        F.expr("n = change_n AS label"),
        feature_array(FEATURES),
    )
    predictions = (
        with_class_chances(examples, ["txid", "n"], behaviour.txids)
        .groupBy("txid", "role", "change_n")
        .agg(F.expr("max(struct(chances['true'], n)).n AS predicted_n"))
        .select("txid", "role", "predicted_n", "change_n")
    )
    return behaviour.txids.decode(predictions, "txid")


def _flag_input_address_reuse(outputs: DataFrame, spends: DataFrame) -> DataFrame:
    """Add ``funds_it``: true if an output reuses one of its transaction's input addresses, else null.

    Block size limits the rows per transaction, and the downstream join reuses the shuffle by txid.
    """
    combined = union_all(
        [outputs, spends.withColumn("is_spend", F.lit(True))]
    ).repartition("txid")
    flagged = combined.withColumn(
        "funds_it", F.max("is_spend").over(Window.partitionBy("txid", "address"))
    )
    return flagged.filter("is_spend IS NULL").drop("is_spend")
