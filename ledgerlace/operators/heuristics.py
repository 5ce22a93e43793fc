"""Heuristics that classify transactions by their inputs and outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions.dates import seconds_to_days
from ledgerlace.graph.forests import find_roots
from ledgerlace.graph.unions import count_other_items
from ledgerlace.operators.ledger import Ledger, addresses_spent_by, with_spent_output
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import with_group_totals

# The largest amount that nodes treat as dust (uneconomical to spend).
DUST_LIMIT_SAT = 546


def equal_outputs(ledger: Ledger) -> DataFrame:
    """Find each transaction's most frequent positive output amount, breaking ties by largest amount.

    Returns ``(txid, n_outputs, n_equal, unit_sat)``.
    """
    amount_counts = ledger.outputs("value_sat").groupBy("txid", "value_sat").count()
    mode_expr = (
        "max(if(value_sat > 0, struct(count AS n_equal, value_sat AS unit_sat), NULL))"
    )
    return (
        amount_counts.groupBy("txid")
        .agg(F.sum("count").alias("n_outputs"), F.expr(mode_expr).alias("commonest"))
        .select("txid", "n_outputs", "commonest.*")
    )


def coinjoin_candidates(ledger: Ledger, min_equal: int = 3) -> DataFrame:
    """Find likely CoinJoins: k equal outputs, at least k input addresses and at most 2k outputs.

    This pattern arises when k participants each receive one equal output and optional change.
    """
    candidates = materialize(
        equal_outputs(ledger)
        .filter(F.col("n_equal") >= min_equal)
        .filter("n_outputs <= 2 * n_equal")
    )
    return (
        addresses_spent_by(ledger, candidates)
        .groupBy("txid")
        .agg(F.count("*").alias("n_input_addresses"))
        .join(candidates, "txid")
        .filter("n_input_addresses >= n_equal")
        .select("txid", "n_equal", "unit_sat", "n_input_addresses", "n_outputs")
    )


def change_outputs(ledger: Ledger, spends: DataFrame) -> DataFrame:
    """Return ``(txid, n, address, value_sat)`` for each likely change output.

    In a transaction with multiple outputs, the change output must be the only one whose address
    was not paid at a lower height. Transactions that have no input address, or that pay one of
    their own input addresses, are excluded.
    """
    outputs = materialize(ledger.outputs("height", "value_sat", "address"))
    outputs_with_address = outputs.filter("address IS NOT NULL")
    candidates = (
        with_group_totals(
            outputs_with_address, "address", F.min("height").alias("first_height")
        )
        .filter("height = first_height")
        .groupBy("txid")
        .agg(
            F.count("*").alias("n_fresh"),
            F.expr("min(struct(n, address, value_sat)) AS output"),
        )
        .filter("n_fresh = 1")
    )
    address_roles = spends.selectExpr(
        "txid", "address", "true AS spends", "0L AS n_paid"
    ).union(outputs.selectExpr("txid", "address", "false", "1L"))
    eligible_txs = (
        address_roles.groupBy("txid", "address")
        .agg(F.bool_or("spends").alias("spends"), F.sum("n_paid").alias("n_paid"))
        .groupBy("txid")
        .agg(
            F.expr("sum(n_paid) AS n_outputs"),
            F.expr("bool_or(spends) AS has_sender"),
            F.expr("bool_or(spends AND n_paid > 0) AS pays_itself"),
        )
        .filter("n_outputs >= 2 AND has_sender AND NOT pays_itself")
    )
    return candidates.join(eligible_txs, "txid", "left_semi").select("txid", "output.*")


def dormant_coins_moved(ledger: Ledger, min_days: int = 90) -> DataFrame:
    """Return the transactions that spend outputs at least ``min_days`` old."""
    return (
        ledger.resolved(["time"], ["time AS paid_at", "value_sat"])
        .withColumn("age_days", seconds_to_days(F.expr("time - paid_at")))
        .filter(F.col("age_days") >= min_days)
        .groupBy("txid")
        .agg(
            F.count("*").alias("n_dormant"),
            F.sum("value_sat").alias("value_sat"),
            F.max("age_days").alias("max_age_days"),
        )
    )


def dust_exposure(
    ledger: Ledger, max_sat: int = DUST_LIMIT_SAT, min_targets: int = 10
) -> DataFrame:
    """Find dusting transactions and count the other addresses later co-spent with their dust."""
    dust = (
        ledger.coins("address", "value_sat")
        .dropna()
        .filter(f"value_sat BETWEEN 1 AND {max_sat}")
    )
    dust = with_group_totals(
        dust, "prev_txid", F.count_distinct("address").alias("n_targets")
    )
    dust = materialize(dust.filter(F.col("n_targets") >= min_targets))
    inputs = ledger.stored_inputs.select("txid", "prev_txid", "prev_n")
    dust_spends = materialize(with_spent_output(inputs, dust, "left_semi").distinct())

    co_spent_addresses = materialize(
        addresses_spent_by(ledger, dust_spends.select("txid").distinct())
    )
    exposed_counts = count_other_items(
        holdings=dust_spends.selectExpr("prev_txid AS id", "txid AS set_id").distinct(),
        contents=co_spent_addresses.selectExpr("txid AS set_id", "address AS item"),
        own=dust.selectExpr("prev_txid AS id", "address AS item").distinct(),
    ).toDF("prev_txid", "n_exposed")
    spent_counts = dust_spends.groupBy("prev_txid").agg(
        F.count_distinct("prev_n").alias("n_spent")
    )
    dusting_txs = dust.groupBy("prev_txid").agg(F.max("n_targets").alias("n_targets"))
    exposure = dusting_txs.join(spent_counts, "prev_txid", "left").join(
        exposed_counts, "prev_txid", "left"
    )
    return exposure.withColumnRenamed("prev_txid", "txid").fillna(0)


def peel_chains(ledger: Ledger, min_length: int = 5) -> DataFrame:
    """Return the steps of peel chains, which repeatedly split a smaller payment off one output.

    A step has one input and two outputs of different value. The next step spends the larger one;
    if multiple steps spend it, the smallest txid continues the chain and the others start new ones.
    """
    single_input_txs = (
        ledger.stored_inputs.groupBy("txid")
        .agg(
            F.expr(
                "min(vin_index) = max(vin_index) AND count(coinbase) = 0 AS is_single"
            ),
            F.expr("min(struct(prev_txid, prev_n)) AS spent"),
        )
        .filter("is_single")
    )
    two_output_txs = (
        ledger.outputs("value_sat", "address")
        .groupBy("txid")
        .agg(
            F.expr("count(*) AS n_outputs"),
            F.expr("min(struct(value_sat, address)) AS peeled"),
            F.expr("max(struct(value_sat, n)) AS kept"),
        )
        .filter("n_outputs = 2 AND peeled.value_sat < kept.value_sat")
    )
    steps = materialize(
        single_input_txs.join(two_output_txs, "txid").select(
            "txid", "spent.*", "kept.n", "peeled"
        )
    )
    change_outpoints = steps.selectExpr("txid AS prev_txid", "n AS prev_n")
    successors = (
        with_spent_output(steps, change_outpoints, "left_semi")
        .groupBy(F.col("prev_txid").alias("parent"))
        .agg(F.min("txid").alias("id"))
    )
    endpoints_expr = (
        "array(struct(id, parent), struct(parent AS id, string(NULL) AS parent))"
    )
    grouped_nodes = successors.selectExpr(f"inline({endpoints_expr})").groupBy("id")
    node_roots = find_roots(grouped_nodes.agg(F.max("parent").alias("parent")))
    chains = with_group_totals(node_roots, "root", F.count("*").alias("chain_length"))
    return (
        steps.join(chains.withColumnRenamed("id", "txid"), "txid", "left")
        .selectExpr(
            "txid",
            "coalesce(root, txid) AS chain",
            "coalesce(depth, 0) + 1 AS position",
            "coalesce(chain_length, 1) AS chain_length",
            "peeled.value_sat AS peeled_sat",
            "peeled.address AS peeled_address",
        )
        .filter(F.col("chain_length") >= min_length)
    )
