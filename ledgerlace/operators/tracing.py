"""Trace the flow of funds through the ledger.

All outputs of a transaction are reached together, so the traversal goes from transaction to
transaction. A transaction with i inputs and o outputs then costs i + o rows, not i * o.
During traversal, txids and addresses are encoded as 64-bit codes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.operators.cases import get_watchlist_addresses
from ledgerlace.operators.ledger import Ledger, encode_ledger, with_spent_output
from ledgerlace.operators.tags import get_latest_tags
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import (
    prepare_fan_out_join,
    skew_join,
    union_all,
    with_group_totals,
)


def trace_forward(
    ledger: Ledger, watchlist: DataFrame, max_steps: int = 4
) -> DataFrame:
    """Return ``(case_id, address, hops, n_outputs, value_sat)`` for the addresses a case's funds reach.

    The outputs paid to a case's addresses are at step 0, and those of a transaction that spends
    an output at step k are at step k + 1.
    """
    ledger, _, address_codebook = encode_ledger(ledger)
    outputs = materialize(ledger.outputs("address", "value_sat"))
    case_addresses = address_codebook.encode(
        get_watchlist_addresses(watchlist), "address"
    )
    seed_outputs = materialize(skew_join(outputs, case_addresses, "address"))
    inputs = (
        ledger.stored_inputs.select("txid", "prev_txid", "prev_n").dropna().distinct()
    )
    spends = materialize(
        with_spent_output(inputs, _rename_to_outpoint(outputs), "left_semi")
    )

    seed_txs = with_spent_output(spends, _rename_to_outpoint(seed_outputs))
    forward_edges = spends.selectExpr("prev_txid AS txid", "txid AS next_txid")
    reached = skew_join(
        outputs, _breadth_first_search(seed_txs, forward_edges, max_steps), "txid"
    )
    totals = _aggregate_reached_outputs(
        union_all([seed_outputs.selectExpr("*", "0L AS step"), reached]), "address"
    )
    return address_codebook.decode(totals, "address")


def trace_back(
    ledger: Ledger, watchlist: DataFrame, tags: DataFrame, max_steps: int = 6
) -> DataFrame:
    """Return ``(case_id, category, hops, n_outputs, value_sat)`` for the services that funded a case.

    A path ends at the first output whose address is tagged as anything but 'personal'. Outputs
    paid to the case's own addresses are starting points, so they never count as its sources.
    """
    ledger, _, address_codebook = encode_ledger(ledger)
    services = (
        get_latest_tags(tags)
        .filter("category <> 'personal'")
        .select("address", "category")
    )
    services = address_codebook.encode(services, "address")
    coins = skew_join(ledger.coins("address", "value_sat"), services, "address", "left")
    inputs = ledger.stored_inputs.select("txid", "prev_txid", "prev_n").distinct()
    funding = materialize(with_spent_output(inputs, coins))

    case_addresses = materialize(
        address_codebook.encode(get_watchlist_addresses(watchlist), "address")
    )
    recipients = ledger.stored_outputs.select("txid", "address").distinct()
    backward_edges = funding.filter("category IS NULL").selectExpr(
        "txid", "prev_txid AS next_txid"
    )
    visited = _breadth_first_search(
        skew_join(recipients, case_addresses, "address"), backward_edges, max_steps
    )
    tagged_funding = skew_join(funding.dropna(subset="category"), visited, "txid")
    sources = skew_join(
        tagged_funding, case_addresses, ["case_id", "address"], "left_anti"
    ).selectExpr(
        "case_id", "category", "prev_txid AS txid", "prev_n AS n", "value_sat", "step"
    )
    return _aggregate_reached_outputs(sources, "category")


def taint_shares(
    ledger: Ledger, watchlist: DataFrame, iterations: int = 6
) -> DataFrame:
    """Return tainted outputs with the ``share`` of their value that comes from watched addresses.

    A watched output has share 1. In each iteration, every other output gets the value-weighted
    mean share of its transaction's inputs.
    """
    if iterations < 1:
        raise ValueError("Taint needs at least one iteration to spread.")
    watched = watchlist.selectExpr("address", "true AS watched").dropna().distinct()
    outputs = skew_join(
        ledger.outputs("address", "value_sat"), watched, "address", "left"
    )
    outputs = materialize(outputs.fillna(False, "watched"))
    inputs = ledger.inputs("prev_txid", "prev_n")
    funding = (
        with_spent_output(inputs, _rename_to_outpoint(outputs.filter("value_sat > 0")))
        .groupBy("txid", F.expr("if(watched, NULL, prev_txid) AS funder"))
        .agg(F.expr("sum(double(value_sat)) AS amount"))
    )
    funding = with_group_totals(
        materialize(funding), "txid", F.sum("amount").alias("taken_in")
    )
    weights = materialize(
        funding.selectExpr("txid", "funder", "amount / taken_in AS part")
    )

    direct_shares = weights.filter("funder IS NULL").selectExpr("txid", "part AS share")
    shares = direct_shares
    for _ in range(iterations - 1):
        funder_shares = skew_join(
            weights.dropna(), shares.toDF("funder", "share"), "funder"
        )
        contributions = direct_shares.union(
            funder_shares.selectExpr("txid", "part * share")
        )
        shares = contributions.groupBy("txid").agg(
            F.expr("least(sum(share), 1) AS share")
        )
    return (
        skew_join(outputs, shares, "txid", "left")
        .withColumn("share", F.expr("if(watched, 1D, share)"))
        .filter("share > 0")
        .selectExpr("txid", "n", "address", "share", "share * value_sat AS tainted_sat")
    )


def _rename_to_outpoint(outputs: DataFrame) -> DataFrame:
    return outputs.withColumnsRenamed({"txid": "prev_txid", "n": "prev_n"})


def _breadth_first_search(
    seed_txs: DataFrame, edges: DataFrame, max_steps: int
) -> DataFrame:
    """Traverse ``edges (txid, next_txid)`` breadth first from step 1; return ``(case_id, txid, step)``."""
    frontier = checkpoint(
        seed_txs.selectExpr("case_id", "txid", "1L AS step").distinct()
    )
    visited = frontier.rows
    join_edges = prepare_fan_out_join(edges, "txid")
    for step in range(2, max_steps + 1):
        if not frontier.count:
            break
        neighbours = join_edges(frontier.rows).selectExpr(
            "case_id", "next_txid AS txid"
        )
        unvisited = neighbours.distinct().join(
            visited, ["case_id", "txid"], "left_anti"
        )
        frontier = checkpoint(
            unvisited.selectExpr("case_id", "txid", f"{step}L AS step")
        )
        visited = visited.union(frontier.rows)
    return visited.filter(F.col("step") <= max_steps)


def _aggregate_reached_outputs(reached: DataFrame, key: str) -> DataFrame:
    """Deduplicate reached outputs, keeping the lowest step, then count and sum them by case and ``key``."""
    return (
        reached.dropna(subset=key)
        .groupBy("case_id", key, "txid", "n", "value_sat")
        .agg(F.min("step").alias("step"))
        .groupBy("case_id", key)
        .agg(
            F.min("step").alias("hops"),
            F.count("*").alias("n_outputs"),
            F.sum("value_sat").alias("value_sat"),
        )
    )
