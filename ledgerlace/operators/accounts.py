"""Balances, statements, fees and activity of the typed ledger."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.functions.dates import utc_day
from ledgerlace.functions.identifiers import MEMBER_SEPARATOR
from ledgerlace.graph.unions import count_other_items
from ledgerlace.operators.ledger import Ledger, with_spend_heights
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import with_running_total


def address_balances(ledger: Ledger) -> DataFrame:
    """Return each address's received and spent totals, balance, and first and last active heights."""
    outputs = with_spend_heights(ledger, "height", "value_sat", "address")
    return (
        outputs.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(
            F.expr("count(*) AS n_received"),
            F.expr("sum(value_sat) AS received_sat"),
            F.expr("count(first_spent) AS n_spent"),
            F.expr("sum(if(first_spent IS NULL, 0, value_sat)) AS spent_sat"),
            F.expr("sum(if(first_spent IS NULL, value_sat, 0)) AS balance_sat"),
            F.expr("min(least(height, first_spent)) AS first_height"),
            F.expr("max(greatest(height, last_spent)) AS last_height"),
        )
    )


def address_statement(ledger: Ledger) -> DataFrame:
    """Return each address's credits, debits and running balance, with one row per active height.

    An output referenced by several inputs is debited once, at the earliest spend height.
    """
    outputs = with_spend_heights(ledger, "height", "value_sat", "address")
    credit = "struct(height, value_sat AS credit, 0L AS debit)"
    debit = "struct(first_spent AS height, 0L AS credit, value_sat AS debit)"
    entries = (
        outputs.filter("address IS NOT NULL")
        .selectExpr("address", f"inline(array({credit}, {debit}))")
        .filter("height IS NOT NULL")
        .groupBy("address", "height")
        .agg(F.sum("credit").alias("credit_sat"), F.sum("debit").alias("debit_sat"))
    )
    balance_delta = F.expr("credit_sat - debit_sat")
    return with_running_total(
        entries, ["address"], ["height"], balance_delta, "balance_sat"
    )


def transaction_fees(ledger: Ledger) -> DataFrame:
    """Return ``(txid, in_sat, out_sat, fee_sat, status)``; the fee is null if incomplete or coinbase."""
    input_totals = (
        ledger.resolved(["coinbase IS NOT NULL AS mints"], ["value_sat"])
        .groupBy("txid")
        .agg(
            F.expr("sum(value_sat) AS in_sat"),
            F.expr("bool_or(mints) AS mints"),
            F.expr("count(value_sat) = count(*) AS all_found"),
        )
    )
    output_totals = (
        ledger.outputs("value_sat")
        .groupBy("txid")
        .agg(F.sum("value_sat").alias("out_sat"))
    )
    status_sql = """CASE WHEN mints THEN 'coinbase'
                     WHEN all_found IS NOT TRUE OR out_sat IS NULL THEN 'incomplete'
                     WHEN out_sat > in_sat THEN 'overspent'
                     ELSE 'ok' END"""
    return (
        input_totals.join(output_totals, "txid", "full")
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "txid",
            "coalesce(in_sat, 0) AS in_sat",
            "coalesce(out_sat, 0) AS out_sat",
            "if(status IN ('ok', 'overspent'), in_sat - out_sat, NULL) AS fee_sat",
            "status",
        )
    )


def daily_activity(outputs: DataFrame) -> DataFrame:
    """Aggregate volume and active, new and cumulative addresses by UTC day, deduplicating outputs."""
    outputs_with_day = outputs.withColumn("day", utc_day(F.col("time")))
    volume = (
        outputs_with_day.select("day", "txid", "n", "value_sat")
        .distinct()
        .groupBy("day")
        .agg(
            F.count_distinct("txid").alias("n_txs"),
            F.count("*").alias("n_outputs"),
            F.sum("value_sat").alias("value_sat"),
        )
    )
    # The collect_set and the unpartitioned window below are bounded by the number of calendar days.
    address_counts = (
        outputs_with_day.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.collect_set("day").alias("days"))
        .selectExpr("posexplode(sort_array(days)) AS (days_before, day)")
        .groupBy("day")
        .agg(
            F.count("*").alias("n_addresses"),
            F.expr("count_if(days_before = 0) AS n_new"),
        )
    )
    daily_totals = volume.join(address_counts, "day", "left").fillna(0)
    return daily_totals.withColumn(
        "n_known", F.sum("n_new").over(Window.orderBy("day"))
    )


def multisig_members(outputs: DataFrame) -> DataFrame:
    """Split composite multisig labels into member addresses and aggregate outputs per member.

    Cosigners are counted without a pairwise expansion of large labels; see ``graph/unions.py``.
    """
    label_totals = (
        outputs.filter(F.col("address").contains(MEMBER_SEPARATOR))
        .select("txid", "n", "address", "value_sat")
        .distinct()
        .groupBy("address")
        .agg(F.count("*").alias("n_outputs"), F.sum("value_sat").alias("value_sat"))
    )
    member_addresses = F.array_remove(
        F.array_distinct(F.split("address", re.escape(MEMBER_SEPARATOR))), ""
    )
    label_members = materialize(
        label_totals.withColumn("members", F.sort_array(member_addresses))
        .selectExpr("*", "unhex(sha2(to_json(members), 256)) AS team")
        .selectExpr("team", "n_outputs", "value_sat", "explode(members) AS member")
    )
    member_totals = label_members.groupBy("member").agg(
        F.count("*").alias("n_labels"),
        F.sum("n_outputs").alias("n_outputs"),
        F.sum("value_sat").alias("value_sat"),
    )
    memberships = label_members.select("team", "member").distinct()
    cosigner_counts = count_other_items(
        holdings=memberships.toDF("set_id", "id"),
        contents=memberships.toDF("set_id", "item"),
        own=member_totals.selectExpr("member AS id", "member AS item"),
    )
    return member_totals.join(cosigner_counts.toDF("member", "n_cosigners"), "member")
