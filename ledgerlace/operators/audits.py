"""Data quality checks and reports for the stored chain and ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.functions import lists
from ledgerlace.functions.amounts import to_satoshis
from ledgerlace.functions.dates import utc_month
from ledgerlace.operators.blocks import current_blocks, is_coinbase
from ledgerlace.operators.ledger import Ledger
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join


def block_integrity(fetched_blocks: DataFrame) -> DataFrame:
    """Check each current block's parent hash, declared transaction count and coinbase placement."""
    coinbase_flags = F.transform("tx", lambda tx: is_coinbase(tx["vin"]))
    summaries = fetched_blocks.withColumns(
        {"n_tx": lists.length("tx"), "minting": coinbase_flags}
    ).selectExpr(
        "height",
        "hash",
        "confirmations",
        "previousblockhash",
        "n_tx",
        "ntx = n_tx AS count_ok",
        "(get(minting, 0) AND size(array_remove(minting, false)) = 1) IS TRUE AS coinbase_ok",
    )
    blocks = current_blocks(summaries)
    parents = blocks.selectExpr("try_add(height, 1) AS height", "hash AS parent_hash")
    link_status_sql = """CASE WHEN parent_hash IS NULL THEN 'no_parent'
                   WHEN previousblockhash = parent_hash THEN 'ok'
                   ELSE 'broken' END AS link"""
    blocks_with_parent = blocks.join(parents, "height", "left")
    return blocks_with_parent.selectExpr(
        "height", "hash", link_status_sql, "n_tx", "count_ok", "coinbase_ok"
    )


def find_orphaned_transactions(fetched_blocks: DataFrame) -> DataFrame:
    """Return transactions in orphaned blocks; ``kept_at`` is their current-chain height, or null."""
    block_txids = fetched_blocks.selectExpr(
        "height", "hash", "confirmations", "tx.txid AS txids"
    )
    current_chain = current_blocks(block_txids)
    orphaned_txs = (
        skew_join(
            block_txids,
            current_chain.selectExpr("height", "hash AS replaced_by"),
            "height",
        )
        .filter("hash <> replaced_by")
        .selectExpr("height", "hash", "explode(txids) AS txid", "replaced_by")
        .filter("txid IS NOT NULL")
        .distinct()
    )
    current_tx_heights = (
        current_chain.selectExpr("height", "explode(txids) AS txid")
        .groupBy("txid")
        .agg(F.min("height").alias("kept_at"))
    )
    return skew_join(orphaned_txs, current_tx_heights, "txid", "left").select(
        *orphaned_txs.columns, "kept_at"
    )


def script_type_trends(blocks: DataFrame) -> DataFrame:
    """Aggregate outputs by month and script type, including a count of those with no address."""
    outputs = blocks.select(
        utc_month(F.col("time")).alias("month"), F.explode("tx.vout").alias("vout")
    )
    totals = (
        outputs.selectExpr("month", "explode(vout) AS output")
        .groupBy(
            "month",
            F.expr("coalesce(output.scriptpubkey.type, 'unknown') AS script_type"),
        )
        .agg(
            F.count("*").alias("n_outputs"),
            F.count_if(lists.length("output.scriptpubkey.addresses") == 0).alias(
                "n_no_address"
            ),
            F.sum(F.zeroifnull(to_satoshis(F.col("output.value")))).alias("value_sat"),
        )
    )
    monthly_total = F.sum("n_outputs").over(Window.partitionBy("month"))
    return totals.withColumn("share", F.col("n_outputs") / monthly_total)


def ledger_completeness(ledger: Ledger) -> DataFrame:
    """Report declared and stored transaction counts and input resolution counts for each height."""
    input_exprs = ["height", "ntx", "coinbase IS NOT NULL AS mints"]
    input_stats = (
        ledger.resolved(input_exprs, ["address IS NOT NULL AS addressed"])
        .groupBy("height")
        .agg(
            F.expr("max(ntx) AS announced"),
            F.expr("count(DISTINCT txid) AS txs_in"),
            F.expr("count_if(mints) AS n_coinbase"),
            F.expr("count_if(NOT mints AND addressed IS NULL) AS n_unresolved"),
            F.expr("count_if(NOT mints AND NOT addressed) AS n_no_address"),
            F.expr("count_if(NOT mints AND addressed) AS n_addressed"),
        )
    )
    output_stats = ledger.stored_outputs.groupBy("height").agg(
        F.count_distinct("txid").alias("txs_out")
    )
    count_columns = [
        "txs_in",
        "txs_out",
        "n_coinbase",
        "n_unresolved",
        "n_no_address",
        "n_addressed",
    ]
    height_stats = input_stats.join(output_stats, "height", "full")
    return height_stats.select("height", "announced", *count_columns).fillna(
        0, count_columns
    )


def double_spends(inputs: DataFrame) -> DataFrame:
    """Return outputs referenced by multiple distinct inputs, with the earliest spending transaction."""
    outpoint_columns = ["prev_txid", "prev_n"]
    spends = inputs.select(*outpoint_columns, "txid", "vin_index", "height").dropna()
    duplicate_outpoints = materialize(
        spends.groupBy(outpoint_columns).count().filter("count > 1")
    )
    return (
        skew_join(spends, duplicate_outpoints, outpoint_columns, "left_semi")
        .distinct()
        .groupBy(outpoint_columns)
        .agg(
            F.expr("count(*) AS n_inputs"),
            F.expr("count(DISTINCT txid) AS n_txs"),
            F.expr("min(struct(height, txid)).txid AS first_txid"),
        )
        .filter("n_inputs > 1")
    )
