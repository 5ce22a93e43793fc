"""Flatten nested blocks into transactions, inputs and outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions import lists
from ledgerlace.functions.amounts import to_satoshis
from ledgerlace.functions.identifiers import (
    DUPLICATE_TXIDS,
    address_label,
    disambiguate_txid,
    outpoint,
)
from ledgerlace.plans.skew import first_per_group


def current_blocks(fetched_blocks: DataFrame) -> DataFrame:
    """Keep the block with the most confirmations at each height, breaking ties by smallest hash."""
    return first_per_group(fetched_blocks, ["height"], F.desc("confirmations"), "hash")


def filter_height_range(
    blocks: DataFrame, start: int = 0, end: int = 100_000
) -> DataFrame:
    """Return the blocks from height ``start`` to ``end``, both inclusive."""
    return blocks.filter(F.col("height").between(start, end))


def filter_confirmed_blocks(
    blocks: DataFrame, start: int = 0, min_depth: int = 0
) -> DataFrame:
    """Return blocks from height ``start`` that are at least ``min_depth`` below the tip, with ``depth``."""
    tip_height = blocks.agg(F.max("height")).first()[0] or 0
    return filter_height_range(blocks, start, tip_height - min_depth).withColumn(
        "depth", tip_height - F.col("height")
    )


def is_coinbase(vin: Column) -> Column:
    """Return whether ``vin`` contains a coinbase input."""
    return lists.any_of(vin, lambda tx_input: tx_input["coinbase"].isNotNull())


def sum_output_values(vout: Column) -> Column:
    """Sum the output values in ``vout``, in satoshis."""
    return lists.total(vout, lambda output: to_satoshis(output["value"]))


def with_block_totals(blocks: DataFrame) -> DataFrame:
    """Add each block's ``n_tx``, ``n_inputs``, ``n_outputs`` and ``value_sat``."""
    return blocks.withColumns(
        {
            "n_tx": lists.length("tx"),
            "n_inputs": lists.total("tx", lambda tx: lists.length(tx["vin"])),
            "n_outputs": lists.total("tx", lambda tx: lists.length(tx["vout"])),
            "value_sat": lists.total("tx", lambda tx: sum_output_values(tx["vout"])),
        }
    )


def explode_transactions(blocks: DataFrame) -> DataFrame:
    """Return one row per transaction, with the block columns, ``tx_index`` and transaction fields.

    ``txid``, ``vin`` and ``vout`` keep their names. Other fields are prefixed with ``tx_`` to avoid
    collisions with the block's ``hash``, ``size``, ``version`` and ``weight``.
    """
    block_columns = [name for name in blocks.columns if name != "tx"]
    tx_fields = [
        f"tx.{name} AS {name if name in ('txid', 'vin', 'vout') else 'tx_' + name}"
        for name in blocks.schema["tx"].dataType.elementType.names
    ]
    exploded = blocks.selectExpr(*block_columns, "posexplode(tx) AS (tx_index, tx)")
    return exploded.selectExpr(
        *block_columns, "bigint(tx_index) AS tx_index", *tx_fields
    )


def disambiguate_txids(
    txs: DataFrame, duplicate_txids: Sequence[str] = DUPLICATE_TXIDS
) -> DataFrame:
    """Append the block height to known duplicate txids to make them unique."""
    return txs.withColumn(
        "txid", disambiguate_txid(F.col("txid"), F.col("height"), duplicate_txids)
    )


def transactions(
    blocks: DataFrame, duplicate_txids: Sequence[str] = DUPLICATE_TXIDS
) -> DataFrame:
    """Explode ``blocks`` into transactions and disambiguate known duplicate txids."""
    return disambiguate_txids(explode_transactions(blocks), duplicate_txids)


def with_outpoint_key(df: DataFrame, txid_column: str, index_column: str) -> DataFrame:
    """Add ``outpoint``, a display key built from the txid and output index columns."""
    return df.withColumn("outpoint", outpoint(F.col(txid_column), F.col(index_column)))


def explode_inputs(txs: DataFrame) -> DataFrame:
    """Return one row per input, including coinbase inputs."""
    tx_columns = ("height", "tx_index", "txid", "time", "ntx")
    inputs = txs.selectExpr(
        *tx_columns, "posexplode(vin) AS (position, input)"
    ).selectExpr(
        "height",
        "tx_index",
        "bigint(position) AS vin_index",
        "txid",
        "time",
        "ntx",
        "input.coinbase",
        "input.txid AS prev_txid",
        "input.vout AS prev_n",
    )
    return with_outpoint_key(inputs, "prev_txid", "prev_n")


def explode_outputs(txs: DataFrame) -> DataFrame:
    """Return one row per output, with its exact value in satoshis and its nullable address label."""
    tx_columns = ("height", "tx_index", "txid", "time")
    outputs = txs.selectExpr(
        *tx_columns, "posexplode(vout) AS (position, output)"
    ).select(
        "height",
        "tx_index",
        F.expr("bigint(position) AS vout_index"),
        "txid",
        "time",
        "output.n",
        to_satoshis(F.col("output.value")).alias("value_sat"),
        address_label(F.col("output.scriptpubkey.addresses")).alias("address"),
        F.expr("output.scriptpubkey.type AS script_type"),
    )
    return with_outpoint_key(outputs, "txid", "n")
