"""Jobs on the parsed blocks in ``chain_blocks``. All use the current block at each height."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace.functions import identifiers, lists
from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.operators import audits, blocks, flat
from ledgerlace.schemas import INPUT_FIELDS, LEDGER_FIELDS, OUTPUT_FIELDS
from ledgerlace.sources import block_files
from ledgerlace.sources.stores import (
    Location,
    open_folder,
    open_store,
    require_different_tables,
)
from ledgerlace.sources.tables import read_chain, read_chain_transactions


def export_block_files(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    start: int = 0,
    delay: int = 0,
) -> DataFrame:
    """Write the blocks from ``start`` to ``delay`` behind the tip as JSON files, and read them back."""
    folder = open_folder(spark, folder).location
    confirmed = blocks.filter_confirmed_blocks(read_chain(spark, source), start, delay)
    block_files.export_blocks(blocks.current_blocks(confirmed), folder)
    return read_blocks(spark, folder)


def export_blocks(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    start: int = 0,
    end: int = 100_000,
) -> DataFrame:
    """Write a fixed range of blocks as JSON files, and list the folder's files with their sizes."""
    folder = open_folder(spark, folder).location
    blocks_in_range = blocks.filter_height_range(read_chain(spark, source), start, end)
    block_files.export_blocks(blocks.current_blocks(blocks_in_range), folder)
    return block_files.list_files(spark, folder)


def read_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each block in a folder of JSON files, failing if any file is corrupt."""
    return blocks.with_block_totals(block_files.read_blocks(spark, source)).select(
        "file_name", "height", "hash", "n_tx", "n_inputs", "n_outputs", "value_sat"
    )


def block_range(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: int = 0,
    end: int = 100_000,
) -> DataFrame:
    """Copy the full blocks from height ``start`` to ``end`` into a smaller working set."""
    store = open_folder(spark, target)
    require_different_tables(
        open_folder(spark, source), "chain_blocks", store, "chain_blocks"
    )
    blocks_in_range = blocks.current_blocks(
        blocks.filter_height_range(read_chain(spark, source), start, end)
    )
    copied = store.write("chain_blocks", blocks_in_range)
    return copied.select(
        "height", "hash", "time", lists.length("tx.size").alias("n_tx")
    )


def settled_blocks(
    spark: SparkSession, source: str, start: int = 0, delay: int = 0
) -> DataFrame:
    """List the blocks that are at least ``delay`` blocks behind the tip and are safe to load."""
    confirmed = blocks.filter_confirmed_blocks(
        read_chain(spark, source, "time"), start, delay
    )
    return blocks.current_blocks(confirmed).select("height", "hash", "time", "depth")


def confirmed_blocks(spark: SparkSession, source: str) -> DataFrame:
    """List the confirmed blocks, using the conventional depth of six blocks behind the tip."""
    return settled_blocks(spark, source, delay=6)


def explode_transactions(
    spark: SparkSession, source: str, repeated: Sequence[str] = DUPLICATE_TXIDS
) -> DataFrame:
    """List every transaction with its position, sizes, and input and output counts."""
    fields = ("time", "tx.size", "tx.vsize", "tx.vin.coinbase", "tx.vout.n")
    return read_chain_transactions(spark, source, fields, repeated).select(
        "height",
        "tx_index",
        F.col("hash").alias("block_hash"),
        "time",
        "txid",
        "tx_size",
        "tx_vsize",
        lists.length("vin").alias("n_inputs"),
        lists.length("vout").alias("n_outputs"),
        blocks.is_coinbase(F.col("vin")).alias("is_coinbase"),
    )


def disambiguate_txids(
    spark: SparkSession, source: str, repeated: Sequence[str] = DUPLICATE_TXIDS
) -> DataFrame:
    """Map each transaction's raw txid to the unique id under which it is stored."""
    txs = blocks.explode_transactions(
        blocks.current_blocks(read_chain(spark, source, "tx.txid"))
    )
    txids = txs.selectExpr("height", "tx_index", "txid AS raw_txid", "txid")
    return blocks.disambiguate_txids(txids, repeated)


def explode_inputs(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Write the typed table ``tx_inputs``, with one row per input."""
    txs = read_chain_transactions(
        spark, source, ("time", "ntx", *INPUT_FIELDS), repeated
    )
    return open_store(spark, target).write("tx_inputs", blocks.explode_inputs(txs))


def explode_outputs(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Write the typed table ``tx_outputs``, with one row per output."""
    txs = read_chain_transactions(spark, source, ("time", *OUTPUT_FIELDS), repeated)
    return (
        open_store(spark, target)
        .write("tx_outputs", blocks.explode_outputs(txs))
        .drop("time")
    )


def address_labels(spark: SparkSession, source: str) -> DataFrame:
    """List the label of every output: its address, multiple addresses joined by ' | ', or null."""
    txs = read_chain_transactions(spark, source, ["tx.vout.scriptpubkey.addresses"])
    labels = identifiers.address_labels(F.col("vout.scriptpubkey.addresses"))
    exploded = txs.select(
        "height", "tx_index", F.posexplode(labels).alias("vout_index", "label")
    )
    return exploded.withColumn("vout_index", F.col("vout_index").cast("long"))


def flatten_input_fields(spark: SparkSession, source: str) -> DataFrame:
    """List every transaction's inputs in the flat table format."""
    txs = flat.flatten_input_fields(
        read_chain_transactions(spark, source, INPUT_FIELDS)
    )
    return txs.select(
        "height", "tx_index", "txid", "vin_coinbase", "vin_txid", "vin_vout"
    )


def flatten_output_fields(spark: SparkSession, source: str) -> DataFrame:
    """List every transaction's outputs in the flat table format."""
    txs = flat.flatten_output_fields(
        read_chain_transactions(spark, source, OUTPUT_FIELDS)
    )
    return txs.select(
        "height", "tx_index", "txid", "vout_value", "vout_n", "vout_addresses"
    )


def flat_transactions(
    spark: SparkSession, source: str, repeated: Sequence[str] = DUPLICATE_TXIDS
) -> DataFrame:
    """List every transaction using the flat table's 24-column schema."""
    return flat.flat_transactions(
        read_chain_transactions(spark, source, LEDGER_FIELDS, repeated)
    )


def block_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Check that each block links to its parent and matches its declared transaction count."""
    fields = ("previousblockhash", "ntx", "tx.vin.coinbase")
    return audits.block_integrity(read_chain(spark, source, *fields))


def abandoned_transactions(spark: SparkSession, source: str) -> DataFrame:
    """List the transactions in orphaned blocks, and whether they also appear in the main chain."""
    return audits.find_orphaned_transactions(read_chain(spark, source, "tx.txid"))


def script_type_trends(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly script type usage and the number of outputs without an address."""
    current = blocks.current_blocks(read_chain(spark, source, "time", *OUTPUT_FIELDS))
    return audits.script_type_trends(current)
