"""Streaming jobs that incrementally update a table as files are added to the source tables.

Each run processes the data added since the last run with the same ``target`` and returns the table.
With ``poll_seconds``, it polls for new files until interrupted. Lookup tables are read as a
snapshot at the start of the run.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace.functions import lists
from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.operators.blocks import sum_output_values
from ledgerlace.operators.deliveries import parse_deliveries, get_rejected_deliveries
from ledgerlace.sources import block_files
from ledgerlace.sources.filesystem import SharedPath
from ledgerlace.sources.stores import (
    BYTES_PER_BATCH,
    FolderStore,
    Location,
    open_folder,
    read_table,
)
from ledgerlace.streaming import blocks, clusters, ledger, monitoring
from ledgerlace.streaming.runner import Runner

FILES_PER_BATCH = 20_000
# Spark collects the status of every file in a batch at once, at about 400 bytes per file.
MAX_FILES_PER_BATCH = 200_000


def ingest_new_blocks(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    max_files: int | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Write each logged upload to the landing folder, then ingest the unprocessed files."""
    store = open_folder(spark, target)
    typed_blocks = blocks.TypedBlocks(store, repeated)
    _ingest_files(typed_blocks, store, *_land_uploads(store, source), max_files)
    return _summarize_transactions(typed_blocks)


def watch_block_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files: int | None = None,
    poll_seconds: int | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Append a folder's unprocessed block files to the ``typed_txs`` table and summarize the table.

    With ``max_files``, the run stops after that many files and the next run resumes from there.
    Each file is read only once, so it must be moved into the folder atomically under a new name.
    """
    store = open_folder(spark, target)
    typed_blocks = blocks.TypedBlocks(store, repeated)
    _ingest_files(typed_blocks, store, source, None, max_files, poll_seconds)
    return _summarize_transactions(typed_blocks)


def stream_blocks_to_clusters(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    blocks_folder: str | None = None,
    max_files: int | None = None,
    poll_seconds: int | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Stream new block files into ``typed_txs`` and incrementally update the ``clusters`` table.

    Files are read from ``blocks_folder`` if given, otherwise from the source's upload log.
    Replacing a block splits any cluster that was connected only through it. Data written to the
    same target by ``ingest_new_blocks`` or ``watch_block_folder`` is also clustered.
    """
    store = open_folder(spark, target)
    typed_blocks = blocks.TypedBlocks(store, repeated)
    block_clusters = clusters.BlockClusters(store, typed_blocks)
    folder, log = (
        (blocks_folder, None) if blocks_folder else _land_uploads(store, source)
    )
    _ingest_files(
        typed_blocks,
        store,
        folder,
        log,
        max_files,
        poll_seconds,
        after_batch=block_clusters.catch_up,
    )
    return block_clusters.catch_up()


def stream_current_blocks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Follow the chain tip, replacing a block when a later upload supersedes it."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    return blocks.maintain_current_blocks(
        runner, source_store.read_stream("block_files")
    )


def stream_resolve_inputs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Resolve inputs continuously, including those that arrive before the output they spend."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    inputs = source_store.read_stream("tx_inputs")
    outputs = source_store.read_stream("tx_outputs")
    return ledger.resolve_inputs(runner, inputs, outputs)


def stream_address_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the balances of addresses with unspent outputs."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    inputs = source_store.read_stream("tx_inputs")
    outputs = source_store.read_stream("tx_outputs")
    return ledger.maintain_balances(runner, inputs, outputs)


def stream_cluster_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the cluster table, merging clusters as new spends arrive."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    return clusters.maintain_clusters(runner, source_store)


def stream_hourly_volume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate hourly payment volume from a stream with late and replayed rows."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    return ledger.maintain_hourly_volume(runner, source_store.read_stream("tx_outputs"))


def stream_watchlist_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise an alert whenever a watchlisted address or its stored cluster receives funds."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    return monitoring.raise_alerts(
        runner,
        source_store.read_stream("tx_outputs"),
        source_store.read("watchlist"),
        source_store.read("stored_clusters"),
    )


def stream_lookup_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count daily investigator lookups per cluster, as well as lookups with no match."""
    source_store = open_folder(spark, source)
    runner = Runner(open_folder(spark, target), poll_seconds)
    requests = source_store.read_stream("explorer_requests")
    return monitoring.maintain_lookup_demand(
        runner, requests, source_store.read("stored_clusters")
    )


def _land_uploads(store: FolderStore, source: Location) -> tuple[str, DataFrame]:
    """Write the source's uploads to the store's landing folder and return the folder and upload log."""
    folder = store.path(block_files.LANDING_FOLDER)
    log = read_table(store.spark, source, "block_files")
    block_files.land_deliveries(log, folder)
    return folder, log


def _ingest_files(
    typed_blocks: blocks.TypedBlocks,
    store: FolderStore,
    folder: str,
    log: DataFrame | None,
    max_files: int | None,
    poll_seconds: int | None = None,
    after_batch: Callable[[], object] | None = None,
) -> None:
    if log is None:
        empty_df = parse_deliveries(
            block_files.read_empty_deliveries(store.spark, folder), ()
        )
        store.write_batch(
            blocks.quarantine_table_name(blocks.TYPED_TRANSACTIONS),
            -1,
            get_rejected_deliveries(empty_df),
        )
    runner = (
        Runner(store, poll_seconds)
        if max_files is None
        else Runner(store, max_batches=1)
    )
    file_stream = block_files.stream_deliveries(
        store.spark, folder, max_files or _estimate_files_per_batch(store, folder)
    )
    typed_blocks.ingest(runner, file_stream, log, after_batch)


def _estimate_files_per_batch(store: FolderStore, folder: str) -> int:
    """Estimate the number of files needed to fill a batch, based on the mean file size.

    Regardless of its size in bytes, each batch launches up to 10,000 file listing tasks, broadcasts
    its keys and scans the stored tables, so a backlog must not be split into many small batches.
    """
    mean_size = SharedPath(store.spark, folder).mean_file_size()
    n_files = int(BYTES_PER_BATCH / mean_size) if mean_size else 0
    return max(FILES_PER_BATCH, min(n_files, MAX_FILES_PER_BATCH))


def _summarize_transactions(typed_blocks: blocks.TypedBlocks) -> DataFrame:
    return typed_blocks.transactions().select(
        "delivery_id",
        "tx_index",
        "hash",
        "height",
        "time",
        "txid",
        lists.length("vin.vout").alias("n_inputs"),
        lists.length("vout").alias("n_outputs"),
        sum_output_values(F.col("vout")).alias("value_sat"),
    )
