"""Jobs that read raw block files from the ``block_files`` upload log or a folder of JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.operators import deliveries, document_fields, flat
from ledgerlace.operators.blocks import transactions
from ledgerlace.plans.checkpoints import checkpoint_scope, materialize
from ledgerlace.sources import block_files, tables
from ledgerlace.sources.intake import new_blocks
from ledgerlace.sources.stores import (
    Location,
    Store,
    open_folder,
    open_store,
    read_table,
    work_folder,
)


def ingest_block_files(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    work_dir: str | None = None,
    strict: bool = False,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Write each logged upload to the landing folder, then ingest that folder into the flat table."""
    store = open_store(spark, target)
    landing_folder = work_folder(store, work_dir).path(block_files.LANDING_FOLDER)
    upload_log = read_table(spark, source, "block_files")
    block_files.land_deliveries(upload_log, landing_folder)
    return _append_new_files(store, landing_folder, upload_log, strict, repeated)


def ingest_block_folder(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    strict: bool = False,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Append a folder of JSON block files to the ``flat_txs`` table and return the table.

    The latest valid file is used for each height. Reruns parse only unprocessed files and skip
    blocks that are already loaded. Invalid files go to the ``quarantine`` table, or fail the
    job if ``strict`` is set.
    """
    return _append_new_files(open_store(spark, target), source, None, strict, repeated)


@checkpoint_scope()
def upsert_transactions(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Upsert delivered blocks into the ``merged_txs`` table, replacing all rows at their heights.

    The table is initialized from the source's flat table. All heights are replaced in one atomic
    commit, so an interrupted run cannot leave a height partially replaced.
    """
    store = open_folder(spark, target)
    merged_table = tables.merged_transactions(store)
    if merged_table.latest_version() < 0:
        stored_txs = flat.deduplicate_transactions(
            read_table(spark, source, tables.TRANSACTIONS)
        )
        merged_table.commit(0, stored_txs.selectExpr("*", "'stored' AS origin"))

    parsed = materialize(
        deliveries.parse_deliveries(read_table(spark, source, "block_files"))
    )
    store.write(tables.QUARANTINE, deliveries.get_rejected_deliveries(parsed))
    flat_txs = flat.flat_transactions(
        transactions(deliveries.get_latest_blocks(parsed), repeated)
    )
    delivered_txs = flat.deduplicate_transactions(flat_txs).selectExpr(
        "*", "'delivered' AS origin"
    )
    merged_table.commit(
        merged_table.latest_version() + 1,
        delivered_txs,
        cleared=deliveries.get_valid_blocks(parsed),
    )
    return merged_table.read().select(
        "height", "txid", "hash", "confirmations", "origin"
    )


def block_file_audit(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Return the status of each upload and write rejected uploads to the ``quarantine`` table."""
    parsed = materialize(
        deliveries.parse_deliveries(read_table(spark, source, "block_files"), ())
    )
    open_store(spark, target).write(
        tables.QUARANTINE, deliveries.get_rejected_deliveries(parsed)
    )
    return deliveries.get_delivery_statuses(parsed)


def height_gaps(spark: SparkSession, source: Location) -> DataFrame:
    """List the height ranges that have no valid block file."""
    parsed = deliveries.parse_deliveries(read_table(spark, source, "block_files"), ())
    return deliveries.find_height_gaps(deliveries.get_valid_blocks(parsed))


def infer_block_schema(spark: SparkSession, source: Location) -> DataFrame:
    """List the fields in the block files with their inferred types."""
    return document_fields.infer_schema(read_table(spark, source, "block_files"))


def schema_drift(spark: SparkSession, source: Location) -> DataFrame:
    """List the fields sent by nodes that are missing from the declared schema."""
    return document_fields.find_undeclared_fields(
        read_table(spark, source, "block_files")
    )


@checkpoint_scope()
def _append_new_files(
    store: Store,
    folder: str,
    log: DataFrame | None,
    strict: bool,
    repeated: Sequence[str],
) -> DataFrame:
    with new_blocks(store, tables.TRANSACTIONS, folder, log, strict) as blocks:
        if store.exists(tables.TRANSACTIONS):
            blocks = flat.blocks_not_loaded(blocks, store.read(tables.TRANSACTIONS))
        return tables.write_transactions(
            store, flat.flat_transactions(transactions(blocks, repeated))
        )
