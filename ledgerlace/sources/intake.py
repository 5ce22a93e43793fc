"""Incremental ingestion of a folder of block files, so that reruns process only new files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.operators import deliveries
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.sources import block_files
from ledgerlace.sources.stores import Store
from ledgerlace.sources.tables import QUARANTINE


@contextmanager
def new_blocks(
    store: Store,
    table: str,
    folder: str,
    log: DataFrame | None = None,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Yield the latest valid block per height from files not yet processed for ``table``.

    Invalid files are appended to the ``quarantine`` table, or raise an error if ``strict``. File
    statuses are appended to the ``<table>_files`` manifest only when the context exits successfully,
    so the files of a failed run are reprocessed. The manifest is ignored if ``table`` does not exist.
    ``log`` is the upload log from which the files were landed, if any.
    """
    manifest_table = f"{table}_files"
    processed_df = (
        store.read(manifest_table)
        if store.exists(manifest_table) and store.exists(table)
        else None
    )
    files_df = block_files.read_deliveries(store.spark, folder, skipped=processed_df)
    if log is None:
        files_df = files_df.unionByName(
            _exclude_known_files(
                block_files.read_empty_deliveries(store.spark, folder), processed_df
            )
        )
    parsed_df = materialize(deliveries.parse_deliveries(files_df))

    rejected_df = block_files.with_logged_names(
        deliveries.get_rejected_deliveries(parsed_df), log
    )
    if strict:
        deliveries.require_all_valid(rejected_df)
    quarantined_df = store.read(QUARANTINE) if store.exists(QUARANTINE) else None
    store.write(
        QUARANTINE, _exclude_known_files(rejected_df, quarantined_df), append=True
    )

    blocks_df = deliveries.get_latest_blocks(parsed_df)
    if processed_df is not None:
        previous_df = processed_df.groupBy("height").agg(
            F.max("delivery_id").alias("earlier_id")
        )
        is_superseded = "coalesce(earlier_id > delivery_id, false)"
        blocks_df = (
            blocks_df.join(previous_df, "height", "left")
            .filter(f"NOT {is_superseded}")
            .drop("earlier_id")
        )
    yield blocks_df
    store.write(
        manifest_table,
        parsed_df.select(*block_files.FILE_KEY, "status", "block.height"),
        append=True,
    )


def _exclude_known_files(files_df: DataFrame, known_df: DataFrame | None) -> DataFrame:
    if known_df is None:
        return files_df
    join_key = F.struct(*block_files.FILE_KEY).alias("_file")
    return (
        files_df.select("*", join_key)
        .join(known_df.select(join_key), "_file", "left_anti")
        .drop("_file")
    )
