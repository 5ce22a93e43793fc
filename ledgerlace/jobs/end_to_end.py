"""End-to-end pipelines that combine jobs: from block files to clusters, and from spends to the explorer."""

import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace import schemas
from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.jobs import clustering, flat_table
from ledgerlace.operators import explorer, flat
from ledgerlace.operators.blocks import transactions
from ledgerlace.plans.checkpoints import checkpoint_scope, materialize
from ledgerlace.sources import block_files, histogram, tables
from ledgerlace.sources.filesystem import SharedPath
from ledgerlace.sources.intake import new_blocks
from ledgerlace.sources.keyed_table import KeyedTable, create_empty_df
from ledgerlace.sources.stores import (
    Location,
    Store,
    open_folder,
    open_store,
    read_table,
    work_folder,
)

log = logging.getLogger(__name__)

COMBINED_TRANSACTIONS = "combined_txs"


@checkpoint_scope()
def files_to_clusters(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    work_dir: str | None = None,
    blocks_folder: str | None = None,
    repeated: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Combine block files with the stored history, validate, cluster and export the size histogram.

    Files are read from ``blocks_folder`` if given, otherwise from the source's upload log.
    Writes the ``quarantine``, ``combined_txs``, ``repeated_txids`` and ``clusters`` tables to the
    target. An interrupted run resumes at its first incomplete stage. Later runs are incremental: they
    parse only new files and write only changed heights. With a database target, resumed and incremental
    runs must reuse the same ``work_dir``, where the tables are staged.
    """
    source_store = open_store(spark, source)
    target_store = open_store(spark, target)
    work_store = work_folder(target_store, work_dir)
    folder = blocks_folder or work_store.path(block_files.LANDING_FOLDER)
    uploads = None if blocks_folder else source_store.read("block_files")

    def land() -> None:
        if uploads is not None:
            block_files.land_deliveries(uploads, folder)

    def ingest() -> None:
        combined = work_store.keyed_table(
            COMBINED_TRANSACTIONS, tables.SCHEMA_WITH_ORIGIN, ["origin", "height"]
        )
        with new_blocks(work_store, COMBINED_TRANSACTIONS, folder, uploads) as blocks:
            _write_combined_transactions(
                combined, _read_history(source_store), blocks, repeated
            )
        if work_store.location != target_store.location:
            for table in (tables.QUARANTINE, COMBINED_TRANSACTIONS):
                target_store.write(table, work_store.read(table))

    def validate() -> None:
        duplicates = flat_table.txid_counts(
            spark, target_store.location, table=COMBINED_TRANSACTIONS
        )
        target_store.write("repeated_txids", duplicates)

    def cluster() -> None:
        clustering.cluster_flat_table(
            spark,
            target_store.location,
            target_store.location,
            table=COMBINED_TRANSACTIONS,
            preview_rows=0,
        )

    def export() -> None:
        sizes = explorer.cluster_size_histogram(target_store.read(tables.CLUSTERS))
        histogram.write_histogram(sizes, work_store.path(histogram.EXPORT_NAME))

    progress_dir = SharedPath(spark, work_store.path("progress/files_to_clusters"))
    _run_pending_stages(progress_dir, [land, ingest, validate, cluster, export])
    return explorer.with_cluster_size(target_store.read(tables.CLUSTERS))


@checkpoint_scope()
def refresh_explorer(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge new spends into the stored clusters, publish them, and answer the requests from that table.

    The merged clusters and size histogram are stored in the target, or in ``work_dir`` for a database
    target. The target's ``clusters`` table is replaced only once the new one is fully written;
    ``cluster_lookup --table clusters`` serves it. Responses are written to the ``answers`` table.
    """
    target_store = open_store(spark, target)
    work_store = work_folder(target_store, work_dir)
    merged = clustering.merge_into_stored_clusters(spark, source, work_store.location)
    sorted_clusters = merged.select("id", "component", "is_new").sortWithinPartitions(
        "component"
    )
    published = target_store.write(tables.CLUSTERS, sorted_clusters)

    export_path = work_store.path(histogram.EXPORT_NAME)
    histogram.write_histogram(explorer.cluster_size_histogram(published), export_path)
    requests = read_table(spark, source, "explorer_requests")
    answers = explorer.answer_with_growth(
        requests, published, histogram.read_histogram(spark, export_path)
    )
    return target_store.write("answers", answers)


def superseded_folders(spark: SparkSession, source: str) -> DataFrame:
    """List a target's overwritten tables and compacted commits, which can be deleted to free space."""
    paths = open_folder(spark, source).superseded_folders()
    return spark.range(1).select(
        F.explode(F.lit(paths).cast("array<string>")).alias("path")
    )


def _read_history(source_store: Store) -> DataFrame:
    if source_store.exists(tables.TRANSACTIONS):
        return source_store.read(tables.TRANSACTIONS).select(
            *schemas.TABLES[tables.TRANSACTIONS].names
        )
    log.warning(
        "The source has no table %s; starting without history.", tables.TRANSACTIONS
    )
    return create_empty_df(source_store.spark, schemas.TABLES[tables.TRANSACTIONS])


def _write_combined_transactions(
    combined: KeyedTable, history: DataFrame, blocks: DataFrame, repeated: Sequence[str]
) -> None:
    """Overwrite the transactions at the heights in ``blocks`` and at those where ``history`` has changed."""
    version = combined.latest_version() + 1
    replaced_keys = blocks.selectExpr("'delivered' AS origin", "height")
    if version:
        previous_history = combined.read().filter("origin = 'stored'").drop("origin")
        stale_heights = materialize(flat.differing_heights(previous_history, history))
        history = history.join(
            stale_heights,
            history["height"].eqNullSafe(stale_heights["height"]),
            "left_semi",
        )
        replaced_keys = replaced_keys.union(
            stale_heights.selectExpr("'stored'", "height")
        )
    txs = flat.flat_transactions(transactions(blocks, repeated))
    incoming_txs = txs.selectExpr("*", "'delivered' AS origin")
    combined.commit(
        version,
        incoming_txs.unionByName(history.selectExpr("*", "'stored' AS origin")),
        replaced_keys,
    )


def _run_pending_stages(
    progress_dir: SharedPath, stages: Sequence[Callable[[], None]]
) -> None:
    """Resume the latest run, skipping stages with a completion marker, or start a new run if it finished."""
    final_stage_markers = progress_dir.glob(f"*/{stages[-1].__name__}")
    last_run = (
        int(posixpath.basename(posixpath.dirname(final_stage_markers[-1])))
        if final_stage_markers
        else 0
    )
    for stage in stages:
        marker = progress_dir / f"{last_run + 1:08d}" / stage.__name__
        if marker.exists():
            log.info("Stage '%s' is already done.", stage.__name__)
        else:
            stage()
            marker.touch()
