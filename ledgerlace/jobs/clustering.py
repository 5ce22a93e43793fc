"""Jobs that cluster addresses by probable owner and evaluate cluster quality."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.graph import components
from ledgerlace.operators import (
    blocks,
    cluster_quality,
    clustering,
    explorer,
    superclusters,
    tags,
)
from ledgerlace.operators.ledger import Ledger
from ledgerlace.plans.checkpoints import checkpoint_scope, materialize
from ledgerlace.schemas import BOOLEAN, LEDGER_FIELDS, LONG, TEXT, nullable_struct
from ledgerlace.sources import tables
from ledgerlace.sources.stores import Location, open_folder, open_store, read_table
from ledgerlace.sources.tables import read_ledger, read_ownership

MERGED_CLUSTERS_SCHEMA = nullable_struct(
    id=TEXT, component=TEXT, stored_component=LONG, is_new=BOOLEAN
)


@checkpoint_scope()
def cluster_addresses(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Cluster the addresses that fund the same transactions, and overwrite the ``clusters`` table."""
    clusters = clustering.cluster_addresses(read_ledger(spark, source), checkpoint_dir)
    return tables.write_clusters(open_store(spark, target), clusters)


@checkpoint_scope()
def cluster_flat_table(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint_dir: str | None = None,
    table: str = tables.TRANSACTIONS,
    preview_rows: int = 100,
) -> DataFrame:
    """Cluster the addresses in a flat table, overwrite the ``clusters`` table and print a preview."""
    columns = ["txid", "vin_txid", "vin_vout", "vout_n", "vout_addresses"]
    txs = tables.read_transactions(open_store(spark, source), columns, table)
    clusters = clustering.cluster_flat_table(txs, checkpoint_dir)
    written = tables.write_clusters(open_store(spark, target), clusters)
    if preview_rows:
        explorer.cluster_preview(written, preview_rows).show(
            preview_rows, truncate=False
        )
    return written


def address_vertices(spark: SparkSession, source: Location) -> DataFrame:
    """List the vertices of the co-spend graph: the addresses that have been spent from."""
    return clustering.address_vertices(read_ledger(spark, source).spends())


def tx_anchor_address(spark: SparkSession, source: Location) -> DataFrame:
    """List the anchor (smallest input address) of each transaction that has one."""
    return clustering.tx_anchor_address(read_ledger(spark, source).spends())


def attach_anchor(spark: SparkSession, source: Location) -> DataFrame:
    """Enrich every input with its address and its transaction's anchor."""
    resolved = read_ledger(spark, source).resolved([], ["address"])
    return clustering.attach_anchor(
        materialize(resolved.select("txid", "vin_index", "address"))
    )


def star_edges(spark: SparkSession, source: Location) -> DataFrame:
    """List the edges of the co-spend graph, from each input address to its transaction's anchor."""
    _, edges = clustering.address_graph(read_ledger(spark, source).spends())
    return edges


@checkpoint_scope()
def address_graph(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write the co-spend graph to ``vertices`` and ``edges``, and return each vertex with its edges."""
    vertices, edges = clustering.address_graph(read_ledger(spark, source).spends())
    store = open_store(spark, target)
    vertices = store.write("vertices", vertices)
    edges = store.write("edges", edges)
    return vertices.join(edges.withColumnRenamed("src", "id"), "id", "left")


def connected_components(
    spark: SparkSession, source: Location, checkpoint_dir: str | None = None
) -> DataFrame:
    """Label the connected components of a stored graph, falling back to the ledger's co-spend graph."""
    store = open_store(spark, source)
    if store.exists("edges"):
        vertices = store.read("vertices")
        edges = store.read("edges")
    else:
        vertices, edges = clustering.address_graph(read_ledger(spark, source).spends())
    return components.connected_components(vertices, edges, checkpoint_dir)


def cluster_height_range(
    spark: SparkSession, source: Location, start: int = 0, end: int | None = None
) -> DataFrame:
    """Cluster only the spends in a height range, resolving them against outputs from any height."""
    return clustering.cluster_height_range(read_ledger(spark, source), start, end)


def cluster_recent_spending(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster only the spends from height 400,000 onward, where the subset for trial runs ends."""
    return cluster_height_range(spark, source, start=400_000)


def cluster_without_coinjoins(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster addresses, excluding CoinJoin transactions because their inputs have different owners."""
    return clustering.cluster_without_coinjoins(read_ledger(spark, source))


def cluster_with_change(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster addresses, linking each transaction's probable change address to its sender."""
    return clustering.cluster_with_change(read_ledger(spark, source))


def cluster_across_chains(spark: SparkSession, source: str) -> DataFrame:
    """Cluster addresses across two forked chains: the typed ledger and ``chain_blocks``."""
    txs = tables.read_chain_transactions(spark, source, LEDGER_FIELDS)
    fork = Ledger(blocks.explode_inputs(txs), blocks.explode_outputs(txs))
    return clustering.cluster_across_chains([read_ledger(spark, source), fork])


@checkpoint_scope()
def merge_into_stored_clusters(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Extend ``stored_clusters`` with the ledger, and upsert the result into ``merged_clusters``.

    Merges from previous runs are preserved in the target, and only changed rows are written.
    """
    table = open_folder(spark, target).keyed_table(
        "merged_clusters", MERGED_CLUSTERS_SCHEMA, ["id"]
    )
    existing = table.read()
    merged = clustering.merge_into_stored(
        read_table(spark, source, "stored_clusters"),
        read_ledger(spark, source).spends(),
        existing,
    )
    table.commit(table.latest_version() + 1, merged.subtract(existing))
    return table.read()


def cluster_growth(spark: SparkSession, source: Location) -> DataFrame:
    """Report monthly cluster growth and merges."""
    return clustering.cluster_growth(read_ledger(spark, source))


def cluster_run_diff(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Compare a new clustering with ``stored_clusters`` to find which clusters merged or split."""
    new_clusters = read_ownership(spark, source, clusters_from).clusters
    return cluster_quality.compare_cluster_runs(
        read_table(spark, source, "stored_clusters"), new_clusters
    )


def cluster_tag_agreement(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Measure the clustering's precision and recall on the addresses whose entity is known."""
    clusters = read_ownership(spark, source, clusters_from).clusters
    return tags.tag_agreement(clusters, read_table(spark, source, "address_tags"))


def cluster_weak_links(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """List the transactions that are articulation points of a cluster, the likeliest false merges."""
    return cluster_quality.find_articulation_transactions(
        read_ownership(spark, source, clusters_from)
    )


def split_superclusters(
    spark: SparkSession,
    source: Location,
    min_size: int = 50,
    hub_txs: int = 50,
    clusters_from: Location | None = None,
) -> DataFrame:
    """Split the superclusters created by mixers and shared services into plausible owners."""
    ownership = read_ownership(spark, source, clusters_from)
    return superclusters.split_superclusters(ownership, min_size, hub_txs)
