"""Address clustering with the multi-input heuristic: co-spent addresses probably share an owner.

A cluster table has the columns ``(id, component)``, with one row per address that has been spent
from and the cluster's smallest address as its component. ``spends`` is any DataFrame with the
columns ``(txid, address)``, such as the resolved inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.functions.dates import utc_month
from ledgerlace.graph.components import cluster_members
from ledgerlace.graph.growth import component_changes
from ledgerlace.operators import flat, heuristics
from ledgerlace.operators.ledger import Ledger
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import skew_join, union_all, with_group_totals


def address_vertices(spends: DataFrame) -> DataFrame:
    """Return one ``(id)`` vertex for each address that has been spent from."""
    return spends.selectExpr("address AS id").dropna().distinct()


def tx_anchor_address(spends: DataFrame) -> DataFrame:
    """Return ``(txid, anchor)``, where the anchor is the smallest non-null input address."""
    return spends.groupBy("txid").agg(F.min("address").alias("anchor"))


def attach_anchor(spends: DataFrame) -> DataFrame:
    """Add the transaction's ``anchor`` address to each spend."""
    spends_with_anchor = skew_join(spends, tx_anchor_address(spends), "txid", "left")
    return spends_with_anchor.select(*spends.columns, "anchor")


def star_edges(spends_with_anchor: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` edges from each input address to its anchor, without self-loops."""
    return (
        spends_with_anchor.selectExpr("address AS src", "anchor AS dst")
        .filter("src <> dst")
        .distinct()
    )


def address_graph(spends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the vertices and edges of the co-spend graph, with one star per transaction."""
    spends = materialize(spends.select("txid", "address"))
    return address_vertices(spends), star_edges(attach_anchor(spends))


def to_memberships(spends: DataFrame) -> DataFrame:
    """Convert spends to the graph algorithms' ``(link, id)`` schema, with each transaction as a link."""
    return spends.selectExpr("txid AS link", "address AS id")


def cluster_spends(spends: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """Build the cluster table from ``spends``. Rows with a null txid create no links."""
    return cluster_members(to_memberships(spends), checkpoint_dir)


def cluster_addresses(ledger: Ledger, checkpoint_dir: str | None = None) -> DataFrame:
    """Build the cluster table from a typed ledger."""
    return cluster_spends(ledger.spends(), checkpoint_dir)


def cluster_flat_table(
    flat_txs: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Build the cluster table from the flat transactions table, matching entries as strings."""
    ledger = Ledger(
        flat.explode_input_entries(flat_txs), flat.explode_output_entries(flat_txs)
    )
    return cluster_addresses(ledger, checkpoint_dir)


def cluster_height_range(
    ledger: Ledger, start: int, end: int | None = None
) -> DataFrame:
    """Cluster the inputs from height ``start`` to ``end``; they may spend outputs from any height."""
    inputs = ledger.stored_inputs.filter(F.col("height") >= start)
    if end is not None:
        inputs = inputs.filter(F.col("height") <= end)
    return cluster_addresses(Ledger(inputs, ledger.stored_outputs))


def cluster_without_coinjoins(ledger: Ledger) -> DataFrame:
    """Cluster addresses, ignoring links from CoinJoin candidates but keeping their addresses."""
    coinjoins = materialize(
        heuristics.coinjoin_candidates(ledger).selectExpr("txid", "true AS joint")
    )
    flagged_spends = skew_join(ledger.spends(), coinjoins, "txid", "left")
    return cluster_spends(
        flagged_spends.selectExpr("if(joint, NULL, txid) AS txid", "address")
    )


def cluster_with_change(ledger: Ledger) -> DataFrame:
    """Cluster addresses, adding each probable change address to its sender's cluster."""
    spends = materialize(ledger.spends())
    change_outputs = heuristics.change_outputs(ledger, spends)
    return cluster_spends(spends.unionByName(change_outputs.select("txid", "address")))


def cluster_across_chains(ledgers: Sequence[Ledger]) -> DataFrame:
    """Return ``(id, component, n_chains)`` for chains that share addresses but no outputs or txids."""
    spends = materialize(
        union_all(
            ledger.spends().dropna().withColumn("chain", F.lit(chain_index))
            for chain_index, ledger in enumerate(ledgers)
        )
    )
    clusters = cluster_spends(
        spends.selectExpr("concat_ws(':', chain, txid) AS txid", "address")
    )
    chain_counts = spends.groupBy(F.col("address").alias("id")).agg(
        F.expr("bigint(bit_count(bit_or(shiftleft(1L, chain)))) AS n_chains")
    )
    return clusters.join(chain_counts, "id")


def merge_into_stored(
    stored_clusters: DataFrame, spends: DataFrame, previous_merge: DataFrame
) -> DataFrame:
    """Merge new spends into stored clusters with numeric ids, without reprocessing their history.

    Returns ``(id, component, stored_component, is_new)``; ``stored_component`` is the smallest stored
    cluster id in the merged cluster. ``previous_merge`` is the last merge's result, or empty. Each
    stored or previously merged cluster acts as a synthetic transaction, so it is never split.
    """
    stored_clusters = stored_clusters.filter("id IS NOT NULL")
    links = [
        stored_clusters.selectExpr("'stored:' || component AS link", "id"),
        previous_merge.selectExpr("'merged:' || component AS link", "id"),
        spends.selectExpr("'spent:' || txid AS link", "address AS id"),
    ]
    stored_components = stored_clusters.groupBy("id").agg(
        F.min("component").alias("number")
    )
    merged = materialize(
        cluster_members(union_all(links)).join(stored_components, "id", "left")
    )
    labelled = with_group_totals(
        merged, "component", F.min("number").alias("stored_component")
    )
    return labelled.selectExpr(
        "id", "component", "stored_component", "number IS NULL AS is_new"
    )


def cluster_changes(
    existing_clusters: DataFrame, spends: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute incremental changes from new ``spends`` and the existing cluster rows for their addresses.

    Returns the added rows ``(id, component)``, and ``(component, merged_into)`` for renamed clusters.
    Existing addresses are replaced by their components first, so only the new spends are clustered.
    """
    existing_clusters = materialize(existing_clusters)
    memberships = skew_join(to_memberships(spends), existing_clusters, "id", "left")
    merges = materialize(
        cluster_members(memberships.selectExpr("link", "coalesce(component, id) AS id"))
    )

    affected_components = existing_clusters.selectExpr("component AS id").distinct()
    renames = (
        merges.filter("id <> component")
        .join(affected_components, "id")
        .toDF("component", "merged_into")
    )
    return merges.join(affected_components, "id", "left_anti"), renames


def cluster_growth(ledger: Ledger) -> DataFrame:
    """Return cluster counts and sizes as of the end of each month that has inputs."""
    month = utc_month(F.col("time")).alias("month")
    # One row per month keeps this table small enough for the unpartitioned windows and broadcast below.
    month_window = Window.orderBy("month")
    months = ledger.stored_inputs.select(month).distinct()
    months = checkpoint(
        months.withColumn("period", F.row_number().over(month_window) - 1)
    )

    spends = ledger.spends("time").select("txid", "address", month)
    spends = materialize(spends.join(F.broadcast(months.rows), "month").drop("month"))
    # Anchor on an address from the earliest period, so each edge's destination exists by the edge's period.
    spends_with_anchor = with_group_totals(
        spends, "txid", F.expr("min(struct(period, address)) AS anchor")
    )
    endpoints = (F.col("address").alias("src"), F.col("anchor.address").alias("dst"))
    edges = spends_with_anchor.groupBy(*endpoints).agg(F.min("period").alias("period"))

    changes = months.rows.join(
        component_changes(edges, months.count), "period", "left"
    ).fillna(0)
    return changes.select(
        "month",
        F.sum("added_vertices").over(month_window).alias("n_addresses"),
        F.sum("added_components").over(month_window).alias("n_clusters"),
        F.sum("added_singles").over(month_window).alias("n_single"),
        F.max("largest_touched").over(month_window).alias("max_size"),
    )
