"""Split superclusters, in which the addresses of many owners have been merged.

Two things cause false merges: multi-party transactions, and service hub addresses that are
co-spent with their customers' coins. Excluding both kinds of links leaves cores connected by
ordinary spending. The excluded links then become weighted edges between cores, and a core is merged
with its strongest neighbour if that edge's weight is high relative to its own internal link count.
Two cores also merge if their edge is repeated and strong for both, as between one owner's hubs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.components import cluster_members, connected_components
from ledgerlace.operators.heuristics import equal_outputs
from ledgerlace.operators.owners import Ownership
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join, with_group_totals

# Confidence that a transaction's inputs share an owner. In a multi-party transaction each owner
# receives an output or two, often of equal value, whereas a single payer rarely creates more than two.
LINK_CONFIDENCE_SQL = """CASE WHEN n_outputs IS NULL OR n_outputs <= 2 THEN 1D
                WHEN n_outputs > 2 * n_addresses + 2 THEN 1D
                WHEN n_equal >= 2 THEN 0.1D
                ELSE 0.5D END"""

# To merge, a core needs an edge weight of at least 1 (one full-confidence transaction) and at least
# this fraction of its internal transaction count.
MIN_EDGE_WEIGHT_SHARE = 0.25
# An edge counts as repeated if its weight reaches this many full-confidence transactions.
REPEATED_EDGE_WEIGHT = 3


def split_superclusters(
    ownership: Ownership, min_size: int = 50, hub_txs: int = 50
) -> DataFrame:
    """Return ``(id, component, community, community_size)`` for every clustered address.

    A community is identified by its smallest address and never spans clusters. Clusters smaller than
    ``min_size`` are not split. A hub is an address co-spent in at least ``hub_txs`` transactions.
    """
    cluster_sizes = ownership.clusters.groupBy("component").count()
    superclusters = cluster_sizes.filter(F.col("count") >= min_size)
    links = skew_join(
        ownership.co_spends, superclusters, "component", "left_semi"
    ).drop("component")
    links = _weight_links(materialize(links), ownership, hub_txs)

    cores = cluster_members(links.selectExpr("if(binds, link, NULL) AS link", "id"))
    cores = materialize(cores.withColumnRenamed("component", "core"))
    merged_cores = connected_components(
        cores.selectExpr("core AS id"), _select_strong_edges(links, cores)
    )
    communities = skew_join(cores, merged_cores.toDF("core", "community"), "core")
    labelled = ownership.clusters.join(communities, "id", "left").selectExpr(
        "id", "component", "coalesce(community, component) AS community"
    )
    with_sizes = with_group_totals(
        materialize(labelled), "community", F.expr("count(*) AS community_size")
    )
    return with_sizes.select("id", "component", "community", "community_size")


def _weight_links(links: DataFrame, ownership: Ownership, hub_txs: int) -> DataFrame:
    """Return ``(link, id, trust, binds)``; ``binds`` flags full-confidence links to non-hub addresses."""
    output_stats = equal_outputs(ownership.ledger).withColumnRenamed("txid", "link")
    txs = (
        links.groupBy("link")
        .agg(F.count("*").alias("n_addresses"))
        .join(output_stats, "link", "left")
    )
    flagged_links = with_group_totals(
        links, "id", (F.count("*") >= hub_txs).alias("is_hub")
    )
    weighted_links = skew_join(
        flagged_links, txs.selectExpr("link", f"{LINK_CONFIDENCE_SQL} AS trust"), "link"
    )
    return materialize(
        weighted_links.selectExpr("*", "trust = 1 AND NOT is_hub AS binds")
    )


def _select_strong_edges(links: DataFrame, cores: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` edges between cores that should be merged."""
    link_cores = materialize(
        skew_join(links, cores, "id")
        .groupBy("link", "trust", "core")
        .agg(
            F.count_if("binds").alias("n_bound"),
            F.expr("struct(max(is_hub), count(*)) AS stake"),
        )
    )
    n_inner = F.expr("count_if(n_bound > 1) AS n_inner")
    internal_counts = link_cores.groupBy(F.col("core").alias("src")).agg(n_inner)
    edges = skew_join(_build_weighted_edges(link_cores), internal_counts, "src")
    strong_edges = materialize(
        edges.filter(f"tie >= greatest(1, {MIN_EDGE_WEIGHT_SHARE} * n_inner)")
    )
    strongest_edges = strong_edges.groupBy("src").agg(
        F.expr("max(struct(tie, dst)).dst AS dst")
    )
    repeated_edges = strong_edges.filter(F.col("tie") >= REPEATED_EDGE_WEIGHT)
    mutual_edges = repeated_edges.select("src", "dst").intersect(
        repeated_edges.select("dst", "src")
    )
    return strongest_edges.union(mutual_edges)


def _build_weighted_edges(link_cores: DataFrame) -> DataFrame:
    """Return weighted edges ``(src, dst, tie)`` in both directions.

    A transaction's confidence is split evenly over the edges from its lead core to its other cores.
    """
    lead_core = F.expr("max(struct(stake, core)).core AS lead")
    edge_pair_sql = (
        "array(struct(core AS src, lead AS dst), struct(lead AS src, core AS dst))"
    )
    return (
        with_group_totals(link_cores, "link", lead_core, F.count("*").alias("n_cores"))
        .filter("core <> lead")
        .selectExpr(f"inline({edge_pair_sql})", "trust / (n_cores - 1) AS weight")
        .groupBy("src", "dst")
        .agg(F.round(F.sum("weight"), 9).alias("tie"))
    )
