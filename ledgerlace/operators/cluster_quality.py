"""Clustering quality checks: run comparison, link evidence and articulation transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.bipartite import shortest_paths
from ledgerlace.graph.cuts import split_components_by_link
from ledgerlace.graph.packing import ROWS_PER_TASK
from ledgerlace.operators.explorer import resolve_components
from ledgerlace.operators.owners import Ownership
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import with_group_totals


def compare_cluster_runs(
    stored_clusters: DataFrame, new_clusters: DataFrame
) -> DataFrame:
    """Classify each cluster overlap between two runs as 'same', 'merged', 'split' or 'mixed'."""
    baseline = resolve_components(stored_clusters).withColumnRenamed(
        "component", "stored_component"
    )
    by_cluster_pair = new_clusters.join(baseline, "id").groupBy(
        "stored_component", "component"
    )
    overlaps = materialize(by_cluster_pair.agg(F.count("*").alias("n_shared")))
    merge_flags = overlaps.groupBy("component").agg(F.expr("count(*) > 1 AS merged"))
    relation_sql = """CASE WHEN merged AND split THEN 'mixed' WHEN merged THEN 'merged'
                       WHEN split THEN 'split' ELSE 'same' END AS relation"""
    return (
        with_group_totals(overlaps, "stored_component", F.expr("count(*) > 1 AS split"))
        .join(materialize(merge_flags), "component")
        .selectExpr("stored_component", "component", "n_shared", relation_sql)
    )


def link_evidence(
    ownership: Ownership, addresses: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return every address clustered with one of ``addresses``, with the next hop on its shortest path.

    The columns are ``(address, hops, via_address, via_txid)``. Following ``via_address`` from row
    to row leads back to a source address through the fewest transactions.
    """
    source_ids = addresses.selectExpr("address AS id").distinct()
    sources = materialize(ownership.clusters.join(source_ids, "id", "left_semi"))
    paths = shortest_paths(ownership.co_spends, sources, rows_per_task)
    return paths.toDF("address", "hops", "via_address", "via_txid")


def find_articulation_transactions(
    ownership: Ownership, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Find transactions whose removal splits a cluster into two or more multi-address components."""
    subcomponents = split_components_by_link(ownership.co_spends, rows_per_task)
    # The list stays small: n addresses yield at most sqrt(2n) distinct sizes, and two of each suffice.
    sizes_sql = "flatten(collect_list(array_repeat(size, int(least(count, 2)))))"
    return (
        subcomponents.groupBy("link", "component", "size")
        .count()
        .groupBy("link", "component")
        .agg(
            F.sum("count").alias("n_pieces"),
            F.expr(f"sort_array({sizes_sql}, false) AS sizes"),
        )
        .selectExpr(
            "link AS txid",
            "component",
            "n_pieces",
            "sizes[0] AS largest_piece",
            "sizes[1] AS second_piece",
        )
        .filter("second_piece > 1")
    )
