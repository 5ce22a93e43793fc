"""Find the subcomponents that result from removing a single link from a component.

Follows Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm" (1985), on a
breadth-first spanning tree. Components that fit in one task use arrays; larger ones use joins.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.arrays import (
    ArrayForest,
    encode_vertices,
    shortest_distances,
    label_components,
)
from ledgerlace.graph.bipartite import LINK_PREFIX, MEMBER_PREFIX, membership_edges
from ledgerlace.graph.components import connected_components
from ledgerlace.graph.distances import distances_from
from ledgerlace.graph.forests import Forest
from ledgerlace.graph.packing import ROWS_PER_TASK, pack_components
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join, union_all, with_running_total


def split_components_by_link(
    memberships: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one ``(component, link, size)`` row per subcomponent left after removing the link.

    ``memberships (component, link, id)`` must have no duplicates, and each component must be labelled
    with one of its ids. ``size`` counts ids. Links that are not articulation points produce no rows.
    """
    small_bins, large_edges = pack_components(
        membership_edges(memberships), rows_per_task
    )
    subcomponents = small_bins.applyInArrow(
        _split_components_in_bin, "component string, link string, size long"
    )
    if large_edges is not None:
        subcomponents = subcomponents.unionByName(
            _split_components_by_joins(large_edges, rows_per_task)
        )
    return subcomponents.withColumn("link", F.expr("substring(link, 2)"))


def _split_components_in_bin(edges: pa.Table) -> pa.Table:
    """Run the algorithm of :func:`_split_components_by_joins` on in-memory arrays."""
    vertex_ids, src, dst = encode_vertices(edges)
    is_member = pc.starts_with(vertex_ids, MEMBER_PREFIX).to_numpy(zero_copy_only=False)
    root = np.empty(len(vertex_ids), int)
    root_ids = pc.binary_join_element_wise(MEMBER_PREFIX, edges["component"], "")
    root[src] = root[dst] = pc.index_in(root_ids, vertex_ids).to_numpy()

    depth = shortest_distances(
        len(vertex_ids), src, dst, np.ones_like(src), np.unique(root)
    )
    deeper, shallower = np.where(depth[src] > depth[dst], (src, dst), (dst, src))
    parent = np.full(len(vertex_ids), -1)
    parent[deeper] = shallower
    is_cross_edge = parent[deeper] != shallower
    forest = ArrayForest(parent)
    block = _label_biconnected_components(
        forest, deeper[is_cross_edge], shallower[is_cross_edge]
    )

    n_members = forest.over_subtrees(is_member.astype(int), np.add)
    children = forest.children
    detached = children[
        ~is_member[parent[children]] & (block[children] != block[parent[children]])
    ]
    subtrees = pa.table(
        {
            "link": parent[detached],
            "block": block[detached],
            "size": n_members[detached],
        }
    )
    subcomponents = subtrees.group_by(["link", "block"], use_threads=False).aggregate(
        [("size", "sum")]
    )
    detached_totals = subtrees.group_by("link", use_threads=False).aggregate(
        [("size", "sum")]
    )
    root_side_sizes = (
        n_members[root[detached_totals["link"].to_numpy()]]
        - detached_totals["size_sum"].to_numpy()
    )
    links = np.append(
        subcomponents["link"].to_numpy(), detached_totals["link"].to_numpy()
    )
    return pa.table(
        {
            "component": pc.utf8_slice_codeunits(
                vertex_ids.take(root[links]), len(MEMBER_PREFIX)
            ),
            "link": vertex_ids.take(links),
            "size": np.append(subcomponents["size_sum"].to_numpy(), root_side_sizes),
        }
    )


def _label_biconnected_components(
    forest: ArrayForest, cross_src: np.ndarray, cross_dst: np.ndarray
) -> np.ndarray:
    """Label each vertex's parent edge with its biconnected component, given the cross edges."""
    subtree_sizes, preorder = forest.sizes_and_preorder()
    endpoints = np.append(cross_src, cross_dst)
    peer_preorder = preorder[np.append(cross_dst, cross_src)]
    low, high = preorder.copy(), preorder.copy()
    np.minimum.at(low, endpoints, peer_preorder)
    np.maximum.at(high, endpoints, peer_preorder)
    low = forest.over_subtrees(low, np.minimum)
    high = forest.over_subtrees(high, np.maximum)

    children = forest.children
    parents = forest.parents
    exits_subtree = (low[children] < preorder[parents]) | (
        high[children] >= (preorder + subtree_sizes)[parents]
    )
    auxiliary_edges = np.append(cross_src, children[exits_subtree]), np.append(
        cross_dst, parents[exits_subtree]
    )
    return label_components(len(preorder), *auxiliary_edges)


def _split_components_by_joins(edges: DataFrame, rows_per_task: int) -> DataFrame:
    """Split large components using joins.

    Removing a link detaches its children that share no cycle with its parent, giving one
    subcomponent per biconnected component (block).
    """
    roots = (
        edges.select("component")
        .distinct()
        .selectExpr("*", f"'{MEMBER_PREFIX}' || component AS id")
    )
    roots = materialize(roots)
    oriented_edges = materialize(
        _orient_edges_by_depth(edges, distances_from(edges, roots, rows_per_task))
    )
    parents = oriented_edges.groupBy("component", "id").agg(
        F.min("above").alias("parent")
    )
    tree = materialize(union_all([parents, roots]))
    cross_edges = oriented_edges.join(
        tree.selectExpr("id", "parent AS above"), ["id", "above"], "left_anti"
    )
    cross_edges = materialize(cross_edges.selectExpr("id AS src", "above AS dst"))

    vertices = materialize(_with_subtree_stats(tree, cross_edges))
    # Each vertex represents its parent edge. Two such edges share a cycle if a cross edge joins
    # their vertices, or if the child's subtree has an edge leaving the parent's subtree.
    preorder_ranges = vertices.selectExpr(
        "id AS parent", "number AS first", "number + n_vertices AS beyond"
    )
    exiting_subtrees = vertices.join(preorder_ranges, "parent").filter(
        "lowest < first OR highest >= beyond"
    )
    auxiliary_edges = cross_edges.union(exiting_subtrees.select("id", "parent"))
    blocks = connected_components(
        vertices, auxiliary_edges, rows_per_task=rows_per_task
    )
    blocks = materialize(blocks.withColumnRenamed("component", "block"))

    subcomponents = materialize(
        vertices.filter(F.col("parent").startswith(LINK_PREFIX))
        .join(blocks, "id")
        .join(blocks.toDF("parent", "parent_block"), "parent")
        .filter("block <> parent_block")
        .groupBy("component", F.col("parent").alias("link"), "block")
        .agg(F.sum("n_members").alias("size"))
        .drop("block")
    )
    detached_totals = subcomponents.groupBy("component", "link").agg(
        F.sum("size").alias("lost")
    )
    totals = vertices.filter("parent IS NULL").select("component", "n_members")
    root_side_sizes = detached_totals.join(totals, "component").selectExpr(
        "component", "link", "n_members - lost"
    )
    return subcomponents.union(root_side_sizes)


def _orient_edges_by_depth(edges: DataFrame, depths: DataFrame) -> DataFrame:
    """Orient each edge toward the root as ``(component, id, above)``. Endpoints always differ in depth."""
    depths = materialize(depths)
    return (
        edges.join(depths.toDF("src", "src_depth"), "src")
        .join(depths.toDF("dst", "dst_depth"), "dst")
        .selectExpr(
            "component",
            "if(src_depth > dst_depth, src, dst) AS id",
            "if(src_depth > dst_depth, dst, src) AS above",
        )
    )


def _with_subtree_stats(tree: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Add each vertex's preorder index, and its subtree's sizes and lowest and highest reachable indices."""
    forest = Forest(tree)
    counts = tree.selectExpr(
        "id",
        "1L AS n_vertices",
        f"bigint(startswith(id, '{MEMBER_PREFIX}')) AS n_members",
    )
    subtree_sizes = tree.join(
        forest.over_subtrees(counts, n_vertices=F.sum, n_members=F.sum), "id"
    )

    children = with_running_total(
        subtree_sizes.dropna(), ["parent"], ["id"], F.col("n_vertices"), "upto"
    )
    offsets = children.selectExpr("id", "upto - n_vertices + 1 AS number").union(
        tree.filter("parent IS NULL").selectExpr("id", "0L")
    )
    preorder = forest.over_root_paths(offsets, number=F.sum)

    arcs = cross_edges.union(cross_edges.select("dst", "src")).toDF("id", "peer")
    peer_preorder = skew_join(
        arcs, preorder.withColumnRenamed("id", "peer"), "peer"
    ).drop("peer")
    local_bounds = preorder.unionByName(peer_preorder).groupBy("id")
    local_bounds = local_bounds.agg(
        F.min("number").alias("lowest"), F.max("number").alias("highest")
    )
    subtree_bounds = forest.over_subtrees(
        materialize(local_bounds), lowest=F.min, highest=F.max
    )
    return subtree_sizes.join(preorder, "id").join(subtree_bounds, "id")
