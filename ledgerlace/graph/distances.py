"""Multi-source shortest path distances.

Components that fit in one task are searched in memory. Larger ones are searched with one join per
step, which would take thousands of joins along the long chains typical of these graphs. To avoid
that, vertices of degree at most three are bypassed first, a random subset in each pass, and their
distances are derived from their neighbours afterwards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.arrays import UNREACHED, encode_vertices, shortest_distances
from ledgerlace.graph.packing import ROWS_PER_TASK, pack_components
from ledgerlace.plans.buckets import bucket_by_key, build_bucket_filter
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import skew_join, union_all

# Virtual vertex at distance 0 from all sources. No real vertex may have this id.
SUPER_SOURCE = ""

# Bypassing a vertex of degree at most three never increases the edge count.
MAX_BYPASSED_DEGREE = 3
# Each pass shortens a chain by about a third, for a total reduction factor of roughly 17,000.
MAX_BYPASS_PASSES = 24


def distances_from(
    edges: DataFrame, sources: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``(id, distance)`` for every reachable vertex, counting edges from the nearest source.

    ``edges (component, src, dst)`` are undirected and must have no self-loops or duplicates.
    ``sources`` are distinct ``(component, id)`` rows. Ids must not be empty.
    """
    reachable_edges = skew_join(
        edges, sources.select("component").distinct(), "component", "left_semi"
    )
    graph = reachable_edges.selectExpr(
        "component", "src", "dst", "1L AS length"
    ).unionByName(
        sources.selectExpr(
            "component", f"'{SUPER_SOURCE}' AS src", "id AS dst", "0L AS length"
        )
    )
    return _compute_distances(graph, rows_per_task, MAX_BYPASS_PASSES).filter(
        F.col("id") != SUPER_SOURCE
    )


def _compute_distances(
    graph: DataFrame, rows_per_task: int, passes_left: int
) -> DataFrame:
    small_bins, large_edges = pack_components(graph, rows_per_task)
    bin_distances = small_bins.applyInArrow(_search_bin, "id string, distance long")
    if large_edges is None:
        return bin_distances
    bypassed = (
        checkpoint(_find_bypassable_vertices(large_edges, seed=passes_left))
        if passes_left
        else None
    )
    if bypassed is None or bypassed.count == 0:
        return bin_distances.unionByName(_search_by_joins(large_edges))

    core_distances = materialize(
        _compute_distances(
            _bypass_vertices(large_edges, bypassed.rows), rows_per_task, passes_left - 1
        )
    )
    arcs = bypassed.rows.selectExpr("id", "inline(arcs)")
    peer_distances = arcs.join(core_distances.withColumnRenamed("id", "peer"), "peer")
    bypassed_distances = _min_distances(
        peer_distances.selectExpr("id", "distance + length AS distance"),
        arcs.filter(F.col("peer") == SUPER_SOURCE).selectExpr(
            "id", "length AS distance"
        ),
    )
    return union_all([bin_distances, core_distances, bypassed_distances])


def _min_distances(*candidates: DataFrame) -> DataFrame:
    return union_all(candidates).groupBy("id").agg(F.min("distance").alias("distance"))


def _to_directed_edges(graph: DataFrame) -> DataFrame:
    both_directions = (
        "array(struct(src AS id, dst AS peer), struct(dst AS id, src AS peer))"
    )
    return graph.selectExpr("component", "length", f"inline({both_directions})")


def _find_bypassable_vertices(graph: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of low-degree vertices as ``(component, id, arcs)``."""
    arcs = _to_directed_edges(graph).filter(F.col("id") != SUPER_SOURCE)
    low_degree = (
        arcs.groupBy("id").count().filter(F.col("count") <= MAX_BYPASSED_DEGREE)
    )
    candidates = materialize(
        skew_join(arcs, low_degree, "id", "left_semi")
        .groupBy("component", "id")
        .agg(F.collect_list(F.struct("peer", "length")).alias("arcs"))
        .selectExpr("*", f"struct(size(arcs), xxhash64({seed}, id)) AS turn")
    )
    peer_priorities = (
        candidates.selectExpr("explode(arcs.peer) AS id", "turn")
        .groupBy("id")
        .agg(F.min("turn").alias("rival_turn"))
    )
    independent_set = candidates.join(peer_priorities, "id", "left").filter(
        "rival_turn IS NULL OR turn < rival_turn"
    )
    return independent_set.select("component", "id", "arcs")


def _bypass_vertices(graph: DataFrame, bypassed: DataFrame) -> DataFrame:
    """Remove the bypassed vertices and add shortcut edges between their neighbours."""
    for endpoint in ("src", "dst"):
        graph = graph.join(
            bypassed.selectExpr(f"id AS {endpoint}"), endpoint, "left_anti"
        )
    shortcuts = (
        bypassed.filter("size(arcs) > 1")
        .selectExpr("component", "arcs", "posexplode(arcs) AS (i, arc)")
        .selectExpr("component", "arc", "arcs[(i + 1) % size(arcs)] AS next")
        .selectExpr(
            "component",
            "arc.peer AS src",
            "next.peer AS dst",
            "arc.length + next.length AS length",
        )
    )
    sorted_endpoints = (
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    )
    grouped_edges = graph.unionByName(shortcuts).groupBy("component", *sorted_endpoints)
    return grouped_edges.agg(F.min("length").alias("length"))


def _search_by_joins(graph: DataFrame) -> DataFrame:
    """Relax the edges of the frontier (vertices whose distance just improved) until it is empty.

    Each level writes only its frontier and reads only the matching buckets of the arcs and earlier levels.
    """
    arcs = materialize(
        bucket_by_key(
            _to_directed_edges(graph)
            .filter(F.col("peer") != SUPER_SOURCE)
            .drop("component"),
            ["id"],
        )
    )
    initial_distances = arcs.filter(F.col("id") == SUPER_SOURCE).selectExpr(
        "peer AS id", "length AS distance"
    )
    levels = [frontier := checkpoint(bucket_by_key(initial_distances, ["id"]))]
    while frontier.count:
        out_arcs = skew_join(
            arcs.filter(build_bucket_filter(frontier.rows.select("id"))),
            frontier.rows,
            "id",
        )
        candidates = materialize(
            _min_distances(
                out_arcs.selectExpr("peer AS id", "distance + length AS distance")
            )
        )
        visited = union_all(level.rows for level in levels).filter(
            build_bucket_filter(candidates.select("id"))
        )
        best_distances = _min_distances(
            visited.join(candidates, "id", "left_semi")
        ).toDF("id", "held")
        improved = candidates.join(best_distances, "id", "left").filter(
            "held IS NULL OR distance < held"
        )
        levels.append(
            frontier := checkpoint(bucket_by_key(improved.drop("held"), ["id"]))
        )
    return _min_distances(*(level.rows for level in levels))


def _search_bin(edges: pa.Table) -> pa.Table:
    """Compute the shortest distances for the components in one bin."""
    vertex_ids, src, dst = encode_vertices(edges)
    source_index = vertex_ids.index(SUPER_SOURCE).as_py()
    distances = shortest_distances(
        len(vertex_ids), src, dst, edges["length"].to_numpy(), np.array([source_index])
    )
    distances[source_index] = UNREACHED
    return pa.table({"id": vertex_ids, "distance": distances}).filter(
        distances != UNREACHED
    )
