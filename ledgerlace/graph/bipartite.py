"""Memberships as a bipartite graph with one vertex per id and one per link.

A link with k members needs k edges, compared with k^2 / 2 for connecting the members pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.distances import distances_from
from ledgerlace.graph.packing import ROWS_PER_TASK
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join, with_group_totals

# A one-character id prefix distinguishes member vertices from link vertices.
MEMBER_PREFIX = "m"
LINK_PREFIX = "l"


def membership_edges(memberships: DataFrame) -> DataFrame:
    """Convert ``(component, link, id)`` rows to member-to-link edges ``(component, src, dst)``."""
    return memberships.selectExpr(
        "component",
        f"'{MEMBER_PREFIX}' || id AS src",
        f"'{LINK_PREFIX}' || link AS dst",
    )


def shortest_paths(
    memberships: DataFrame, sources: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``(id, hops, via_id, via_link)`` for every id reachable from a source via shared links.

    ``memberships (component, link, id)`` and ``sources (component, id)`` must have no duplicates.
    ``hops`` counts links. ``via_id`` is the smallest neighbour that is one hop closer, and
    ``via_link`` the smallest link shared with it; both are null for a source.
    """
    source_vertices = sources.selectExpr("component", f"'{MEMBER_PREFIX}' || id AS id")
    distances = distances_from(
        membership_edges(memberships), source_vertices, rows_per_task
    )
    hops = materialize(
        distances.filter(F.col("id").startswith(MEMBER_PREFIX)).selectExpr(
            "substring(id, 2) AS id", "distance div 2 AS hops"
        )
    )
    reachable = skew_join(memberships.select("link", "id"), hops, "id")
    predecessors = (
        with_group_totals(
            reachable, "link", F.min(F.struct("hops", "id")).alias("nearest")
        )
        .filter("nearest.hops < hops")
        .groupBy("id")
        .agg(F.expr("min(struct(nearest.id AS via_id, link AS via_link)) AS step"))
    )
    return hops.join(predecessors, "id", "left").select("id", "hops", "step.*")
