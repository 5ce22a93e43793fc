"""Track how connected components form and merge over time, without one full clustering per period.

Uses divide and conquer over the periods. Each pass clusters the earlier half of every span and
contracts the resulting components into single vertices in the later half. All spans of a pass are
clustered together, so n periods take about log2(n) clusterings, none larger than the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.components import cluster_members
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import with_group_totals


def component_changes(edges: DataFrame, n_periods: int) -> DataFrame:
    """Compute per-period component changes for ``edges (period, src, dst)``, with zero-based periods.

    Returns ``(period, added_vertices, added_components, added_singles, largest_touched)``; counts
    can be negative. Pass an isolated vertex as a self-loop.
    """
    # An endpoint's size is the number of earlier vertices it represents, or 0 if it is new.
    state = checkpoint(
        edges.selectExpr("period", "src", "dst", "0L AS src_size", "0L AS dst_size")
    )
    for bit in reversed(range(max(n_periods - 1, 0).bit_length())):
        spans = state.rows.withColumn("span", F.shiftright("period", bit + 1))
        earlier, later = (
            spans.filter(f"bit_get(period, {bit}) = {half}") for half in (0, 1)
        )
        component_size = F.expr("sum(greatest(size, 1)) AS total")
        merged = with_group_totals(
            _cluster_spans(earlier), ["span", "component"], component_size
        )
        merged = materialize(merged.drop("size"))
        for endpoint in ("src", "dst"):
            later = later.join(
                merged.withColumnRenamed("id", endpoint), ["span", endpoint], "left"
            )
            replacements = {
                endpoint: F.coalesce("component", endpoint),
                f"{endpoint}_size": F.coalesce("total", f"{endpoint}_size"),
            }
            later = later.withColumns(replacements).drop("component", "total")
        active_edges = later.filter("src <> dst OR src_size = 0")
        previous = state
        state = checkpoint(earlier.unionByName(active_edges).drop("span"))
        previous.release()

    affected_vertices = _cluster_spans(state.rows.withColumnRenamed("period", "span"))
    components = affected_vertices.groupBy("span", "component").agg(
        F.expr("sum(greatest(size, 1)) AS total"),
        F.expr("count_if(size = 0) AS n_new"),
        F.expr("count_if(size > 0) AS n_absorbed"),
        F.expr("count_if(size = 1) AS n_absorbed_singles"),
    )
    return components.groupBy(F.col("span").alias("period")).agg(
        F.expr("sum(n_new) AS added_vertices"),
        F.expr("sum(1 - n_absorbed) AS added_components"),
        F.expr("count_if(total = 1) - sum(n_absorbed_singles) AS added_singles"),
        F.expr("max(total) AS largest_touched"),
    )


def _cluster_spans(edges: DataFrame) -> DataFrame:
    """Cluster each span's edges as a separate graph and return ``(span, id, size, component)``."""
    endpoints = "array(struct(src AS id, src_size AS size), struct(dst AS id, dst_size AS size))"
    # A vertex's size is constant within a span, so it can be encoded in the vertex id.
    memberships = edges.selectExpr("span", "dst", f"inline({endpoints})").selectExpr(
        "concat_ws(':', span, dst) AS link", "concat_ws(':', span, size, id) AS id"
    )
    labels = cluster_members(memberships).selectExpr(
        "split(id, ':', 3) AS vertex", "split(component, ':', 3)[2] AS component"
    )
    return materialize(
        labels.selectExpr(
            "int(vertex[0]) AS span",
            "vertex[2] AS id",
            "bigint(vertex[1]) AS size",
            "component",
        )
    )
