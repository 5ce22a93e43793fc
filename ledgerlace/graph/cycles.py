"""Detection of directed 3-cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return ``(a, b, c, weight)`` for each cycle a -> b -> c -> a, starting at its smallest vertex.

    ``edges (src, dst, weight)`` must have no duplicate ordered pairs or self-loops. A cycle's weight
    is its minimum edge weight. Each cycle is enumerated only from its lowest-degree vertex, among
    neighbours of higher degree. No vertex has more than sqrt(2 * edges) of those, and a hub has
    almost none, so its many neighbours are never joined pairwise.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    degrees = materialize(
        edges.selectExpr("posexplode(array(src, dst)) AS (side, id)")
        .groupBy("id")
        .agg(
            F.count("*").alias("degree"),
            F.expr("min(side) < max(side) AS pays_and_is_paid"),
        )
        .filter("pays_and_is_paid")
        .select("id", "degree")
    )
    ranked_edges = materialize(
        edges.join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .selectExpr(
            "src", "dst", "weight", "(src_degree, src) < (dst_degree, dst) AS upward"
        )
    )
    out_edges = ranked_edges.filter("upward").selectExpr(
        "src AS u", "dst AS v", "weight AS first_leg"
    )
    in_edges = ranked_edges.filter("NOT upward").selectExpr(
        "dst AS u", "src AS w", "weight AS last_leg"
    )
    closing_edges = ranked_edges.selectExpr(
        "src AS v", "dst AS w", "weight AS middle_leg"
    )
    cycles = skew_join(
        out_edges.join(in_edges, "u").filter("v <> w"), closing_edges, ["v", "w"]
    )
    return cycles.selectExpr(
        "least(array(u, v, w), array(v, w, u), array(w, u, v)) AS turn",
        "least(first_leg, middle_leg, last_leg) AS weight",
    ).selectExpr("turn[0] AS a", "turn[1] AS b", "turn[2] AS c", "weight")
