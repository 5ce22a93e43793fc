"""Weighted PageRank.

A vertex's score is the sum of its incoming contributions plus a uniform base score from teleportation
and dangling vertices. The base score is stored in a virtual vertex, the pool. Each sender's outgoing
contribution is deducted from the pool, and the pool propagates the base part of every sender's score.
An iteration is therefore one join and one aggregation, with no total to collect in between.

Most vertices of a payment graph are dangling (have no outgoing edges). No other score needs theirs, so
they are included only in the last iteration. A hub's edges are sharded to limit skew. The iterations
between two checkpoints form one query, so that Spark can reuse the shuffled edges.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.packing import ROWS_PER_TASK
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import union_all

ITERATIONS_PER_CHECKPOINT = 5

# Index of the virtual pool vertex. Real vertices have non-negative indices.
POOL_VERTEX = -1


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``(id, score)`` for the vertices of ``edges (src, dst, weight)``. Weights must be positive.

    Scores start out equal and always sum to 1. A dangling vertex distributes its score uniformly.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    vertices = checkpoint(_index_vertices(edges, rows_per_task))
    size = max(vertices.count, 1)
    pool_shards = math.ceil(size / rows_per_task)
    transitions = _build_transition_edges(edges, vertices.rows, size, pool_shards)

    def propagate(contributions: DataFrame, active_edges: DataFrame) -> DataFrame:
        per_shard = contributions.selectExpr(
            "dst AS src", "explode(sequence(0L, dst_shards - 1)) AS shard", "amount"
        )
        reset_expr = f"if(dst = {POOL_VERTEX}, 1D / {size}, 0)"
        return (
            active_edges.join(per_shard, ["src", "shard"])
            .groupBy("dst", "dst_shards")
            .agg(F.expr(f"{damping}D * sum(share * amount) + {reset_expr} AS amount"))
        )

    contributions = edges.sparkSession.range(1).selectExpr(
        f"{POOL_VERTEX}L AS dst",
        f"{pool_shards}L AS dst_shards",
        f"1D / {size} AS amount",
    )
    to_senders = materialize(transitions.filter("dst_shards > 0"))
    for iteration in range(1, iterations + 1):
        contributions = propagate(
            contributions, transitions if iteration == iterations else to_senders
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            contributions = materialize(contributions)

    base_score = (
        contributions.filter(f"dst = {POOL_VERTEX}").agg(F.sum("amount")).first()[0]
    )
    scored = vertices.rows.join(
        contributions.withColumnRenamed("dst", "number"), "number", "left"
    )
    return scored.select("id", (F.zeroifnull("amount") + base_score).alias("score"))


def _index_vertices(edges: DataFrame, rows_per_task: int) -> DataFrame:
    """Return ``(id, sent, shards, number)`` for each vertex. Dangling vertices have zero shards."""
    endpoints = union_all(
        [edges.selectExpr("src AS id", "weight"), edges.selectExpr("dst AS id")]
    )
    return (
        endpoints.groupBy("id")
        .agg(
            F.expr("sum(double(weight)) AS sent"),
            F.expr(f"ceil(count(weight) / {rows_per_task}) AS shards"),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )


def _build_transition_edges(
    edges: DataFrame, vertices: DataFrame, size: int, pool_shards: int
) -> DataFrame:
    """Build ``(src, shard, dst, dst_shards, share)`` edges between vertex indices, including the pool."""
    senders = vertices.filter("shards > 0").selectExpr(
        "id", "number AS src", "shards", "sent"
    )
    payees = vertices.selectExpr("id AS payee", "number AS dst", "shards AS dst_shards")
    payments = (
        edges.toDF("id", "payee", "weight").join(senders, "id").join(payees, "payee")
    )
    from_senders = materialize(
        payments.selectExpr(
            "src", "shards", "dst", "dst_shards", "weight / sent AS share"
        ).union(
            senders.selectExpr(
                "src", "shards", f"{POOL_VERTEX}L", f"{pool_shards}L", f"-1D / {size}"
            )
        )
    )
    from_pool = (
        from_senders.groupBy("dst", "dst_shards")
        .agg(F.sum("share").alias("share"))
        .selectExpr("*", f"{POOL_VERTEX}L AS src", f"{pool_shards}L AS shards")
    )
    return from_senders.unionByName(from_pool).selectExpr(
        "src", "pmod(xxhash64(dst), shards) AS shard", "dst", "dst_shards", "share"
    )
