"""Exact Jaccard similarity join that uses prefix filtering to avoid comparing all pairs of sets.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With each
set's items ordered by ascending frequency, two sets can only be similar if their prefixes share an
item. Very frequent items sort last, outside the prefix, so they generate no candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import (
    fan_out_join,
    skew_join,
    with_group_totals,
    with_row_number,
)

# Duplicates of a set are paired in shards of about this size to distribute the work across tasks.
COPIES_PER_SHARD = 256
# Prevents floating-point rounding from dropping a candidate that lies exactly on the threshold.
_EPSILON = 1e-9


def find_similar_pairs(
    items: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``(a, b, n_shared, similarity)``, with a < b, for similar sets in ``items (id, item)``.

    Sets with fewer than ``min_size`` distinct items are excluded. Equal sets are compared only once.
    """
    items = materialize(items.select("id", "item").dropna().distinct())
    sets = materialize(_group_equal_sets(items, min_size))
    representative_items = skew_join(
        items, sets.filter("id = original").select("id", "size"), "id"
    )
    return _expand_duplicate_sets(
        _similarity_join(representative_items, threshold), sets
    )


def _group_equal_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Return ``(id, size, original, n_copies)``, where ``original`` is the smallest id among equal sets."""
    fingerprint = (
        "struct(bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS fingerprint"
    )
    sizes = items.groupBy("id").agg(F.count("*").alias("size"), F.expr(fingerprint))
    return with_group_totals(
        sizes.filter(F.col("size") >= min_size),
        ["size", "fingerprint"],
        F.min("id").alias("original"),
        F.count("*").alias("n_copies"),
    ).drop("fingerprint")


def _similarity_join(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row for each pair of sets in ``items (id, item, size)`` that meets the threshold."""
    shared = with_group_totals(items, "item", F.count("*").alias("uses")).filter(
        "uses > 1"
    )
    shared = with_row_number(shared, ["id"], [F.desc("uses"), "item"], "items_left")
    shared = materialize(shared.select("item", "id", "size", "items_left"))

    # Sets of sizes x >= y need (x + y) * t / (1 + t) common items, and so y >= t * x.
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    larger = shared.filter(f"items_left >= {threshold - _EPSILON}D * size").toDF(
        "item", "a", "a_size", "a_left"
    )
    smaller = shared.filter(f"items_left >= {2 * min_overlap_ratio}D * size").toDF(
        "item", "b", "b_size", "b_left"
    )
    candidates = (
        fan_out_join(larger, smaller, "item")
        .filter("(b_size, b) < (a_size, a)")
        .filter(f"least(a_left, b_left) >= {min_overlap_ratio}D * (a_size + b_size)")
        .selectExpr("a", "b", "a_size + b_size AS both_sizes")
        .distinct()
    )
    return (
        skew_join(candidates, shared.selectExpr("id AS b", "item"), "b")
        .join(shared.selectExpr("id AS a", "item"), ["a", "item"], "left_semi")
        .groupBy("a", "b", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .selectExpr(
            "a", "b", "n_shared", "n_shared / (both_sizes - n_shared) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representative sets to their duplicates, and pair equal sets with each other."""
    sets = sets.withColumn("shards", F.ceil(F.col("n_copies") / COPIES_PER_SHARD))
    representatives = sets.filter("id = original")
    self_pairs = representatives.filter("n_copies > 1").selectExpr(
        "id", "id", "size", "1D"
    )
    sharded = sets.selectExpr(
        "original AS b", "pmod(xxhash64(id), shards) AS shard", "id AS y"
    )
    return (
        pairs.union(self_pairs)
        .join(representatives.selectExpr("id AS b", "shards"), "b")
        .join(sets.selectExpr("original AS a", "id AS x"), "a")
        .selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard")
        .join(sharded, ["b", "shard"])
        .filter("a <> b OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "n_shared", "similarity")
    )
