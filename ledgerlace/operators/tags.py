"""Label and evaluate clusters using external address tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import first_per_group, skew_join, union_all


def get_latest_tags(tags: DataFrame) -> DataFrame:
    """Return the latest tag for each address. It overrides earlier tags even where it is null."""
    return first_per_group(tags, ["address"], F.desc("tag_id"))


def propagate_tags(clusters: DataFrame, tags: DataFrame) -> DataFrame:
    """Assign each address the most common category among its cluster's tagged addresses."""
    categories = get_latest_tags(tags).selectExpr("address AS id", "category").dropna()
    category_counts = (
        clusters.join(categories, "id").groupBy("component", "category").count()
    )
    top_categories = category_counts.groupBy("component").agg(
        F.expr("min(struct(-count, category)).category AS category"),
        F.max("count").alias("votes"),
        F.sum("count").alias("n_voters"),
    )
    propagated = skew_join(clusters, top_categories, "component")
    return propagated.select("id", "component", "category", "votes", "n_voters")


def tag_agreement(clusters: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row with the pairwise precision and recall of the clusters against known entities.

    Pair counts are computed from group sizes, without enumerating the pairs.
    """
    entities = get_latest_tags(tags).selectExpr("address AS id", "entity").dropna()
    contingency_table = materialize(
        clusters.join(entities, "id").groupBy("component", "entity").count()
    )

    def count_pairs(output_col: str, *keys: str) -> DataFrame:
        sizes = contingency_table.groupBy(*keys).agg(F.sum("count").alias("size"))
        return sizes.selectExpr(f"size * (size - 1) div 2 AS {output_col}")

    counts = union_all(
        [
            contingency_table.selectExpr("count AS n_addresses"),
            count_pairs("same_cluster", "component"),
            count_pairs("same_entity", "entity"),
            count_pairs("same_both", "component", "entity"),
        ]
    )
    return counts.selectExpr(
        *(f"coalesce(sum({c}), 0) AS {c}" for c in counts.columns)
    ).selectExpr(
        "*",
        "try_divide(same_both, same_cluster) AS pair_precision",
        "try_divide(same_both, same_entity) AS pair_recall",
    )
