"""Queries over a stored cluster table ``(id, component)``.

Reruns in append mode can leave duplicate rows, null ids, and addresses assigned to multiple
components. Such an address is a member of each component, and lookups return the smallest id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.plans.skew import (
    assign_global_row_numbers,
    skew_join,
    with_group_totals,
    with_row_number,
)


def distinct_members(clusters: DataFrame) -> DataFrame:
    """Return the distinct ``(id, component)`` pairs with a non-null id."""
    return clusters.select("id", "component").filter("id IS NOT NULL").distinct()


def resolve_components(clusters: DataFrame) -> DataFrame:
    """Return one ``(id, component)`` row per address, using the smallest component id as lookups do."""
    return (
        clusters.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("component").alias("component"))
    )


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Return ``(component, clst_size)`` for each non-empty component."""
    return (
        distinct_members(clusters)
        .groupBy("component")
        .agg(F.count("*").alias("clst_size"))
    )


def with_cluster_size(clusters: DataFrame) -> DataFrame:
    """Add ``clst_size`` to a cluster table that has one row per address."""
    with_sizes = with_group_totals(
        clusters, "component", F.count("*").alias("clst_size")
    )
    return with_sizes.select("id", "component", "clst_size")


def address_component(clusters: DataFrame, address: str | None) -> DataFrame:
    """Return one row with the component of ``address``, or null if the address is unknown.

    The address is compared as a literal and is never interpolated into SQL.
    """
    return clusters.filter(F.col("id") == F.lit(address)).agg(
        F.min("component").alias("component")
    )


def cluster_members(clusters: DataFrame, address: str | None) -> DataFrame:
    """Return ``(id, component)`` for ``address`` and the rest of its cluster; empty if unknown."""
    component = address_component(clusters, address).first()[0]
    return distinct_members(clusters.filter(F.col("component") == F.lit(component)))


def cluster_size(clusters: DataFrame, address: str | None) -> DataFrame:
    """Return one row with ``n_addresses``, the cluster size of ``address``; 0 if unknown."""
    return cluster_members(clusters, address).agg(F.count("*").alias("n_addresses"))


def cluster_lookup(clusters: DataFrame, address: str | None) -> DataFrame:
    """Return ``(address, component, number, n_addresses)`` for each member of an address's cluster."""
    numbered, total = assign_global_row_numbers(
        cluster_members(clusters, address), ["id"], "number"
    )
    return numbered.selectExpr(
        "id AS address", "component", "number", f"{total}L AS n_addresses"
    )


def most_requested_address(requests: DataFrame) -> str | None:
    """Return the address with the most distinct requests, breaking ties by smallest address."""
    distinct_requests = requests.select("request_id", "input_addr").dropna().distinct()
    top_row = (
        distinct_requests.groupBy("input_addr")
        .count()
        .orderBy(F.desc("count"), "input_addr")
        .first()
    )
    return top_row["input_addr"] if top_row else None


def answer_lookups(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Enrich distinct requests with ``component`` and ``n_addresses`` (null and 0 if unmatched)."""
    distinct_requests = requests.select("request_id", "input_addr").distinct()
    lookup = skew_join(
        resolve_components(clusters), cluster_sizes(clusters), "component"
    )
    joined = skew_join(
        distinct_requests,
        lookup.withColumnRenamed("id", "input_addr"),
        "input_addr",
        "left",
    )
    return joined.selectExpr(
        "request_id", "input_addr", "component", "coalesce(clst_size, 0) AS n_addresses"
    )


def answer_with_growth(
    requests: DataFrame, merged_clusters: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Enrich requests like :func:`answer_lookups`, using ``merged_clusters (id, component, is_new)``.

    Expects one row per address. Also adds ``n_new``, the number of new addresses in the cluster,
    and ``clst_num``, the number of clusters of the same size.
    """
    counts = F.count("*").alias("n_addresses"), F.count_if("is_new").alias("n_new")
    totals = merged_clusters.groupBy("component").agg(*counts)
    totals = skew_join(
        totals, histogram.withColumnRenamed("clst_size", "n_addresses"), "n_addresses"
    )
    lookup = skew_join(
        merged_clusters.selectExpr("id AS input_addr", "component"), totals, "component"
    )
    distinct_requests = requests.select("request_id", "input_addr").distinct()
    joined = skew_join(distinct_requests, lookup, "input_addr", "left")
    metric_columns = ["n_addresses", "n_new", "clst_num"]
    return joined.select(
        "request_id", "input_addr", "component", *metric_columns
    ).fillna(0, metric_columns)


def numbered_members(clusters: DataFrame) -> DataFrame:
    """Return ``(component, number, address)``, numbered from 1 by address within each cluster."""
    numbered = with_row_number(
        distinct_members(clusters), ["component"], ["id"], "number"
    )
    return numbered.selectExpr("component", "number", "id AS address")


def cluster_preview(clusters: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` distinct members, ordered by address."""
    return distinct_members(clusters).orderBy("id", "component").limit(limit)


def clusters_by_component(clusters: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` distinct members, ordered by component and then address."""
    return distinct_members(clusters).orderBy("component", "id").limit(limit)


def cluster_size_histogram(clusters: DataFrame) -> DataFrame:
    """Return ``(clst_size, clst_num)``, the number of clusters of each observed size."""
    return (
        cluster_sizes(clusters).groupBy("clst_size").agg(F.count("*").alias("clst_num"))
    )


def histogram_extent(histogram: DataFrame) -> DataFrame:
    """Return the chart's axis limits as one ``(max_size, max_num)`` row; nulls for empty input."""
    return histogram.agg(
        F.max("clst_size").alias("max_size"), F.max("clst_num").alias("max_num")
    )


def find_duplicate_addresses(clusters: DataFrame) -> DataFrame:
    """Return addresses that appear in multiple rows, with the component that lookups resolve to."""
    pair_counts = clusters.filter("id IS NOT NULL").groupBy("id", "component").count()
    return (
        pair_counts.groupBy("id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_components"),
            F.min("component").alias("served_component"),
        )
        .filter("n_rows > 1")
    )


def sample_by_size_class(clusters: DataFrame, per_class: int = 25) -> DataFrame:
    """Return a deterministic sample of clusters, stratified by the number of digits in their size."""
    sizes = cluster_sizes(clusters).selectExpr(
        "*", "bigint(length(clst_size)) AS size_class"
    )
    # Spark applies the top-k limit within each task before this window's shuffle.
    sample_window = Window.partitionBy("size_class").orderBy(
        F.expr("sha2(string(component), 256)")
    )
    sampled = sizes.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_class
    )
    # Safe to broadcast: a 64-bit size has at most 19 digits, so there are at most 19 classes.
    class_counts = sizes.groupBy("size_class").agg(F.count("*").alias("class_clusters"))
    return sampled.join(F.broadcast(class_counts), "size_class").select(
        "component", "clst_size", "size_class", "class_clusters"
    )
