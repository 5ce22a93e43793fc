"""Forensic jobs: owner profiles, fund flows, case analysis and suspicious pattern detection.

Owner-level jobs cluster the ledger first. To reuse one clustering across several jobs, run
``cluster_addresses`` and pass its target as ``clusters_from``.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.operators import (
    cases,
    cluster_quality,
    heuristics,
    owners,
    tags,
    tracing,
)
from ledgerlace.plans.checkpoints import checkpoint_scope
from ledgerlace.sources.stores import Location, open_store, read_table
from ledgerlace.sources.tables import read_ledger, read_ownership


def cluster_profiles(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Summarize each cluster's size, activity and balance, ranked largest first."""
    return owners.cluster_profiles(read_ownership(spark, source, clusters_from))


@checkpoint_scope()
def cluster_flows(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    clusters_from: Location | None = None,
) -> DataFrame:
    """Write the graph of payments between inferred owners to the ``flows`` table."""
    flows = owners.aggregate_flows(
        read_ownership(spark, source, clusters_from).payments()
    )
    return open_store(spark, target).write("flows", flows)


def round_trips(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Find payment cycles among three owners, an indicator of wash trading."""
    return owners.find_payment_cycles(
        read_ownership(spark, source, clusters_from).payments()
    )


def owner_rank(
    spark: SparkSession,
    source: Location,
    iterations: int = 20,
    damping: float = 0.85,
    clusters_from: Location | None = None,
) -> DataFrame:
    """Score owners by centrality in the payment graph to identify major services."""
    return owners.owner_rank(
        read_ownership(spark, source, clusters_from).payments(), iterations, damping
    )


def spread_tags(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Propagate categories from tagged addresses to all addresses in the same cluster."""
    address_tags = read_table(spark, source, "address_tags")
    return tags.propagate_tags(
        read_ownership(spark, source, clusters_from).clusters, address_tags
    )


def case_dossiers(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Expand each case's addresses to their clusters, with balances and overlap with other cases."""
    watchlist = read_table(spark, source, "watchlist")
    return cases.case_dossiers(read_ownership(spark, source, clusters_from), watchlist)


def watchlist_exposure(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Measure how much of each owner's income comes directly from watchlisted owners."""
    watchlist = read_table(spark, source, "watchlist")
    return cases.watchlist_exposure(
        read_ownership(spark, source, clusters_from), watchlist
    )


def cluster_link_evidence(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """List each address clustered with a watchlisted address, with the shortest path linking them."""
    watchlist = read_table(spark, source, "watchlist")
    return cluster_quality.link_evidence(
        read_ownership(spark, source, clusters_from), watchlist
    )


def trace_funds_forward(
    spark: SparkSession, source: Location, max_steps: int = 4
) -> DataFrame:
    """Trace each case's funds through later transactions to the receiving addresses."""
    watchlist = read_table(spark, source, "watchlist")
    return tracing.trace_forward(read_ledger(spark, source), watchlist, max_steps)


def trace_funds_back(
    spark: SparkSession, source: Location, max_steps: int = 6
) -> DataFrame:
    """Trace each case's funds back to known service categories, with the distance to each."""
    watchlist = read_table(spark, source, "watchlist")
    address_tags = read_table(spark, source, "address_tags")
    return tracing.trace_back(
        read_ledger(spark, source), watchlist, address_tags, max_steps
    )


def taint_shares(
    spark: SparkSession, source: Location, iterations: int = 6
) -> DataFrame:
    """Estimate the fraction of each output's value that originates from watchlisted addresses."""
    watchlist = read_table(spark, source, "watchlist")
    return tracing.taint_shares(read_ledger(spark, source), watchlist, iterations)


def peel_chains(
    spark: SparkSession, source: Location, min_length: int = 5
) -> DataFrame:
    """Detect peel chains, which launder a large output by splitting off a small payment at each hop."""
    return heuristics.peel_chains(read_ledger(spark, source), min_length)


def dormant_coins_moved(
    spark: SparkSession, source: Location, min_days: int = 90
) -> DataFrame:
    """List transactions that spend long-dormant outputs, a common lead in theft cases."""
    return heuristics.dormant_coins_moved(read_ledger(spark, source), min_days)


def dust_exposure(
    spark: SparkSession,
    source: Location,
    max_sat: int = heuristics.DUST_LIMIT_SAT,
    min_targets: int = 10,
) -> DataFrame:
    """Detect dusting attacks and count the addresses exposed by spending the dust."""
    return heuristics.dust_exposure(read_ledger(spark, source), max_sat, min_targets)
