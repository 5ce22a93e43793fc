"""Inferred address owners and the payment flows between them."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.graph.components import cluster_checkpointed_members
from ledgerlace.graph.cycles import find_three_cycles
from ledgerlace.graph.ranking import page_rank
from ledgerlace.operators.accounts import address_balances
from ledgerlace.operators.clustering import to_memberships, tx_anchor_address
from ledgerlace.operators.ledger import Ledger
from ledgerlace.plans.checkpoints import Checkpoint, checkpoint, materialize
from ledgerlace.plans.skew import skew_join, with_group_totals, with_row_number


class Ownership:
    """A ledger and its address clusters, computed once and reused by downstream analyses.

    An address's owner is its cluster's component, or the address itself if it was never spent
    from. A transaction's sender is the owner of its input addresses.
    """

    def __init__(
        self,
        ledger: Ledger,
        clusters: DataFrame | None = None,
        spends: DataFrame | None = None,
    ):
        """Optionally reuse precomputed ``clusters`` or ``spends`` for this ledger."""
        self.ledger = ledger
        self._given_clusters = clusters
        self._given_spends = spends

    @cached_property
    def clusters(self) -> DataFrame:
        """The cluster table ``(id, component)``."""
        if self._given_clusters is not None:
            return self._given_clusters.select("id", "component")
        return materialize(cluster_checkpointed_members(self._memberships))

    @property
    def spends(self) -> DataFrame:
        """``(txid, address)`` for each input that has an address. May contain duplicates."""
        return self._memberships.rows.toDF("txid", "address")

    @cached_property
    def _memberships(self) -> Checkpoint:
        precomputed = self._given_spends
        return checkpoint(
            to_memberships(self.ledger.spends() if precomputed is None else precomputed)
        )

    def with_owner(self, df: DataFrame) -> DataFrame:
        """Add the ``owner`` of each row's ``address``; rows without an address are dropped."""
        clusters = self.clusters.toDF("address", "_component")
        joined = skew_join(
            df.filter("address IS NOT NULL"), clusters, "address", "left"
        )
        return joined.selectExpr(*df.columns, "coalesce(_component, address) AS owner")

    def senders(self) -> DataFrame:
        """Return ``(txid, sender)`` for each transaction that has an input address."""
        anchors = tx_anchor_address(self.spends)
        return skew_join(
            anchors, self.clusters.toDF("anchor", "sender"), "anchor"
        ).drop("anchor")

    def payments(self) -> DataFrame:
        """Return ``(txid, time, value_sat, src, dst)`` for each output paid to a different owner."""
        with_senders = skew_join(
            self.ledger.outputs("time", "value_sat", "address"), self.senders(), "txid"
        )
        return (
            self.with_owner(with_senders)
            .selectExpr("txid", "time", "value_sat", "sender AS src", "owner AS dst")
            .filter("src <> dst")
        )

    @cached_property
    def co_spends(self) -> DataFrame:
        """Distinct ``(component, link, id)`` for transactions with multiple input addresses."""
        is_linking = F.expr("min(id) <> max(id) AS is_linking")
        co_spent = with_group_totals(
            to_memberships(self.spends), "link", is_linking
        ).filter("is_linking")
        return materialize(
            skew_join(co_spent.select("link", "id").distinct(), self.clusters, "id")
        )


def cluster_totals(ownership: Ownership) -> DataFrame:
    """Return each cluster's size, sent transaction count, received totals, balance and height range."""
    balances = address_balances(ownership.ledger).withColumnRenamed("address", "id")
    cluster_balances = (
        ownership.clusters.join(balances, "id")
        .groupBy("component")
        .agg(
            F.count("*").alias("n_addresses"),
            F.sum("n_received").alias("n_received"),
            F.sum("received_sat").alias("received_sat"),
            F.sum("balance_sat").alias("balance_sat"),
            F.min("first_height").alias("first_height"),
            F.max("last_height").alias("last_height"),
        )
    )
    txs_by_sender = ownership.senders().groupBy(F.col("sender").alias("component"))
    return cluster_balances.join(
        txs_by_sender.agg(F.count("*").alias("n_txs")), "component"
    )


def cluster_profiles(ownership: Ownership) -> DataFrame:
    """Summarize each cluster and assign ``size_rank`` in descending order of size."""
    profiles = cluster_totals(ownership).select(
        "component",
        "n_addresses",
        "n_txs",
        "received_sat",
        "balance_sat",
        "first_height",
        "last_height",
    )
    return with_row_number(
        profiles, [], [F.desc("n_addresses"), "component"], "size_rank"
    )


def aggregate_flows(payments: DataFrame) -> DataFrame:
    """Return the transaction count, total value and time range for each sender and recipient pair."""
    return payments.groupBy("src", "dst").agg(
        F.count_distinct("txid").alias("n_txs"),
        F.sum("value_sat").alias("value_sat"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def find_payment_cycles(payments: DataFrame) -> DataFrame:
    """Find directed payment cycles of three owners, with the minimum edge amount of each."""
    return find_three_cycles(_build_weighted_edges(payments)).toDF(
        "owner_a", "owner_b", "owner_c", "min_sat"
    )


def owner_rank(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(owner, score)`` from PageRank over positive-value payments, weighted by amount."""
    edges = _build_weighted_edges(payments.filter("value_sat > 0"))
    return page_rank(edges, iterations, damping).withColumnRenamed("id", "owner")


def _build_weighted_edges(payments: DataFrame) -> DataFrame:
    return payments.groupBy("src", "dst").agg(F.sum("value_sat").alias("weight"))
