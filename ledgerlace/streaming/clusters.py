"""Incremental maintenance of the ``clusters`` table from a stream of inputs or whole blocks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.operators.blocks import explode_inputs, explode_outputs
from ledgerlace.operators.clustering import (
    address_vertices,
    cluster_changes,
    tx_anchor_address,
)
from ledgerlace.operators.ledger import OUTPOINT, look_up_addresses, with_spent_output
from ledgerlace.plans.checkpoints import checkpoint, checkpoint_scope, materialize
from ledgerlace.plans.skew import skew_join, union_all
from ledgerlace.schemas import LONG, TEXT, nullable_struct
from ledgerlace.sources.keyed_table import create_empty_df
from ledgerlace.sources.stores import FolderStore
from ledgerlace.sources.tables import CLUSTERS
from ledgerlace.streaming.blocks import TypedBlocks
from ledgerlace.streaming.runner import Runner

_LABEL_SCHEMA = nullable_struct(id=TEXT, component=TEXT)


class _ComponentIndex:
    """Cluster members indexed by component, so a merge reads only the clusters it relabels."""

    def __init__(self, store: FolderStore):
        self.table = store.keyed_table(
            "cluster_members", _LABEL_SCHEMA, ["component", "id"], lookup=["component"]
        )

    def absorb(
        self,
        version: int,
        spends: DataFrame,
        existing_labels: DataFrame,
        stale_labels: DataFrame | None = None,
    ) -> DataFrame:
        """Commit and return the ``(id, component)`` rows added or relabelled by ``spends``.

        ``existing_labels`` holds any current labels of the spent addresses. ``stale_labels`` are deleted.
        """
        new_labels, merges = cluster_changes(existing_labels, spends)
        merged_members = skew_join(
            self.table.read(before=version, keys=merges), merges, "component"
        )
        relabelled = merged_members.selectExpr(
            "id", "merged_into AS component", "component AS former"
        )
        labels = materialize(union_all([new_labels, relabelled]))
        superseded = labels.selectExpr("id", "former AS component").dropna()
        self.table.commit(
            version,
            labels,
            superseded if stale_labels is None else superseded.union(stale_labels),
        )
        return labels.drop("former")


def maintain_clusters(runner: Runner, feed: FolderStore) -> DataFrame:
    """Incrementally update the cluster table ``(id, component)`` from the feed's inputs.

    One anchor address is stored per transaction, so its late-arriving inputs join the same cluster.
    """
    store = runner.target
    clusters = store.keyed_table(CLUSTERS, _LABEL_SCHEMA, ["id"], lookup=["id"])
    anchors = store.keyed_table(
        "anchors", nullable_struct(txid=TEXT, anchor=TEXT), ["txid"], lookup=["txid"]
    )
    component_index = _ComponentIndex(store)
    is_backfill = runner.poll_seconds is None and clusters.latest_version() < 0
    read_outputs = (
        (lambda _: feed.read("tx_outputs"))
        if is_backfill
        else _index_outputs(store, feed)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing_anchors = anchors.read(before=batch_id, keys=batch)
        spends = materialize(
            look_up_addresses(batch, read_outputs(batch)).union(existing_anchors)
        )
        existing_labels = clusters.read(before=batch_id, keys=address_vertices(spends))
        clusters.commit(
            batch_id, component_index.absorb(batch_id, spends, existing_labels)
        )
        anchors.commit(batch_id, tx_anchor_address(spends))

    runner.for_each_batch(
        CLUSTERS,
        feed.read_stream("tx_inputs").select("txid", *OUTPOINT).dropna(),
        process_batch,
    )
    return clusters.read()


def _index_outputs(
    store: FolderStore, feed: FolderStore
) -> Callable[[DataFrame], DataFrame]:
    """Index the feed's new outputs by outpoint and return a function that looks them up for given inputs.

    The initial backfill skips this index, since its batches touch every bucket.
    """
    key = ["txid", "n"]
    index = store.keyed_table(
        "addressed_outputs",
        nullable_struct(txid=TEXT, n=LONG, address=TEXT),
        key,
        lookup=key,
    )
    outputs = feed.read_stream("tx_outputs").select(*index.schema.names).dropna()
    Runner(store).for_each_batch(
        "addressed_outputs",
        outputs,
        lambda batch, batch_id: index.commit(batch_id, batch.distinct()),
    )
    return lambda inputs: index.read(keys=inputs.select(*OUTPOINT).toDF(*key))


class BlockClusters:
    """Maintains the cluster table ``(id, component, n_txs)`` for the current blocks of a :class:`TypedBlocks`.

    A batch changes which delivery is current at some heights. That change propagates as signed
    count deltas to the outpoints, then to the addresses each transaction spends, and finally to the
    clusters. A cluster that loses a spend is invalidated and rebuilt from its remaining spends.
    """

    def __init__(self, store: FolderStore, typed_blocks: TypedBlocks):
        self._typed = typed_blocks
        self._members = _ComponentIndex(store)
        delivery_schema = nullable_struct(height=LONG, delivery_id=LONG, batch=LONG)
        self._heights = store.keyed_table(
            "counted_deliveries", delivery_schema, ["height"], lookup=["height"]
        )
        # Each row references an outpoint, either as an output (address set) or as an input (spending txid set).
        ref_schema = nullable_struct(
            prev_txid=TEXT, prev_n=LONG, address=TEXT, txid=TEXT, n=LONG
        )
        self._mentions = store.keyed_table(
            "outpoint_mentions", ref_schema, ref_schema.names[:-1], lookup=OUTPOINT
        )
        spend_schema = nullable_struct(txid=TEXT, address=TEXT, n=LONG)
        self._spends = store.keyed_table(
            "spent_addresses", spend_schema, ["txid", "address"], lookup=["txid"]
        )
        cluster_schema = nullable_struct(id=TEXT, component=TEXT, n_txs=LONG)
        self._clusters = store.keyed_table(
            CLUSTERS, cluster_schema, ["id"], lookup=["id"]
        )

    def catch_up(self) -> DataFrame:
        """Process the ingested batches that have not been applied yet and return the cluster table."""
        last_applied_id = self._clusters.latest_version()
        for batch_id in self._typed.batch_ids():
            if batch_id > last_applied_id:
                with checkpoint_scope():
                    txs = self._update_heights(batch_id)
                    self._update_clusters(batch_id, self._update_spends(batch_id, txs))
        return self._clusters.read()

    def _update_heights(self, batch_id: int) -> DataFrame:
        """Upsert the latest delivery per height and return the added (``sign`` 1) and retracted (-1) transactions."""
        incoming = self._typed.deliveries().filter(f"batch = {batch_id}")
        incoming = incoming.groupBy("height", "batch").agg(
            F.max("delivery_id").alias("delivery_id")
        )
        existing = self._heights.read(before=batch_id, keys=incoming).toDF(
            "height", "held_id", "held_batch"
        )
        upserts = checkpoint(
            incoming.join(existing, "height", "left").filter(
                "held_id IS NULL OR held_id < delivery_id"
            ),
            F.collect_set("held_batch").alias("held_batches"),
        )
        self._heights.commit(batch_id, upserts.rows)
        unpivot_expr = "stack(2, delivery_id, 1L, held_id, -1L) AS (delivery_id, sign)"
        delivery_signs = upserts.rows.selectExpr("height", unpivot_expr)
        batch_ids = [batch_id, *upserts.measured["held_batches"]]
        txs = self._typed.transactions().filter(F.col("batch").isin(batch_ids))
        return skew_join(
            txs.filter("txid IS NOT NULL"), delivery_signs, ["height", "delivery_id"]
        )

    def _update_spends(self, batch_id: int, txs: DataFrame) -> DataFrame:
        """Update outpoint and spend counts; return ``(txid, address, sign)`` for added (1) and removed (-1) spends."""
        ref_deltas = materialize(
            union_all(
                _mentions(txs.filter(f"sign = {sign}")).withColumn("n", F.lit(sign))
                for sign in (1, -1)
            )
        )
        before = materialize(self._mentions.read(before=batch_id, keys=ref_deltas))
        after = materialize(_sum_counts(before.unionByName(ref_deltas)))
        self._mentions.commit(
            batch_id, after.filter("n > 0"), cleared=after.filter("n = 0")
        )

        spend_deltas = materialize(
            _sum_counts(
                _match_outpoints(after, 1).unionByName(_match_outpoints(before, -1))
            ).filter("n <> 0")
        )
        existing_counts = self._spends.read(
            before=batch_id, keys=spend_deltas
        ).withColumnRenamed("n", "held")
        counts = spend_deltas.join(existing_counts, ["txid", "address"], "left").fillna(
            0, "held"
        )
        counts = materialize(counts.withColumn("n", F.expr("held + n")))
        self._spends.commit(
            batch_id, counts.filter("n > 0"), cleared=counts.filter("n = 0")
        )
        return counts.filter("n = 0 OR held = 0").selectExpr(
            "txid", "address", "if(n = 0, -1L, 1L) AS sign"
        )

    def _update_clusters(self, batch_id: int, spend_changes: DataFrame) -> None:
        def read_labels(spends: DataFrame) -> DataFrame:
            return self._clusters.read(
                before=batch_id, keys=address_vertices(spends)
            ).drop("n_txs")

        spends = self._spends.read(before=batch_id + 1, keys=spend_changes).drop("n")
        stale_labels = create_empty_df(spend_changes.sparkSession, _LABEL_SCHEMA)
        if not (removed_spends := spend_changes.filter("sign < 0")).isEmpty():
            stale_labels = materialize(
                self._members.table.read(
                    before=batch_id, keys=read_labels(removed_spends)
                )
            )
            remaining_spends = self._spends.read(before=batch_id + 1).drop("n")
            stale_addresses = stale_labels.selectExpr("id AS address")
            spends = spends.unionByName(
                skew_join(remaining_spends, stale_addresses, "address", "left_semi")
            )
        spends = materialize(spends)
        existing_labels = read_labels(spends).join(stale_labels, "id", "left_anti")
        labels = self._members.absorb(batch_id, spends, existing_labels, stale_labels)

        changes = union_all(
            [
                labels.toDF("id", "label"),
                spend_changes.selectExpr("address AS id", "sign AS n_txs"),
            ]
        )
        updated = materialize(
            union_all([changes, self._clusters.read(before=batch_id, keys=changes)])
            .groupBy("id")
            .agg(
                F.expr("coalesce(max(label), max(component)) AS component"),
                F.expr("sum(n_txs) AS n_txs"),
            )
        )
        self._clusters.commit(
            batch_id, updated.filter("n_txs > 0"), cleared=updated.filter("n_txs = 0")
        )


def _mentions(txs: DataFrame) -> DataFrame:
    """Return the outpoints that ``txs`` create (with ``address``) or spend (with the spending ``txid``)."""
    outputs = explode_outputs(txs).selectExpr(
        "txid AS prev_txid", "n AS prev_n", "address"
    )
    return union_all(
        [outputs.dropna(), explode_inputs(txs).select(*OUTPOINT, "txid").dropna()]
    )


def _match_outpoints(outpoint_refs: DataFrame, sign: int) -> DataFrame:
    """Join inputs to outputs on outpoint and return ``(txid, address, n)``, with ``n`` set to ``sign``."""
    active_refs = outpoint_refs.filter("n > 0")
    inputs, outputs = (
        active_refs.select(*OUTPOINT, name).dropna() for name in ("txid", "address")
    )
    return with_spent_output(inputs, outputs).select(
        "txid", "address", F.lit(sign).alias("n")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))
