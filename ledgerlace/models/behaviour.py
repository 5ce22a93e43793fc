"""Transaction and output features shared by several models."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions.amounts import count_trailing_zeros
from ledgerlace.operators.ledger import (
    OUTPOINT,
    Ledger,
    encode_ledger,
    with_spent_output,
)
from ledgerlace.operators.owners import Ownership
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.codes import Codebook, decode_column
from ledgerlace.plans.skew import skew_join

# Encode script types as a bitmask so that sets of them can be aggregated and intersected.
SCRIPT_BIT = "shiftleft(1L, pmod(hash(script_type), 64))"


class Behaviour:
    """A ledger's deduplicated ``outputs``, resolved ``inputs`` and aggregated ``transactions``.

    Txids and addresses in these tables are encoded; ``txids`` and ``addresses`` are the codebooks.
    """

    def __init__(self, ledger: Ledger):
        self.ledger, self.txids, self.addresses = encode_ledger(ledger)
        outputs = self.ledger.outputs(
            "height", "time", "value_sat", "address", f"{SCRIPT_BIT} AS script"
        )
        self.outputs = materialize(
            outputs.withColumn("zeros", count_trailing_zeros(F.col("value_sat")))
        )
        prev_outputs = self.outputs.selectExpr(
            "txid AS prev_txid",
            "n AS prev_n",
            "time AS paid_at",
            "value_sat",
            "address",
            "script",
        )
        inputs = self.ledger.inputs(
            "time", "coinbase IS NOT NULL AS mints", "prev_txid", "prev_n"
        )
        resolved = with_spent_output(inputs, prev_outputs, "left")
        self.inputs = materialize(
            resolved.selectExpr("*", "log1p(abs(time - paid_at)) AS log_rest")
        )
        self.transactions = materialize(
            self._paying().join(self._funding(), "txid", "full")
        )

    def spends(self) -> DataFrame:
        """Return ``(txid, address)`` for each input that has an address."""
        return self.inputs.select("txid", "address").dropna()

    def outputs_with_rest(self) -> DataFrame:
        """Return outputs with ``log_rest``, the log coin age at first spend (null if unspent)."""
        return self._with_first_spend(self.inputs, "log_rest")

    def outputs_with_fate(self) -> DataFrame:
        """Extend :meth:`outputs_with_rest` with ``next_inputs``, ``next_outputs`` and ``next_equal``.

        These describe the earliest spending transaction, with ties broken by the smallest txid.
        """
        count_columns = {
            "next_inputs": "n_inputs",
            "next_outputs": "n_outputs",
            "next_equal": "n_equal",
        }
        spending_txs = self.transactions.select("txid", *count_columns.values()).toDF(
            "txid", *count_columns
        )
        inputs = skew_join(
            self.inputs,
            spending_txs.join(self._rivals(), "txid", "left"),
            "txid",
            "left",
        )
        return self._with_first_spend(
            inputs, "spender", "log_rest", *count_columns
        ).drop("spender")

    def _rivals(self) -> DataFrame:
        """Return ``(txid, spender)``: the encoded and decoded txid of each transaction in a double spend."""
        resolved = self.inputs.filter("paid_at IS NOT NULL")
        double_spent = materialize(
            resolved.groupBy(OUTPOINT).count().filter("count > 1").drop("count")
        )
        conflicting_txs = materialize(
            skew_join(resolved, double_spent, OUTPOINT, "left_semi")
            .select("txid")
            .distinct()
        )
        return self.txids.decode_selection(
            conflicting_txs.selectExpr("txid", "txid AS spender"), "spender"
        )

    def _with_first_spend(self, inputs: DataFrame, *columns: str) -> DataFrame:
        first_spends = (
            inputs.filter("paid_at IS NOT NULL")
            .groupBy("prev_txid", "prev_n")
            .agg(F.min(F.struct("time", *columns)).alias("spend"))
            .selectExpr(
                "prev_txid AS txid",
                "prev_n AS n",
                *(f"spend.{column}" for column in columns),
            )
        )
        return self.outputs.join(first_spends, ["txid", "n"], "left")

    def _funding(self) -> DataFrame:
        # Block size limits the distinct rows per transaction, and all aggregates reuse this one shuffle.
        inputs = self.inputs.repartition("txid")
        return inputs.groupBy("txid").agg(
            F.expr("min(time) AS sent_at"),
            F.expr("bool_or(mints) AS mints"),
            F.expr("count(*) AS n_inputs"),
            F.expr("count(DISTINCT address) AS n_input_addresses"),
            F.expr("bit_or(script) AS input_scripts"),
            F.expr("if(count(value_sat) = count(*), sum(value_sat), NULL) AS in_sat"),
            F.expr("min(value_sat) AS least_in"),
            F.expr("max(value_sat) AS most_in"),
            F.expr("avg(log_rest) AS input_rest"),
        )

    def _paying(self) -> DataFrame:
        outputs = self.outputs.repartition("txid")
        amount_counts = outputs.groupBy("txid", "value_sat", "zeros").agg(
            F.count("*").alias("n_same"), F.bit_or("script").alias("scripts")
        )
        return amount_counts.groupBy("txid").agg(
            F.expr("sum(n_same) AS n_outputs"),
            F.expr("count(*) AS n_amounts"),
            F.expr("max(if(value_sat > 0, n_same, 0)) AS n_equal"),
            F.expr("sum(if(zeros >= 2, n_same, 0)) AS n_chosen"),
            F.expr("bit_or(scripts) AS output_scripts"),
            F.expr("sum(n_same * value_sat) AS out_sat"),
            F.expr("max(value_sat) AS most_out"),
            F.expr("min(if(value_sat > 0, zeros, NULL)) AS fewest_zeros"),
        )


class EncodedOwnership(Ownership):
    """Ownership for a :class:`Behaviour`'s encoded ledger, with component ids also encoded."""

    def __init__(self, behaviour: Behaviour, clusters: DataFrame | None = None):
        """Initialize ownership, optionally from a precomputed, unencoded ``clusters`` table."""
        self._addresses = behaviour.addresses
        self._components = None
        if clusters is not None:
            self._components = Codebook(clusters.select("component"))
            self._by_name = clusters.select(
                "id", self._components.code("component").alias("component")
            )
            clusters = materialize(self._addresses.encode(self._by_name, "id"))
        super().__init__(behaviour.ledger, clusters, behaviour.spends())

    def senders(self) -> DataFrame:
        """Return ``(txid, sender)`` for each transaction that has an input address."""
        if self._components is None:
            return super().senders()
        # A transaction's inputs may span several supplied clusters. Its smallest decoded address
        # then determines the sender.
        spends = self._addresses.decode(self.spends, "address")
        return Ownership(self.ledger, self._by_name, spends).senders()

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the component codes in ``column`` with their names."""
        return decode_column(df, column, self._component_names)

    @cached_property
    def _component_names(self) -> DataFrame:
        if self._components is not None:
            return self._components.entries()
        members = self._addresses.decode(self.clusters, "id")
        return materialize(members.groupBy("component").agg(F.min("id").alias("name")))
