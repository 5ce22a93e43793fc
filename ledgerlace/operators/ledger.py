"""The typed ledger and the joins that resolve each input to the output it spends."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.codes import Codebook
from ledgerlace.plans.skew import hot_key_hashes, skew_join, union_all

RESOLVED_VIEW = "join_result"
OUTPOINT = ["prev_txid", "prev_n"]

# Maximum number of inputs to broadcast, at one 8-byte hash each.
MAX_BROADCAST_INPUTS = 1_000_000


@dataclass(frozen=True)
class Ledger:
    """The stored inputs and outputs tables, which may contain duplicate rows from reruns.

    Methods read only the requested columns and deduplicate map-side first, so even a very large
    group of duplicates is never shuffled in full.
    """

    stored_inputs: DataFrame
    stored_outputs: DataFrame

    def inputs(self, *columns: str) -> DataFrame:
        """Return deduplicated inputs with ``txid``, ``vin_index`` and ``columns``."""
        return self.stored_inputs.selectExpr("txid", "vin_index", *columns).distinct()

    def outputs(self, *columns: str) -> DataFrame:
        """Return deduplicated outputs with ``txid``, ``n`` and ``columns``."""
        return self.stored_outputs.selectExpr("txid", "n", *columns).distinct()

    def coins(self, *columns: str) -> DataFrame:
        """Return deduplicated outputs keyed by ``prev_txid`` and ``prev_n``, for joining to inputs."""
        return self.outputs(*columns).withColumnsRenamed(
            {"txid": "prev_txid", "n": "prev_n"}
        )

    def resolved(
        self, input_columns: Sequence[str], coin_columns: Sequence[str]
    ) -> DataFrame:
        """Return deduplicated inputs with their outpoint and its ``coin_columns``, null if unmatched."""
        inputs = self.stored_inputs.selectExpr(
            "txid", "vin_index", *OUTPOINT, *input_columns
        )
        unkeyed = inputs.filter("prev_txid IS NULL OR prev_n IS NULL").distinct()
        keyed = inputs.dropna(subset=OUTPOINT)
        return union_all(
            [
                self._join(keyed, self._stored_coins(*coin_columns), "left", once=True),
                unkeyed,
            ]
        )

    def spends(self, *input_columns: str) -> DataFrame:
        """Return ``(txid, address, *input_columns)`` for inputs that resolve to an address.

        The result may contain duplicates.
        """
        inputs = self.stored_inputs.select("txid", *OUTPOINT, *input_columns)
        spends = self._join(
            inputs, self._stored_coins("address").dropna(), "inner", once=False
        )
        return spends.select("txid", "address", *input_columns)

    def _stored_coins(self, *columns: str) -> DataFrame:
        return self.stored_outputs.selectExpr(
            "txid AS prev_txid", "n AS prev_n", *columns
        )

    def _join(
        self, inputs: DataFrame, coins: DataFrame, how: str, once: bool
    ) -> DataFrame:
        """Join ``inputs`` to the distinct ``coins``, also deduplicating ``inputs`` if ``once`` is set.

        Both sides are shuffled a single time, by outpoint, and deduplicated within each partition.
        Rows with hot outpoints are handled separately: they are deduplicated first, then skew joined.
        """

        def maybe_deduplicate(df: DataFrame) -> DataFrame:
            return df.distinct() if once else df

        is_hot = F.xxhash64(*OUTPOINT).isin(self._hot_outpoints)
        inputs_by_outpoint = maybe_deduplicate(
            inputs.filter(~is_hot).repartition(*OUTPOINT)
        )
        coins_by_outpoint = coins.filter(~is_hot).repartition(*OUTPOINT).distinct()
        joined = inputs_by_outpoint.join(coins_by_outpoint, OUTPOINT, how)
        if not self._hot_outpoints:
            return joined
        hot_joined = with_spent_output(
            maybe_deduplicate(inputs.filter(is_hot)),
            coins.filter(is_hot).distinct(),
            how,
        )
        return joined.unionByName(hot_joined)

    @cached_property
    def _hot_outpoints(self) -> list[int]:
        return hot_key_hashes(
            self.stored_inputs.select(*OUTPOINT).union(self._stored_coins()).dropna()
        )


def encode_ledger(ledger: Ledger) -> tuple[Ledger, Codebook, Codebook]:
    """Encode txids and addresses, returning the encoded ledger and both codebooks.

    These identifiers make up most of a row's size, so encoding benefits jobs with many joins.
    """
    inputs = ledger.stored_inputs
    outputs = ledger.stored_outputs
    txids = Codebook(
        outputs.select("txid"), inputs.selectExpr("explode(array(txid, prev_txid))")
    )
    addresses = Codebook(outputs.select("address"))
    encoded = Ledger(
        inputs.withColumns(
            {"txid": txids.code("txid"), "prev_txid": txids.code("prev_txid")}
        ),
        outputs.withColumns(
            {"txid": txids.code("txid"), "address": addresses.code("address")}
        ),
    )
    return encoded, txids, addresses


def with_spent_output(
    inputs: DataFrame, coins: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``inputs`` to the ``coins`` they spend, by outpoint; see :meth:`Ledger.coins`."""
    return skew_join(inputs, coins, OUTPOINT, how)


def resolve_inputs(ledger: Ledger) -> DataFrame:
    """Return deduplicated inputs with the spent ``value_sat`` and ``address``, null if unmatched."""
    input_columns = ["height", "time", "ntx", "coinbase"]
    coin_columns = ["value_sat", "address"]
    return ledger.resolved(input_columns, coin_columns).select(
        "txid", "vin_index", *input_columns, *OUTPOINT, *coin_columns
    )


def query_resolved(resolved: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement that reads the resolved inputs as the view ``join_result``."""
    resolved.createOrReplaceTempView(RESOLVED_VIEW)
    return resolved.sparkSession.sql(statement)


def look_up_addresses(inputs: DataFrame, stored_outputs: DataFrame) -> DataFrame:
    """Compute :meth:`Ledger.spends` for a materialized subset of inputs, such as a micro-batch.

    For a small subset, a broadcast semi join filters the outputs as they are read, before any shuffle.
    """
    if inputs.count() > MAX_BROADCAST_INPUTS:
        return Ledger(inputs, stored_outputs).spends()
    outpoint_hashes = F.broadcast(inputs.select(F.xxhash64(*OUTPOINT).alias("named")))
    filtered = stored_outputs.join(
        outpoint_hashes, F.xxhash64("txid", "n") == F.col("named"), "left_semi"
    )
    coins = Ledger(inputs, filtered).coins("address").dropna()
    return with_spent_output(inputs, coins).select("txid", "address")


def addresses_spent_by(ledger: Ledger, txs: DataFrame) -> DataFrame:
    """Return distinct ``(txid, address)`` for the inputs of ``txs``, which must be unique by ``txid``."""
    inputs = skew_join(ledger.stored_inputs, txs, "txid", "left_semi").select(
        "txid", *OUTPOINT
    )
    return look_up_addresses(materialize(inputs), ledger.stored_outputs).distinct()


def with_spend_heights(ledger: Ledger, *columns: str) -> DataFrame:
    """Return deduplicated outputs with ``first_spent`` and ``last_spent`` heights, null if unspent.

    Both sides are reduced to one row per output, and the join reuses their partitioning.
    """
    join_key = ["txid", "n"]
    spends = ledger.stored_inputs.selectExpr(
        "prev_txid AS txid", "prev_n AS n", "height"
    )
    spend_heights = spends.groupBy(join_key).agg(
        F.min("height").alias("first_spent"), F.max("height").alias("last_spent")
    )
    return (
        ledger.stored_outputs.select(*join_key, *columns)
        .dropDuplicates(join_key)
        .join(spend_heights, join_key, "left")
    )


def unspent_outputs(ledger: Ledger) -> DataFrame:
    """Return the outputs that no input references (the UTXO set)."""
    outputs = with_spend_heights(ledger, "height", "value_sat", "address")
    return outputs.filter("first_spent IS NULL").drop("first_spent", "last_spent")
