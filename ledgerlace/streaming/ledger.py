"""Streaming jobs over inputs and outputs, where an input may arrive before the output it spends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions.dates import truncate_to_hour
from ledgerlace.operators.ledger import OUTPOINT, with_spent_output
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import union_all
from ledgerlace.schemas import BOOLEAN, LONG, TEXT, nullable_struct
from ledgerlace.streaming.runner import Runner

_INPUT_KEY = ["txid", "vin_index"]
_OUTPUT_KEY = ["txid", "n"]


def resolve_inputs(runner: Runner, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add each input to ``resolved_inputs`` once the output it spends has arrived.

    Unmatched inputs are buffered in ``pending_inputs`` and removed when resolved. Outputs are
    retained indefinitely, since another input spending the same output may arrive at any time.
    """
    store = runner.target
    output_schema = nullable_struct(
        prev_txid=TEXT, prev_n=LONG, value_sat=LONG, address=TEXT
    )
    input_schema = nullable_struct(
        prev_txid=TEXT, prev_n=LONG, txid=TEXT, vin_index=LONG, height=LONG
    )
    resolved_schema = nullable_struct(
        txid=TEXT, vin_index=LONG, height=LONG, value_sat=LONG, address=TEXT
    )
    stored_outputs = store.keyed_table(
        "arrived_outputs", output_schema, OUTPOINT, lookup=OUTPOINT
    )
    pending = store.keyed_table(
        "pending_inputs", input_schema, [*OUTPOINT, *_INPUT_KEY], lookup=OUTPOINT
    )
    resolved = store.keyed_table("resolved_inputs", resolved_schema, _INPUT_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_outputs = (
            batch.filter("txid IS NULL").select(*output_schema.names).distinct()
        )
        new_inputs = batch.filter("txid IS NOT NULL").select(*input_schema.names)
        retried_inputs = pending.read(before=batch_id, keys=new_outputs)
        known_outputs = new_outputs.union(
            stored_outputs.read(before=batch_id, keys=new_inputs)
        ).distinct()
        inputs_to_resolve = new_inputs.union(retried_inputs).distinct()
        joined = materialize(
            with_spent_output(
                inputs_to_resolve,
                known_outputs.withColumn("found", F.lit(True)),
                "left",
            )
        )
        resolved.commit(batch_id, joined.filter("found"))
        pending.commit(batch_id, joined.filter("found IS NULL"), cleared=retried_inputs)
        stored_outputs.commit(batch_id, new_outputs)

    input_stream = inputs.select(*input_schema.names).dropna()
    output_stream = outputs.selectExpr(
        "txid AS prev_txid", "n AS prev_n", "value_sat", "address"
    )
    runner.for_each_batch(
        "resolved_inputs", union_all([input_stream, output_stream]), process_batch
    )
    return resolved.read()


def maintain_balances(
    runner: Runner, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Maintain ``(address, n_coins, balance_sat)`` for addresses with unspent outputs (UTXOs).

    The ``coins`` table tracks whether each output has arrived and whether it is spent, so duplicates
    and double spends have no effect. Each batch adjusts balances by its net change to the UTXO set.
    """
    coin_schema = nullable_struct(
        txid=TEXT, n=LONG, address=TEXT, value_sat=LONG, spent=BOOLEAN
    )
    coins = runner.target.keyed_table(
        "coins", coin_schema, _OUTPUT_KEY, lookup=_OUTPUT_KEY
    )
    balance_schema = nullable_struct(address=TEXT, n_coins=LONG, balance_sat=LONG)
    balances = runner.target.keyed_table(
        "balances", balance_schema, ["address"], lookup=["address"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        before = materialize(coins.read(before=batch_id, keys=batch))
        agg_exprs = [
            F.max(name).alias(name) for name in ("address", "value_sat", "spent")
        ]
        after = materialize(
            before.unionByName(batch).groupBy(_OUTPUT_KEY).agg(*agg_exprs)
        )
        deltas = after.filter("NOT spent").selectExpr(
            "address", "1L AS n_coins", "value_sat AS balance_sat"
        )
        deltas = deltas.union(
            before.filter("NOT spent").selectExpr("address", "-1L", "-value_sat")
        )
        updated = materialize(balances.with_increments(deltas, before=batch_id))
        balances.commit(
            batch_id,
            updated.filter("n_coins > 0"),
            cleared=updated.filter("n_coins = 0"),
        )
        coins.commit(batch_id, after)

    output_stream = outputs.filter("address IS NOT NULL").selectExpr(
        *coin_schema.names[:-1], "false AS spent"
    )
    input_stream = inputs.selectExpr(
        "prev_txid AS txid", "prev_n AS n", "true AS spent"
    ).dropna()
    runner.for_each_batch(
        "balances", union_all([output_stream, input_stream]), process_batch
    )
    return balances.read()


def maintain_hourly_volume(runner: Runner, outputs: DataFrame) -> DataFrame:
    """Maintain the hourly count, total value and maximum value of outputs, including late-arriving ones."""
    volume_schema = nullable_struct(
        hour_start=LONG, n_outputs=LONG, value_sat=LONG, max_sat=LONG, n_no_address=LONG
    )
    hourly_volume = runner.target.keyed_table(
        "hourly_volume", volume_schema, ["hour_start"], lookup=["hour_start"]
    )
    seen_keys = runner.target.keyed_table(
        "counted_outputs", nullable_struct(txid=TEXT, n=LONG), _OUTPUT_KEY, _OUTPUT_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_outputs = materialize(seen_keys.unseen(batch, before=batch_id))
        increments = new_outputs.groupBy(
            truncate_to_hour(F.col("time")).alias("hour_start")
        ).agg(
            F.count("*").alias("n_outputs"),
            F.sum("value_sat").alias("value_sat"),
            F.max("value_sat").alias("max_sat"),
            F.count_if("no_address").alias("n_no_address"),
        )
        hourly_volume.commit(
            batch_id,
            hourly_volume.with_increments(increments, before=batch_id, max_sat=F.max),
        )
        seen_keys.commit(batch_id, new_outputs)

    output_stream = outputs.selectExpr(
        "txid", "n", "time", "value_sat", "address IS NULL AS no_address"
    )
    runner.for_each_batch("hourly_volume", output_stream, process_batch)
    return hourly_volume.read()
