"""Jobs on the typed ledger tables, ``tx_inputs`` and ``tx_outputs``. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.operators import accounts, audits, blocks, heuristics, ledger
from ledgerlace.sources.stores import Location, open_store, read_table
from ledgerlace.sources.tables import read_ledger

SPENDING_ADDRESSES_SQL = """
SELECT address AS id, count(*) AS n_inputs, count(DISTINCT txid) AS n_txs, sum(value_sat) AS spent_sat
FROM join_result
WHERE address IS NOT NULL
GROUP BY address
"""


def resolve_inputs(spark: SparkSession, source: Location) -> DataFrame:
    """Enrich each input with the value and address of the output it spends."""
    return ledger.resolve_inputs(read_ledger(spark, source))


def query_resolved(
    spark: SparkSession, source: Location, statement: str = SPENDING_ADDRESSES_SQL
) -> DataFrame:
    """Run SQL on the ``join_result`` view of resolved inputs; by default, aggregate by address."""
    return ledger.query_resolved(resolve_inputs(spark, source), statement)


def outpoint_keys(spark: SparkSession, source: Location) -> DataFrame:
    """List each input with the ``txid-n`` outpoint key of the output it references."""
    inputs = read_ledger(spark, source).inputs("prev_txid", "prev_n")
    return blocks.with_outpoint_key(inputs, "prev_txid", "prev_n").drop(
        "prev_txid", "prev_n"
    )


def ledger_completeness(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile declared and stored transaction counts and report input resolution for each height."""
    return audits.ledger_completeness(read_ledger(spark, source))


def double_spends(spark: SparkSession, source: Location) -> DataFrame:
    """List outputs spent by multiple inputs, a sign of stale blocks in the ledger."""
    return audits.double_spends(read_table(spark, source, "tx_inputs"))


def unspent_outputs(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite the ``unspent_outputs`` table with the current UTXO set."""
    utxos = ledger.unspent_outputs(read_ledger(spark, source))
    return open_store(spark, target).write("unspent_outputs", utxos)


def address_balances(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the total received, total spent and balance of each address."""
    return accounts.address_balances(read_ledger(spark, source))


def address_statement(spark: SparkSession, source: Location) -> DataFrame:
    """Build a per-block statement with a running balance for each address."""
    return accounts.address_statement(read_ledger(spark, source))


def transaction_fees(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each transaction's fee and check that its output value does not exceed its input value."""
    return accounts.transaction_fees(read_ledger(spark, source))


def daily_activity(spark: SparkSession, source: Location) -> DataFrame:
    """Report daily volume and address reuse, which clustering depends on."""
    return accounts.daily_activity(read_table(spark, source, "tx_outputs"))


def multisig_members(spark: SparkSession, source: Location) -> DataFrame:
    """Index multisig outputs by each member address."""
    return accounts.multisig_members(read_table(spark, source, "tx_outputs"))


def coinjoin_candidates(
    spark: SparkSession, source: Location, min_equal: int = 3
) -> DataFrame:
    """Flag likely CoinJoins, which mix inputs from several owners and cause false cluster merges."""
    return heuristics.coinjoin_candidates(read_ledger(spark, source), min_equal)


def change_outputs(spark: SparkSession, source: Location) -> DataFrame:
    """Identify likely change outputs based on the first use of their address."""
    ledger_data = read_ledger(spark, source)
    return heuristics.change_outputs(ledger_data, ledger_data.spends())
