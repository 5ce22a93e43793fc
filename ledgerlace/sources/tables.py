"""Readers and writers for the tables shared between the main jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgerlace import schemas
from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.operators.blocks import current_blocks, transactions
from ledgerlace.operators.ledger import Ledger
from ledgerlace.operators.owners import Ownership
from ledgerlace.sources.keyed_table import KeyedTable
from ledgerlace.sources.stores import (
    FolderStore,
    Location,
    Store,
    open_folder,
    open_store,
)

TRANSACTIONS = "flat_txs"
MERGED_TRANSACTIONS = "merged_txs"
CLUSTERS = "clusters"
QUARANTINE = "quarantine"

# The flat transactions schema plus an origin column: 'stored' (pre-existing) or 'delivered'.
SCHEMA_WITH_ORIGIN = StructType(
    [*schemas.TABLES[TRANSACTIONS], StructField("origin", schemas.TEXT)]
)


def read_ledger(spark: SparkSession, source: Location) -> Ledger:
    """Read the typed ledger from the ``tx_inputs`` and ``tx_outputs`` tables."""
    store = open_store(spark, source)
    return Ledger(store.read("tx_inputs"), store.read("tx_outputs"))


def read_clusters(spark: SparkSession, location: Location | None) -> DataFrame | None:
    """Read a clustering job's ``clusters`` table, or return None if no ``location`` is given."""
    return None if location is None else open_store(spark, location).read(CLUSTERS)


def read_ownership(
    spark: SparkSession, source: Location, clusters_location: Location | None
) -> Ownership:
    """Read the typed ledger and its clusters, which are computed unless ``clusters_location`` is given."""
    return Ownership(
        read_ledger(spark, source), read_clusters(spark, clusters_location)
    )


def read_chain(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    """Read every fetched version of each parsed block, optionally pruned to the dotted paths in ``fields``.

    The fields that determine the current version at each height are always included.
    """
    selected_fields = (
        ("height", "hash", "confirmations", *fields) if fields else schemas.BLOCK.names
    )
    return open_folder(spark, source).read(
        "chain_blocks", schemas.prune_schema(schemas.BLOCK, selected_fields)
    )


def read_chain_transactions(
    spark: SparkSession,
    source: str,
    fields: Sequence[str],
    duplicate_txids: Sequence[str] = DUPLICATE_TXIDS,
) -> DataFrame:
    """Read the current blocks' transactions with unique IDs, pruned to the dotted paths in ``fields``."""
    return transactions(
        current_blocks(read_chain(spark, source, "tx.txid", *fields)), duplicate_txids
    )


def merged_transactions(store: FolderStore) -> KeyedTable:
    """Return the flat transactions table that supports upserts by height and tracks each row's ``origin``."""
    return store.keyed_table(MERGED_TRANSACTIONS, SCHEMA_WITH_ORIGIN, ["height"])


def read_transactions(
    store: Store,
    columns: Sequence[str] = schemas.CLUSTERING_COLUMNS,
    table: str = TRANSACTIONS,
) -> DataFrame:
    """Read ``columns`` from a flat transactions table. Database reads are range-partitioned by height."""
    return store.read(table).select(*columns)


def write_transactions(
    store: Store,
    transactions_df: DataFrame,
    append: bool = True,
    table: str = TRANSACTIONS,
) -> DataFrame:
    """Append to or overwrite the flat transactions table and return its updated contents."""
    return store.write(
        table, transactions_df.select(*schemas.TABLES[TRANSACTIONS].names), append
    )


def write_clusters(
    store: Store, clusters_df: DataFrame, append: bool = False, table: str = CLUSTERS
) -> DataFrame:
    """Overwrite or append to the cluster table and return its updated contents.

    Each file is sorted by component, so a single-cluster lookup can skip nearly all Parquet pages.
    """
    return store.write(
        table,
        clusters_df.select("id", "component").sortWithinPartitions("component"),
        append,
    )
