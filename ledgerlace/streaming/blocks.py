"""Streaming ingestion of block files. Invalid files are quarantined without failing the stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions import lists
from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.operators.blocks import transactions
from ledgerlace.operators.deliveries import (
    get_valid_blocks,
    parse_deliveries,
    get_rejected_deliveries,
)
from ledgerlace.plans.skew import first_per_group
from ledgerlace.schemas import LONG, TABLES, TEXT, nullable_struct
from ledgerlace.sources.block_files import with_logged_names
from ledgerlace.sources.keyed_table import create_empty_df
from ledgerlace.sources.stores import FolderStore
from ledgerlace.streaming.runner import Runner

TYPED_TRANSACTIONS = "typed_txs"
TYPED_DELIVERIES = "typed_deliveries"
CURRENT_BLOCKS = "current_blocks"

_HEADER = dict(
    height=LONG, delivery_id=LONG, hash=TEXT, previousblockhash=TEXT, n_tx=LONG
)


def quarantine_table_name(table: str) -> str:
    """Return the quarantine table name for the stream that writes to ``table``."""
    return f"{table}_quarantine"


class TypedBlocks:
    """A store's ``typed_txs`` and ``typed_deliveries`` tables. The latter includes blocks with no transactions."""

    def __init__(
        self, store: FolderStore, duplicate_txids: Sequence[str] = DUPLICATE_TXIDS
    ):
        self._store = store
        self._repeated = duplicate_txids
        self._schema = self._typed(
            parse_deliveries(create_empty_df(store.spark, TABLES["block_files"]))
        ).schema

    def ingest(
        self,
        runner: Runner,
        deliveries_df: DataFrame,
        upload_log_df: DataFrame | None = None,
        after_batch: Callable[[], object] | None = None,
    ) -> None:
        """Append the transactions of every valid delivery, with their typed inputs and outputs.

        ``upload_log_df`` is the upload log from which the deliveries were landed, if any.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch = self._store.write_batch
            write_batch(
                quarantine_table_name(TYPED_TRANSACTIONS),
                batch_id,
                with_logged_names(get_rejected_deliveries(batch_df), upload_log_df),
            )
            write_batch(TYPED_TRANSACTIONS, batch_id, self._typed(batch_df))
            write_batch(
                TYPED_DELIVERIES,
                batch_id,
                get_valid_blocks(batch_df).select("delivery_id", "height"),
            )
            if after_batch:
                after_batch()

        runner.for_each_batch(
            TYPED_TRANSACTIONS, parse_deliveries(deliveries_df), process_batch
        )

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of the ingested micro-batches."""
        return self._store.batch_ids(TYPED_DELIVERIES)

    def deliveries(self) -> DataFrame:
        """Return ``(delivery_id, height, batch)`` for every valid delivery."""
        return self._store.read_batches(
            TYPED_DELIVERIES, nullable_struct(delivery_id=LONG, height=LONG)
        )

    def transactions(self) -> DataFrame:
        """Return the transactions of all valid deliveries, including superseded ones, with their ``batch``."""
        return self._store.read_batches(TYPED_TRANSACTIONS, self._schema)

    def _typed(self, parsed_df: DataFrame) -> DataFrame:
        return transactions(get_valid_blocks(parsed_df), self._repeated)


def maintain_current_blocks(runner: Runner, deliveries_df: DataFrame) -> DataFrame:
    """Maintain the latest delivered block and the distinct hash count (``n_versions``) for each height."""
    store = runner.target
    versions_table = store.keyed_table(
        "block_versions", nullable_struct(**_HEADER), ["height"], lookup=["height"]
    )
    current_table = store.keyed_table(
        CURRENT_BLOCKS, nullable_struct(**_HEADER, n_versions=LONG), ["height"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write_batch(
            quarantine_table_name(CURRENT_BLOCKS),
            batch_id,
            get_rejected_deliveries(batch_df),
        )
        incoming_df = (
            get_valid_blocks(batch_df)
            .withColumn("n_tx", lists.length("tx"))
            .select(*_HEADER)
        )
        existing_df = versions_table.read(before=batch_id, keys=incoming_df)
        deduplicated_df = first_per_group(
            incoming_df.unionByName(existing_df),
            ["height", "hash"],
            F.desc("delivery_id"),
        )
        latest_df = deduplicated_df.groupBy("height").agg(
            F.expr("max(struct(delivery_id, hash, previousblockhash, n_tx)) AS block"),
            F.count("hash").alias("n_versions"),
        )
        versions_table.commit(batch_id, deduplicated_df)
        current_table.commit(
            batch_id, latest_df.select("height", "block.*", "n_versions")
        )

    parsed_df = parse_deliveries(
        deliveries_df, ("hash", "previousblockhash", "tx.size")
    )
    runner.for_each_batch(CURRENT_BLOCKS, parsed_df, process_batch)
    return current_table.read()
