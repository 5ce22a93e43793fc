"""Storage backends for a job's tables: a folder or a database."""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgerlace import schemas
from ledgerlace.plans.checkpoints import new_folder
from ledgerlace.sources.database import Database, DatabaseStore
from ledgerlace.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    REPLACED_FOLDER,
    SharedPath,
)
from ledgerlace.sources.keyed_table import KeyedTable, create_empty_df

log = logging.getLogger(__name__)

# A folder, a JDBC URL, or a database with its credentials and table names.
Location = str | Database

# Maximum input size per micro-batch when a stream is catching up on a backlog.
BYTES_PER_BATCH = 64 * 1024**3


class FolderStore:
    """A folder of tables, each stored as ``<table>.parquet``, or ``<table>.commits`` if it supports upserts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = folder

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this folder."""
        return posixpath.join(self.location, name)

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return self._plain(table).exists() or self._takes_upserts(table)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the table with ``schema``, falling back to its declared schema and then to schema inference."""
        schema = schema or schemas.TABLES.get(table)
        if self._takes_upserts(table):
            df = KeyedTable.open(self.spark, self.path(f"{table}.commits")).read()
            return df.to(schema) if schema else df
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._plain(table).path)

    def read_stream(self, table: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(schemas.TABLES[table])
        # A glob pattern lets the path match either a single file or a folder.
        pattern = self.path(f"{{{table}}}.parquet")
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(pattern)

    def write(self, table: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to the table and return its updated contents.

        Overwrites are staged next to the table and then swapped in, so a failure leaves it unchanged.
        """
        if self._takes_upserts(table):
            raise ValueError(
                f"The table {table} of {self.location} is kept by upserts."
            )
        if append:
            df.write.mode("append").parquet(self._plain(table).path)
        else:
            with self._plain(table).replacement() as staging_path:
                df.write.parquet(staging_path)
        return self.read(table, df.schema)

    def write_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch to the partition ``batch=<batch_id>``, overwriting it on replay.

        The entire partition is swapped in at once, so a failed replay preserves the existing rows.
        """
        with self._plain(table).replacement(f"batch={batch_id}") as staging_path:
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(staging_path)

    def read_batches(self, table: str, schema: StructType) -> DataFrame:
        """Read all micro-batches, including the ``batch`` partition column."""
        batch_schema = StructType([*schema, StructField("batch", schemas.LONG)])
        return (
            self.read(table, batch_schema)
            if self.exists(table)
            else create_empty_df(self.spark, batch_schema)
        )

    def batch_ids(self, table: str) -> list[int]:
        """Return the sorted IDs of the table's completed micro-batches."""
        markers = self._plain(table).glob("batch=*/_SUCCESS")
        return sorted(
            int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers
        )

    def keyed_table(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str],
        lookup: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table in this folder that supports upserts by ``key``."""
        if self._plain(table).exists():
            raise ValueError(
                f"The table {table} of {self.location} does not take upserts."
            )
        return KeyedTable(
            self.spark, self.path(f"{table}.commits"), schema, key, lookup
        )

    def superseded_folders(self) -> list[str]:
        """List table backups and commits superseded by compaction, which their owner can safely delete."""
        folder = SharedPath(self.spark, self.location)
        keyed_paths = [
            path
            for path in folder.glob("*.commits")
            if KeyedTable.exists(self.spark, path)
        ]
        stale_paths = (
            stale
            for path in keyed_paths
            for stale in KeyedTable.open(self.spark, path).superseded_folders()
        )
        return [*folder.glob(f"{REPLACED_FOLDER}/*"), *stale_paths]

    def _plain(self, table: str) -> SharedPath:
        return SharedPath(self.spark, self.path(f"{table}.parquet"))

    def _takes_upserts(self, table: str) -> bool:
        return KeyedTable.exists(self.spark, self.path(f"{table}.commits"))


Store = FolderStore | DatabaseStore


def open_store(spark: SparkSession, location: Location | None) -> Store:
    """Open the store at ``location``, defaulting to a new folder under the shared checkpoint folder."""
    if isinstance(location, str) and location.startswith("jdbc:"):
        location = Database(location)
    if isinstance(location, Database):
        return DatabaseStore(spark, location)
    if location is None:
        location = new_folder(spark, "output")
        log.info("No folder was given; writing to %s", location)
    return FolderStore(spark, str(location))


def open_folder(spark: SparkSession, location: str | None) -> FolderStore:
    """Like :func:`open_store`, but require a folder, as needed for nested tables, streams and files."""
    store = open_store(spark, location)
    if not isinstance(store, FolderStore):
        raise ValueError("This job needs a folder here, not a database.")
    return store


def work_folder(target: Store, work_dir: str | None) -> FolderStore:
    """Return the job's working folder: ``work_dir`` if given, else ``target`` if it is a folder, else a new one."""
    if work_dir is None and isinstance(target, FolderStore):
        return target
    return open_folder(target.spark, work_dir)


def require_different_tables(
    source: Store, source_table: str, target: Store, target_table: str
) -> None:
    """Raise if both tables resolve to the same path, so an extract cannot overwrite its source."""
    if isinstance(source, FolderStore) and isinstance(target, FolderStore):
        source_uri = SharedPath(source.spark, source.path(source_table)).absolute_uri()
        if (
            source_uri
            == SharedPath(target.spark, target.path(target_table)).absolute_uri()
        ):
            raise ValueError(
                f"The table {source_table} cannot be both source and target."
            )


def read_table(spark: SparkSession, source: Location, table: str) -> DataFrame:
    """Read a table from the store at ``source``."""
    return open_store(spark, source).read(table)
