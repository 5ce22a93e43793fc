"""Read and write relational database tables over JDBC."""

import re
import string
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from ledgerlace.errors import IncompleteWriteError
from ledgerlace.plans.checkpoints import checkpoint, new_folder
from ledgerlace.sources.filesystem import SharedPath

ROWS_PER_ROUND_TRIP = 10_000

# Parallel reads are range-partitioned on the first of these columns with an integer type.
# If there is none, they are partitioned by the last character of the first string column.
RANGE_COLUMNS = (
    "height",
    "component",
    "delivery_id",
    "request_id",
    "tag_id",
    "review_id",
)

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    ``properties`` are JDBC options such as ``user`` and ``password``. ``tables`` maps the
    library's table names to the database's where they differ. ``connections`` is the maximum
    number of concurrent connections per read or write.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8


def embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database in the Spark JVM, for trying jobs without a server."""
    folder_uri = urlparse(
        SharedPath(spark, new_folder(spark, "database")).absolute_uri()
    )
    if (
        not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        or folder_uri.scheme != "file"
    ):
        raise ValueError(
            "Executors cannot share an embedded database; pass a JDBC URL as target."
        )
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:{unquote(folder_uri.path)};create=true")


class DatabaseStore:
    """A JDBC table store with parallel reads and atomic writes."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self.location = database
        self._is_derby = database.url.startswith("jdbc:derby:")
        self._options = {
            "url": database.url,
            "numPartitions": str(database.connections),
            "fetchsize": str(ROWS_PER_ROUND_TRIP),
            "batchsize": str(ROWS_PER_ROUND_TRIP),
            # Derby stores unbounded strings as CLOB, which it cannot compare.
            "pushDownPredicate": str(not self._is_derby),
            **database.properties,
        }

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        db_table = self._name(table)
        options = self._jdbc_options(db_table)
        with self._connection(db_table) as connection:
            return self._jdbc().JdbcUtils.tableExists(connection, options)

    def read(self, table: str) -> DataFrame:
        """Read the full table in non-overlapping partitions across the connections."""
        db_table = self._name(table)
        unpartitioned_df = self._load(dbtable=db_table)
        integer_columns = {
            f.name
            for f in unpartitioned_df.schema
            if isinstance(f.dataType, IntegralType)
        }
        partition_column = next(
            (column for column in RANGE_COLUMNS if column in integer_columns), None
        )
        if partition_column is None:
            string_columns = [
                f.name
                for f in unpartitioned_df.schema
                if isinstance(f.dataType, StringType)
            ]
            return (
                self._read_by_last_character(db_table, string_columns[0])
                if string_columns
                else unpartitioned_df
            )
        quoted_column = self._dialect().quoteIdentifier(partition_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {db_table}"
        low, high = self._load(query=bounds_query).first()
        if low == high:
            return unpartitioned_df
        return self._load(
            dbtable=db_table,
            partitionColumn=partition_column,
            lowerBound=low,
            upperBound=high,
        )

    def write(self, table: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to the table and return its updated contents.

        Spark commits each task separately, so a failed job leaves a partial write and a retried
        task creates duplicates. Rows are therefore written to a staging table, validated by row
        count, and promoted in a single transaction. An existing target keeps its indexes.
        """
        db_table = self._name(table)
        staging_table = f"{db_table}_{uuid.uuid4().hex[:8]}"
        checkpointed = checkpoint(df)
        try:
            checkpointed.rows.write.format("jdbc").options(
                **self._options, dbtable=staging_table
            ).save()
            staged_count = self._load(
                query=f"SELECT COUNT(*) AS n FROM {staging_table}"
            ).first()[0]
            if staged_count != checkpointed.count:
                raise IncompleteWriteError(
                    f"Sent {checkpointed.count} rows for {db_table}; {staged_count} arrived."
                )
            self._promote(staging_table, db_table, df.columns, append)
        finally:
            checkpointed.release()
            if self.exists(staging_table):
                self._transact(staging_table, [f"DROP TABLE {staging_table}"])
        return self.read(table)

    def _read_by_last_character(self, name: str, column: str) -> DataFrame:
        quoted_column = self._dialect().quoteIdentifier(column)
        alphabet = string.digits + string.ascii_lowercase
        num_partitions = min(self.location.connections, len(alphabet))
        # Keep both cases of a letter in one partition to support case-insensitive databases.
        char_groups = [
            alphabet[partition::num_partitions]
            for partition in range(1, num_partitions)
        ]
        suffix_groups = [sorted(set(chars + chars.upper())) for chars in char_groups]
        conditions = [
            " OR ".join(f"{quoted_column} LIKE '%{suffix}'" for suffix in group)
            for group in suffix_groups
        ]
        fallback_condition = (
            f"{quoted_column} IS NULL OR NOT ({' OR '.join(conditions) or '1 = 0'})"
        )
        predicates = [
            f"({condition})" for condition in (*conditions, fallback_condition)
        ]
        return self.spark.read.jdbc(
            self.location.url, name, predicates=predicates, properties=self._options
        )

    def _promote(
        self, staging_table: str, name: str, columns: list[str], append: bool
    ) -> None:
        if not self.exists(name):
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._transact(
                name, [rename_sql.format(staging_table, name.rpartition(".")[2])]
            )
            return
        column_list = ", ".join(map(self._dialect().quoteIdentifier, columns))
        delete_statements = [] if append else [f"DELETE FROM {name}"]
        insert_sql = f"INSERT INTO {name} ({column_list}) SELECT {column_list} FROM {staging_table}"
        self._transact(name, [*delete_statements, insert_sql])

    def _transact(self, name: str, statements: list[str]) -> None:
        with self._connection(name) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _name(self, table: str) -> str:
        db_table = self.location.tables.get(table, table)
        if not _TABLE_NAME.fullmatch(db_table):
            raise ValueError(f"{db_table!r} is not a plain table name")
        return db_table

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    @contextmanager
    def _connection(self, name: str) -> Iterator:
        """Open a connection using the same factory as Spark's JDBC data source."""
        connection_factory = self._dialect().createConnectionFactory(
            self._jdbc_options(name)
        )
        with closing(connection_factory.apply(-1)) as connection:
            yield connection

    def _jdbc_options(self, name: str):
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": name}
        )
        return self._jdbc().JdbcOptionsInWrite(options)

    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.location.url
        )
