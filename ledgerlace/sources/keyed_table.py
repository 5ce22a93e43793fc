"""Atomic, idempotent upserts and deletes on plain Parquet."""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlace.plans.buckets import BUCKET, bucket_by_key, build_bucket_filter
from ledgerlace.plans.checkpoints import ROW_GROUP_BYTES
from ledgerlace.plans.skew import skew_join, union_all
from ledgerlace.schemas import BOOLEAN, LONG, nullable_struct
from ledgerlace.sources.filesystem import SUCCESS_MARKER_OPTIONS, SharedPath

# Maximum number of commits to merge on read.
MAX_LAYERS = 16

_METADATA_SCHEMA = nullable_struct(_deleted=BOOLEAN, _version=LONG, **{BUCKET: LONG})
_WRITE_OPTIONS = {"parquet.block.size": ROW_GROUP_BYTES, **SUCCESS_MARKER_OPTIONS}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).filter("false").select(*null_columns)


class _Commit(NamedTuple):
    """A commit folder holding the net changes of versions ``since`` through ``version``."""

    version: int
    since: int
    path: str


class KeyedTable:
    """A merge-on-read table in which each commit replaces all rows for the keys it contains.

    A commit writes only its own rows to a new folder, which becomes visible once Spark writes the
    success marker. When there are too many commits, the recent ones are compacted. An older,
    larger commit is rewritten only once the subsequent changes reach its size.

    If ``lookup`` lists some or all of the key columns, rows are bucketed by those columns and key
    lookups scan only the matching buckets. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        lookup: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.lookup = list(lookup)
        self._folder = SharedPath(spark, path)
        self._own_folders: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open a table for reading, inferring its schema and key from its files. Requires at least one commit."""
        stored_schema = spark.read.parquet(
            max(_list_commits(SharedPath(spark, path))).path
        ).schema
        data_schema = StructType(
            [
                field
                for field in stored_schema
                if field.name not in _METADATA_SCHEMA.names
            ]
        )
        return cls(spark, path, data_schema, stored_schema["_version"].metadata["key"])

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table with a completed commit exists at ``path``."""
        return bool(_list_commits(SharedPath(spark, path)))

    def latest_version(self) -> int:
        """Return the version of the latest completed commit, or -1 if there is none."""
        return max(
            (commit.version for commit in _list_commits(self._folder)), default=-1
        )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        If ``keys`` is given, return only rows that match it on the lookup columns. It is evaluated twice.
        """
        layers = self._layers(before)
        if not layers:
            return create_empty_df(self.spark, self.schema)
        return (
            self._overlay(layers, keys)
            .filter("NOT _deleted")
            .select(*self.schema.names)
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Deduplicate ``df`` by key and exclude keys in the snapshot preceding version ``before``."""
        existing_keys_df = self.read(before, df).select(self._packed(self.key))
        deduplicated_df = df.dropDuplicates(self.key).select(
            "*", self._packed(self.key)
        )
        return deduplicated_df.join(existing_keys_df, "_key", "left_anti").drop("_key")

    def with_increments(
        self,
        increments_df: DataFrame,
        before: int,
        **aggregates: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate ``increments_df`` with the existing rows by key, summing columns not in ``aggregates``."""
        combined_df = self.read(before, increments_df).unionByName(
            increments_df.select(*self.schema.names)
        )
        measures = [name for name in self.schema.names if name not in self.key]
        return combined_df.groupBy(*self.key).agg(
            *(aggregates.get(n, F.sum)(n).alias(n) for n in measures)
        )

    def commit(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete any other keys listed in ``cleared``.

        Versions that are already committed are skipped, so replaying a batch is idempotent.
        """
        layers = self._layers()
        if layers and version <= layers[-1].version:
            return
        change_dfs = [
            df.select(*self.schema.names).withColumn("_deleted", F.lit(False))
        ]
        if layers and cleared is not None:
            change_dfs.append(
                cleared.select(*self.key).withColumn("_deleted", F.lit(True))
            )
        self._write(version, version, union_all(change_dfs))
        if len(layers) >= MAX_LAYERS:
            self._merge_recent()

    def superseded_folders(self) -> list[str]:
        """List the commit folders no longer needed for reads or for replaying the latest commit."""
        active_commits = {*self._layers(), *self._layers(before=self.latest_version())}
        return [
            commit.path
            for commit in sorted(_list_commits(self._folder))
            if commit not in active_commits
        ]

    def _layers(self, before: int | None = None) -> list[_Commit]:
        """Return the fewest commits that cover all versions preceding ``before``, oldest first."""
        layers: list[_Commit] = []
        for commit in sorted(
            _list_commits(self._folder), key=lambda c: (-c.version, c.since)
        ):
            if before is None or commit.version < before:
                layers.insert(0, commit)
                before = commit.since
        return layers

    def _overlay(
        self, layers: list[_Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest layer that contains it."""
        reader = self.spark.read.schema(StructType([*self.schema, *_METADATA_SCHEMA]))
        paths = [layer.path for layer in layers]
        scans = [
            reader.parquet(*path_group)
            for path_group in (paths[:1], paths[1:])
            if path_group
        ]
        if keys is not None:
            keys = keys.select(
                *(F.col(name).cast(self.schema[name].dataType) for name in self.lookup)
            )
            bucket_filter = build_bucket_filter(keys)
            lookup_keys_df = keys.select(self._packed(self.lookup)).distinct()
            pruned_scans = (
                scan.filter(bucket_filter).select("*", self._packed(self.lookup))
                for scan in scans
            )
            scans = [
                skew_join(scan, lookup_keys_df, "_key", "left_semi").drop("_key")
                for scan in pruned_scans
            ]
        if len(scans) == 1:
            return scans[0]
        base_df, changes_df = (
            scan.select("*", self._packed(self.key)) for scan in scans
        )
        latest_versions_df = changes_df.groupBy("_key").agg(
            F.max("_version").alias("_version")
        )
        unchanged_df = skew_join(base_df, latest_versions_df, "_key", "left_anti")
        return unchanged_df.unionByName(
            skew_join(changes_df, latest_versions_df, ["_key", "_version"], "left_semi")
        )

    def _merge_recent(self) -> None:
        # Clean up after earlier compactions. Folders from other runs are only listed, never deleted.
        for path in self.superseded_folders():
            if posixpath.basename(path) in self._own_folders:
                SharedPath(self.spark, path).remove()
        layers = self._layers()
        sizes = [SharedPath(self.spark, layer.path).size() for layer in layers]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged_df = self._overlay(layers[start:]).select(*self.schema.names, "_deleted")
        compacted_df = merged_df if start else merged_df.filter("NOT _deleted")
        self._write(layers[-1].version, layers[start].since, compacted_df)

    def _write(self, version: int, start_version: int, df: DataFrame) -> None:
        folder_name = f"{version:012d}-{start_version:012d}-{uuid.uuid4().hex}"
        self._own_folders.add(folder_name)
        versioned_df = df.select(
            "*",
            F.lit(version).cast("long").alias("_version", metadata={"key": self.key}),
        )
        output_df = (
            bucket_by_key(versioned_df, self.lookup) if self.lookup else versioned_df
        )
        output_df.write.options(**_WRITE_OPTIONS).parquet(
            (self._folder / folder_name).path
        )

    @staticmethod
    def _packed(columns: list[str]) -> Column:
        # Wrapping the key columns in a struct makes equality null-safe.
        return F.struct(*columns).alias("_key")


def _list_commits(folder: SharedPath) -> list[_Commit]:
    paths = map(posixpath.dirname, folder.glob("*-*-*/_SUCCESS"))
    return [
        _Commit(*map(int, posixpath.basename(path).split("-")[:2]), path)
        for path in paths
    ]
