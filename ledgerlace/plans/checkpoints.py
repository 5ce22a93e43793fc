"""Truncate lineage by writing intermediate tables to the cluster's shared checkpoint folder.

A written table survives the loss of any executor. It is Parquet rather than an RDD checkpoint, so
that later steps prune its columns and plan joins from its actual size, not from an estimate that
grows with every iteration.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace.sources.filesystem import SharedPath

# Small row groups let many tasks read a single task's output file in parallel.
ROW_GROUP_BYTES = 16 * 1024**2

# Distinguishes this process's scratch folder from others in the shared checkpoint folder.
_PROCESS_ID = uuid.uuid4().hex
_scratch_folders: set[str] = set()
_tables_in_scope: ContextVar[list[SharedPath]] = ContextVar("tables_in_scope")


@dataclass(frozen=True)
class Checkpoint:
    """A materialized intermediate table with its row count and aggregate metrics."""

    rows: DataFrame
    count: int
    measured: dict[str, Any]
    _folder: SharedPath

    def release(self) -> None:
        """Delete the table's files. Call this only when no pending query reads ``rows``."""
        self._folder.remove()


def checkpoint(
    rows: DataFrame, *measures: Column, root: str | None = None
) -> Checkpoint:
    """Write ``rows`` once, then compute the row count and the named aggregates in ``measures``."""
    folder = _new_table_folder(rows.sparkSession, root)
    materialized = _write(rows, folder)
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session unserializable,
    # which breaks MLlib's binary classifiers.
    metrics = materialized.agg(F.expr("count(*) AS n_rows"), *measures).first().asDict()
    return Checkpoint(materialized, metrics["n_rows"], metrics, folder)


def materialize(
    rows: DataFrame, root: str | None = None, read_in: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` once and return them as a plain scan, for plans that use them repeatedly.

    If given, ``read_in`` is another session of this application in which to read the table back.
    """
    return _write(rows, _new_table_folder(read_in or rows.sparkSession, root))


def materialize_with_settings(
    settings: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
) -> DataFrame:
    """Materialize ``transform(rows)`` in an isolated session, so ``settings`` do not affect the caller's."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_spark = spark.newSession()
    for key, value in {
        **dict(spark.conf.getAll.items() - isolated_spark.conf.getAll.items()),
        **settings,
    }.items():
        if isolated_spark.conf.isModifiable(key) or not key.startswith("spark."):
            isolated_spark.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return materialize(
            transform(isolated_spark.table(f"global_temp.{view_name}")), read_in=spark
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def checkpoint_scope() -> Iterator[None]:
    """On exit, delete every intermediate table written in this block. No later query may read them."""
    table_folders: list[SharedPath] = []
    token = _tables_in_scope.set(table_folders)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for folder in table_folders:
            folder.remove()


def checkpoint_step(build: Callable[[], DataFrame]) -> Checkpoint:
    """Checkpoint the result of ``build`` and delete the intermediate tables it wrote."""
    with checkpoint_scope():
        result = checkpoint(build())
        _tables_in_scope.get().remove(result._folder)
    _tables_in_scope.get([]).append(result._folder)
    return result


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlace-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return posixpath.join(
        checkpoint_root(spark), f"ledgerlace-{purpose}-{uuid.uuid4().hex}"
    )


def _new_table_folder(spark: SparkSession, root: str | None) -> SharedPath:
    """Return a unique path in this process's scratch folder, which is deleted when the process exits."""
    scratch = (
        SharedPath(spark, root or checkpoint_root(spark))
        / f"ledgerlace-scratch-{_PROCESS_ID}"
    )
    if scratch.path not in _scratch_folders:
        scratch.make_temporary_folder()
        _scratch_folders.add(scratch.path)
    folder = scratch / uuid.uuid4().hex
    _tables_in_scope.get([]).append(folder)
    return folder


def _write(rows: DataFrame, folder: SharedPath) -> DataFrame:
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
