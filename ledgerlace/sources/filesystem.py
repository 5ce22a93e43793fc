"""File system operations not provided by the DataFrame reader and writer."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

WRITE_BUFFER_BYTES = 1024**2
REPLACED_FOLDER = "replaced"
# Force Spark to write the _SUCCESS marker, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        file_system, path = (self / pattern)._hadoop()
        return sorted(
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def mean_file_size(self) -> float:
        """Return the mean size in bytes of the files under this folder, or 0 if there are none."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return 0
        summary = file_system.getContentSummary(path)
        return summary.getLength() / max(summary.getFileCount(), 1)

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        file_system, path = self._hadoop()
        file_system.createNewFile(path)

    def make_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on exit. Do nothing if it already exists."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete this folder recursively. Use only on temporary folders the caller created in this run."""
        file_system, path = self._hadoop()
        file_system.delete(path, True)

    @contextmanager
    def replacement(self, subfolder: str | None = None) -> Iterator[str]:
        """Yield a staging path that replaces this folder when the context exits successfully.

        If ``subfolder`` is given, only that subfolder is replaced. Files are staged next to this
        folder, never inside it, and the old contents are backed up in the sibling folder ``replaced``.
        """
        target = self / subfolder if subfolder else self
        parent, name = posixpath.split(self.path.rstrip("/"))
        suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        parent_path = SharedPath(self.spark, parent)
        staging_path = parent_path / f"{name}.unfinished-{suffix}"
        backup_path = parent_path / REPLACED_FOLDER / f"{name}-{suffix}"
        try:
            yield staging_path.path
            if target.exists():
                target._move_to(backup_path)
            staging_path._move_to(target)
        except BaseException:
            if backup_path.exists() and not target.exists():
                backup_path._move_to(target)
            staging_path.remove()
            raise

    def absolute_uri(self) -> str:
        """Return an absolute URI that Arrow file systems accept, including on executors."""
        file_system, path = self._hadoop()
        uri = file_system.makeQualified(path).toUri()
        scheme = "s3" if uri.getScheme() in ("s3a", "s3n") else uri.getScheme()
        return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def _move_to(self, target: "SharedPath") -> None:
        (file_system, path), (_, destination) = self._hadoop(), target._hadoop()
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path, destination):
            raise OSError(f"{self.path} could not be moved to {target.path}.")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class StagedFolder:
    """An output folder where tasks write files with custom names through an Arrow file system."""

    file_system: fs.FileSystem
    root: str
    staging: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a staging file that is moved to ``name`` on success, overwriting any existing file."""
        if posixpath.basename(name) != name:
            raise ValueError(f"{name!r} is not a plain file name")
        staging_path = f"{self.staging}/{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(
            staging_path, None, WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        self.file_system.move(staging_path, f"{self.root}/{name}")


@contextmanager
def staged_folder(spark: SparkSession, folder: str) -> Iterator[StagedFolder]:
    """Open ``folder`` for tasks to write to. Files are staged next to it, never inside it."""
    file_system, root = fs.FileSystem.from_uri(SharedPath(spark, folder).absolute_uri())
    parent, name = posixpath.split(root)
    staging_path = posixpath.join(parent, f".{name}-{uuid.uuid4().hex}")
    file_system.create_dir(root)
    file_system.create_dir(staging_path)
    try:
        yield StagedFolder(file_system, root, staging_path)
    finally:
        file_system.delete_dir(staging_path)


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``(file_name, body)`` row to a file of that name from the executors.

    Readers never see a partial file, and a task retry or rerun overwrites the entire file.
    """
    with staged_folder(files_df.sparkSession, folder) as target:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                    with target.create(name) as stream:
                        stream.write(body.as_buffer())
                yield batch.select(["file_name"])

        written_df = files_df.select("file_name", "body").mapInArrow(
            write_partition, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(name, modified)`` for the non-hidden, zero-byte files in ``folder``.

    ``modified`` is in microseconds. Spark's readers skip empty files, so a task lists them directly.
    """
    file_system, root = fs.FileSystem.from_uri(SharedPath(spark, folder).absolute_uri())
    schema = pa.schema({"name": pa.string(), "modified": pa.int64()})

    def list_empty(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_files = [
            {"name": entry.base_name, "modified": entry.mtime_ns // 1_000}
            for entry in file_system.get_file_info(fs.FileSelector(root))
            if entry.is_file
            and entry.size == 0
            and not entry.base_name.startswith((".", "_"))
        ]
        yield pa.RecordBatch.from_pylist(empty_files, schema)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_empty, "name string, modified long"
    )
