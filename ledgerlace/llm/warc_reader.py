"""Read WARC archives in parallel byte ranges, ignoring records embedded in payloads.

A task that starts in the middle of an archive cannot distinguish a record from a payload that looks
like one, so reading takes three steps:

1. Each task finds the candidate records in its range and the offset of each one's successor, then
   follows those pointers to the first offset beyond the range.
2. Pointer jumping from the start of each file identifies the candidate at which the real record
   chain enters each range. The number of joins is logarithmic in the number of ranges per file.
3. Each range is read from its entry offset. Unreachable candidates are never returned.
"""

import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlace.errors import LedgerError
from ledgerlace.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    read_record,
    find_record_end,
)
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.sources.filesystem import SharedPath

RANGE_BYTES = 4 * 1024**2
RANGES_PER_TASK = 32
READ_BUFFER_BYTES = 1024**2

RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_LINKS_SCHEMA = "file_name string, offset long, exit long"
# Spark returns URL-encoded file names.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


class CorruptArchiveError(LedgerError):
    """Raised when an archive's chain of valid records ends before the end of the file."""


def read_warc(
    spark: SparkSession,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` records as ``(file_name, offset, fields, payload)``.

    ``fields`` maps lower-case header names to their values, and ``payload`` is the content block
    without any HTTP header. A record may span any number of ranges. An empty file or folder yields
    no records. A corrupt archive raises :class:`CorruptArchiveError` unless ``strict`` is False, in
    which case the records before the corruption are returned.
    """
    reader = _ArchiveReader(
        *fs.FileSystem.from_uri(SharedPath(spark, folder).absolute_uri())
    )
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    n_ranges = F.ceil(F.col("size") / range_bytes)
    files = checkpoint(
        listing.selectExpr(f"{_FILE_NAME_EXPR} AS file_name", "length AS size"),
        F.sum(n_ranges).alias("all_ranges"),
        F.max(n_ranges).alias("most_ranges"),
    )
    total_ranges = files.measured["all_ranges"] or 1
    n_partitions = max(
        min(total_ranges, spark.sparkContext.defaultParallelism),
        total_ranges // RANGES_PER_TASK,
    )
    stop_expr = f"least(size, (offset div {range_bytes} + 1) * {range_bytes}) AS stop"

    ranges = files.rows.selectExpr(
        "*", f"explode(sequence(0, size - 1, {range_bytes})) AS offset"
    )
    ranges = ranges.selectExpr("*", stop_expr).repartition(
        n_partitions, "file_name", "offset"
    )
    links = materialize(ranges.mapInArrow(reader.link_candidates, _LINKS_SCHEMA))
    entry_offsets = _find_reachable_offsets(
        files.rows, links, files.measured["most_ranges"] or 1
    )
    if strict:
        _require_complete_archives(entry_offsets)
    chains = entry_offsets.join(links, ["file_name", "offset"]).repartition(
        n_partitions, "file_name", "offset"
    )
    return chains.mapInArrow(reader.read_chains, from_arrow_schema(RECORDS_SCHEMA))


def _find_reachable_offsets(
    files: DataFrame, links: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return ``(file_name, size, offset)`` for each file's start and every exit reachable via ``links``.

    After k iterations, the first 2^k offsets are known and the next jump spans 2^k links.
    """
    join_keys = ["file_name", "offset"]
    starts = files.withColumn("offset", F.lit(0).cast("long"))
    targets = links.selectExpr("file_name", "exit AS offset").unionByName(
        starts.select(*join_keys)
    )
    reached = starts
    jumps = materialize(links.join(targets, join_keys, "left_semi"))
    n_iterations = math.ceil(math.log2(max_chain_length + 1))
    for iteration in range(n_iterations):
        if iteration:
            next_jumps = jumps.selectExpr(
                "file_name", "offset AS exit", "exit AS beyond"
            )
            doubled_jumps = jumps.join(next_jumps, ["file_name", "exit"]).selectExpr(
                *join_keys, "beyond AS exit"
            )
            jumps = materialize(doubled_jumps)
        newly_reached = reached.join(jumps, join_keys).selectExpr(
            "file_name", "size", "exit AS offset"
        )
        reached = materialize(reached.unionByName(newly_reached))
    return reached


def _require_complete_archives(entry_offsets: DataFrame) -> None:
    end_offsets = entry_offsets.groupBy("file_name", "size").agg(
        F.max("offset").alias("end")
    )
    if corrupt_file := end_offsets.where("end <> size").first():
        raise CorruptArchiveError(
            f"{corrupt_file.file_name} has no whole record at byte {corrupt_file.end}."
        )


class _ArchiveReader:
    """Executor-side reader for the archives in one folder."""

    def __init__(self, file_system: fs.FileSystem, root: str):
        self._file_system, self._root = file_system, root

    def link_candidates(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each candidate record with the ``exit`` offset where its chain leaves the range or breaks."""
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_name, start, length = (
                split["file_name"],
                split["offset"],
                split["stop"] - split["offset"],
            )
            compressed = file_name.endswith(".gz")
            magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
            with self._open(file_name, start) as file:
                matches = re.finditer(
                    re.escape(magic), file.read(length + len(magic) - 1)
                )
                offsets = [start + match.start() for match in matches]
                end_offsets = [
                    find_record_end(file, offset, split["size"], compressed)
                    for offset in offsets
                ]
            if candidates := [
                (offset, end) for offset, end in zip(offsets, end_offsets) if end
            ]:
                offsets, successors = np.array(candidates).T
                links = [
                    [file_name] * len(offsets),
                    offsets,
                    _find_exit_offsets(offsets, successors),
                ]
                yield pa.record_batch(links, ["file_name", "offset", "exit"])

    def read_chains(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the records from each verified ``offset`` up to its ``exit``."""
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_name, records = split["file_name"], []
            with self._open(file_name, split["offset"]) as file:
                buffered_bytes = 0
                while (offset := file.tell()) < split["exit"]:
                    record = read_record(file, file_name.endswith(".gz"))
                    records.append((file_name, offset, record.fields, record.payload))
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= RANGE_BYTES or file.tell() >= split["exit"]:
                        yield pa.record_batch(list(zip(*records)), RECORDS_SCHEMA)
                        records, buffered_bytes = [], 0

    def _open(self, file_name: str, offset: int) -> BinaryIO:
        file = io.BufferedReader(
            self._file_system.open_input_file(f"{self._root}/{file_name}"),
            READ_BUFFER_BYTES,
        )
        file.seek(offset)
        return file


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each offset's chain to its first successor not in ``offsets``, which must be ascending."""
    successor_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[successor_idx] == successors, successor_idx, np.arange(len(offsets))
    )
    while not np.array_equal(next_idx := last_idx[last_idx], last_idx):
        last_idx = next_idx
    return successors[last_idx]
