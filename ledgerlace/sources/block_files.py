"""Read and write folders of block files, with one JSON document per file.

A folder is populated either by a node or from a delivery log. In the latter case, each delivery
lands as one file named only by its id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace import schemas
from ledgerlace.operators.deliveries import parse_blocks_strict
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.sources.filesystem import (
    SharedPath,
    list_empty_files,
    write_named_files,
)

LANDING_FOLDER = "deliveries"
# Columns that uniquely identify a version of a file.
FILE_KEY = ("delivery_id", "file_name")

_LANDED_NAME = r"^delivery_(-?\d+)\.json$"
_MODIFIED = "_metadata.file_modification_time"


def export_blocks(blocks: DataFrame, folder: str) -> None:
    """Write each block as ``block<height>.json``, using the node's field name casing."""
    document = F.struct(*schemas.BLOCK.names).cast(schemas.BLOCK_DOCUMENT)
    files = blocks.select(
        F.format_string("block%d.json", "height").alias("file_name"),
        F.to_json(document).alias("body"),
    )
    write_named_files(files, folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, n_bytes)`` for each non-empty file in ``folder``, without reading contents."""
    files = spark.read.format("binaryFile").load(folder)
    return files.selectExpr("_metadata.file_name", "length AS n_bytes")


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the blocks in ``folder`` with the declared schema, adding their ``file_name``.

    Fails on any file that ingestion would reject, including empty files.
    """
    return parse_blocks_strict(
        read_deliveries(spark, folder).unionByName(read_empty_deliveries(spark, folder))
    )


def land_deliveries(delivery_log: DataFrame, folder: str) -> None:
    """Write each row of ``delivery_log (delivery_id, body)`` to a separate file.

    Deliveries that have already landed are skipped. A null or empty body is written as a newline,
    since Spark's readers ignore empty files.
    """
    files = delivery_log.select(
        F.format_string("delivery_%d.json", "delivery_id").alias("file_name"),
        F.when(F.col("body") != "", F.col("body")).otherwise("\n").alias("body"),
    )
    if SharedPath(files.sparkSession, folder).exists():
        files = files.join(
            list_files(files.sparkSession, folder), "file_name", "left_anti"
        )
    write_named_files(files, folder)


def with_logged_names(
    deliveries: DataFrame, delivery_log: DataFrame | None
) -> DataFrame:
    """Restore each landed delivery's original ``file_name`` from ``delivery_log``, if provided."""
    if delivery_log is None:
        return deliveries
    file_names = delivery_log.groupBy("delivery_id").agg(
        F.min("file_name").alias("file_name")
    )
    return (
        deliveries.drop("file_name")
        .join(file_names, "delivery_id", "left")
        .select(*deliveries.columns)
    )


def read_deliveries(
    spark: SparkSession, folder: str, skipped: DataFrame | None = None
) -> DataFrame:
    """Read the non-empty files in ``folder`` as ``(delivery_id, file_name, body)``.

    If a file name has no delivery id, the modification time is used instead, so the later of two
    files for a height still takes precedence. Files in ``skipped (delivery_id, file_name)`` are
    excluded, and are never opened if they are older than all remaining files.
    """
    raw_files = spark.read.text(folder, wholetext=True)
    if skipped is None:
        return _as_deliveries(raw_files)
    listing = materialize(
        spark.read.format("binaryFile").load(folder).select(*_file_key(), _MODIFIED)
    )
    mtime = F.col("file_modification_time")
    cutoff_micros = (
        listing.join(skipped, [*FILE_KEY], "left_anti")
        .agg(F.unix_micros(F.min(mtime)))
        .first()[0]
    )
    cutoff = F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
    recent_skipped = materialize(
        listing.filter(mtime >= cutoff).join(skipped, [*FILE_KEY], "left_semi")
    )
    return _as_deliveries(raw_files.filter(F.col(_MODIFIED) >= cutoff)).join(
        recent_skipped, [*FILE_KEY], "left_anti"
    )


def read_empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-byte files as deliveries. Failed downloads produce these; landing never does."""
    return list_empty_files(spark, folder).selectExpr(
        "modified AS delivery_id", "name AS file_name", "'' AS body"
    )


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Read existing and new files in ``folder`` as a stream; see :func:`read_deliveries`."""
    # By default, Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _as_deliveries(reader.text(folder, wholetext=True))


def _as_deliveries(raw_files: DataFrame) -> DataFrame:
    return raw_files.select(*_file_key(), F.col("value").alias("body"))


def _file_key() -> tuple[Column, Column]:
    file_name = F.col("_metadata.file_name")
    parsed_id = F.regexp_extract(file_name, _LANDED_NAME, 1).try_cast("long")
    return F.coalesce(parsed_id, F.unix_micros(_MODIFIED)).alias(
        "delivery_id"
    ), file_name.alias("file_name")
