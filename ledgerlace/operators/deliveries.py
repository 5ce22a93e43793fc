"""Delivered block files: which are usable, which is the latest, and which are missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace import schemas
from ledgerlace.errors import InvalidBlockFileError
from ledgerlace.functions import documents
from ledgerlace.plans.skew import first_per_group, skew_join

GOOD = "good"

# Gaps are looked for within stretches of this many heights, and then between the stretches.
HEIGHTS_PER_BUCKET = 65_536


def parse_deliveries(
    deliveries: DataFrame, fields: Sequence[str] = schemas.LEDGER_FIELDS
) -> DataFrame:
    """Judge and parse each delivery ``(delivery_id, file_name, body)``.

    Adds ``status``: 'empty', 'malformed' (not one JSON object that fits the declared schema),
    'no_height' or 'good'. A good delivery gets ``block``, with the dotted ``fields``, in place of
    its ``body``. The whole document is checked, whichever fields are kept.
    """
    is_good = F.col("status") == GOOD
    block = documents.cast_parsed_value(
        documents.unwrap_document(F.col("parsed")),
        schemas.prune_schema(schemas.BLOCK, ("height", *fields)),
    )
    return _with_parse_status(deliveries).select(
        "delivery_id",
        "file_name",
        "status",
        F.when(~is_good, F.col("body")).alias("body"),
        F.when(is_good, block).alias("block"),
    )


def parse_blocks_strict(deliveries: DataFrame) -> DataFrame:
    """Each delivery's ``file_name`` and all declared fields. Reading one that is not good fails."""
    complaint = F.format_string("%s was rejected as %s.", "file_name", "status")
    checked = _with_parse_status(deliveries).filter(
        F.assert_true(F.col("status") == GOOD, complaint).isNull()
    )
    block = documents.to_typed_document(F.col("parsed"), schemas.BLOCK)
    return checked.select("file_name", F.inline(F.array(block)))


def _with_parse_status(deliveries: DataFrame) -> DataFrame:
    """The deliveries with their ``parsed`` envelope and their ``status``."""
    # Coming from a generator, the parsed document is not parsed again for each later filter.
    parsed_once = F.explode(
        F.array(documents.parse_enveloped(F.col("body"), schemas.BLOCK_DOCUMENT))
    )
    parsed = F.col("parsed")
    status = (
        F.when(F.expr(r"body IS NULL OR btrim(body, ' \t\r\n') = ''"), "empty")
        .when(~documents.is_valid_document(parsed, schemas.BLOCK_DOCUMENT), "malformed")
        .when(documents.unwrap_document(parsed)["height"].isNull(), "no_height")
        .otherwise(GOOD)
    )
    rows = deliveries.select(
        "delivery_id", "file_name", "body", parsed_once.alias("parsed")
    )
    return rows.withColumn("status", F.explode(F.array(status)))


def get_valid_blocks(parsed: DataFrame) -> DataFrame:
    """The block of every good delivery, with its ``delivery_id``."""
    return parsed.filter(F.col("status") == GOOD).select("delivery_id", "block.*")


def get_latest_blocks(parsed: DataFrame) -> DataFrame:
    """For each height, the block of the last good delivery. A broken one replaces nothing."""
    return first_per_group(
        get_valid_blocks(parsed), ["height"], F.desc("delivery_id"), "hash"
    )


def get_rejected_deliveries(parsed: DataFrame) -> DataFrame:
    """The deliveries that are not good, with the reason as ``status`` and their ``body``."""
    return parsed.filter(F.col("status") != GOOD).drop("block")


def require_all_valid(parsed: DataFrame) -> None:
    """Raise if any delivery was rejected."""
    bad = get_rejected_deliveries(parsed).select("file_name", "status").first()
    if bad:
        raise InvalidBlockFileError(f"{bad.file_name} was rejected as {bad.status}.")


def get_delivery_statuses(parsed: DataFrame) -> DataFrame:
    """``(delivery_id, file_name, status, height)``; good ones are 'current' or 'superseded'."""
    rows = parsed.select("delivery_id", "file_name", "status", "block.height")
    good = rows.filter(F.col("status") == GOOD)
    last = good.groupBy("height").agg(F.max("delivery_id").alias("last_id"))
    judged = skew_join(good, last, "height").selectExpr(
        "delivery_id",
        "file_name",
        "if(delivery_id = last_id, 'current', 'superseded')",
        "height",
    )
    return rows.filter(F.col("status") != GOOD).union(judged)


def find_height_gaps(blocks: DataFrame) -> DataFrame:
    """``(gap_start, gap_end, n_missing)`` for each run of heights absent between present ones."""
    heights = blocks.select("height").distinct()
    heights = heights.withColumn("stretch", F.expr(f"height div {HEIGHTS_PER_BUCKET}"))
    in_stretch = Window.partitionBy("stretch").orderBy("height")
    inside = heights.select("height", F.lead("height").over(in_stretch).alias("next"))

    stretches = heights.groupBy("stretch").agg(
        F.min("height").alias("lowest"), F.max("height").alias("height")
    )
    between = stretches.select(
        "height", F.lead("lowest").over(Window.orderBy("stretch"))
    )
    return (
        inside.union(between)
        .filter("next - 1 > height")
        .selectExpr(
            "height + 1 AS gap_start",
            "next - 1 AS gap_end",
            "next - height - 1 AS n_missing",
        )
    )
