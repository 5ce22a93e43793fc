"""Write web pages to WARC archives, deduplicating identical payloads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.llm.rows import text_or_empty
from ledgerlace.llm.warc_records import format_record
from ledgerlace.plans.skew import skew_join
from ledgerlace.sources.filesystem import SharedPath, staged_folder

PAGE_ID_FIELD = "WARC-Page-ID"
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``pages (page_id, url, html)``, one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id gets a ``response`` record and the others get a ``revisit`` that references it. Smaller payloads
    are always written as responses. Null ids sort last, ties are broken by URL, and exact duplicate
    rows produce duplicate records. Null html becomes an empty payload, and a null URL becomes
    ``about:blank``.

    An archive becomes visible only once complete, and a retried task overwrites it. Empty input
    produces no archives. ``folder`` must not already contain archives.
    """
    spark = pages.sparkSession
    if SharedPath(spark, folder).glob("*.warc*"):
        raise FileExistsError(f"{folder} already holds archives.")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc.gz" if compressed else ".warc"

    with staged_folder(spark, folder) as target:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            captures = (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            )
            if (first_capture := next(captures, None)) is None:
                return
            file_name = f"pages-{TaskContext.get().partitionId():06d}{suffix}"
            with target.create(file_name) as archive:
                for capture in chain([first_capture], captures):
                    archive.write(
                        format_record(*_build_record(capture, warc_date), compressed)
                    )
            yield pa.record_batch({"file_name": [file_name]})

        output_files = _prepare_captures(pages, min_revisit_bytes).mapInArrow(
            write_partition, "file_name string"
        )
        output_files.write.format("noop").mode("append").save()


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``(page, digest, n_bytes)`` with the ``payload`` or, for revisits, the ``original`` page."""
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url").alias(
            "page"
        ),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )
    by_digest = captures.filter(f"n_bytes >= {min_revisit_bytes}").groupBy("digest")
    originals = by_digest.agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    ).filter("n > 1")
    return skew_join(captures, originals, "digest", "left").selectExpr(
        "page",
        "digest",
        "n_bytes",
        "if(original <> page, NULL, payload) AS payload",
        "if(original <> page, original, NULL) AS original",
    )


def _build_record(capture: dict, warc_date: str) -> tuple[dict[str, object], bytes]:
    page = capture["page"]
    original = capture["original"]
    digest = capture["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = warc_date
    return fields, _HTTP_HEADER % capture["n_bytes"] + (capture["payload"] or b"")


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference its response without task coordination."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], digest))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URL_PUNCTUATION)
