"""Test WARC write/read round trips. The forged and corrupt records are synthetic test data."""

import gzip
import io
import random

import duckdb
import pytest

from ledgerlace.llm import jobs, statements
from ledgerlace.llm.warc_reader import CorruptArchiveError, read_warc
from ledgerlace.llm.warc_records import format_record, find_record_end
from ledgerlace.llm.warc_writer import write_warc
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import create_df, sort_rows, rows

PAGES_SCHEMA = "page_id long, url string, html string"
FORGED_RECORD = format_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"forged", compressed=False
)


@pytest.mark.parametrize("compressed", [False, True])
def test_pages_round_trip(spark, tmp_path, compressed):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5_000),
        FORGED_RECORD.decode() * 20,
        FORGED_RECORD.decode()[:-4],
        "WARC/1.1\r\n" * 500,
    ]
    pages = [
        (n, "http://a.example/é x\r\nWARC-Page-ID: 666", text)
        for n, text in enumerate(texts)
    ]
    write_warc(
        create_df(spark, pages, PAGES_SCHEMA).repartition(2), str(tmp_path), compressed
    )
    records_df = read_warc(spark, str(tmp_path), range_bytes=700)
    select_exprs = (
        "bigint(fields['warc-page-id'])",
        "fields['warc-target-uri']",
        "payload",
    )
    encoded_url = "http://a.example/%C3%A9%20x%0D%0AWARC-Page-ID:%20666"
    assert rows(records_df.selectExpr(*select_exprs)) == [
        (n, encoded_url, (text or "").encode()) for n, _, text in pages
    ]
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, pages, PAGES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("range_bytes", [37, 1_000_000])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    noise = random.Random(0).randbytes(300)
    blocks = [
        FORGED_RECORD * 3,
        noise + gzip.compress(FORGED_RECORD) * 3,
        b"",
        FORGED_RECORD[:-4],
        noise,
    ]
    uncompressed = [
        format_record({"WARC-Type": "resource"}, block, compressed=False)
        for block in blocks
    ]
    # Compression level 0 stores its input verbatim, so the forged gzip members stay visible in the file.
    archives = {
        "a b+c%.warc": uncompressed,
        "d.warc.gz": [gzip.compress(record, 0) for record in uncompressed],
    }
    expected = []
    for name, records in archives.items():
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (name, len(b"".join(records[:n])), block) for n, block in enumerate(blocks)
        ]
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(FORGED_RECORD)
    assert rows(read_warc(spark, str(tmp_path), range_bytes).drop("fields")) == expected


def test_find_record_end_stops_early_on_header_like_payload():
    payload = b"a: WARC/1.1\r\n" * 100_000
    file = io.BytesIO(payload)
    assert (
        find_record_end(file, payload.index(b"WARC"), len(payload), compressed=False)
        is None
    )
    assert file.tell() < len(payload) / 100


@pytest.mark.parametrize(
    "content, n_whole",
    [
        (FORGED_RECORD * 3 + FORGED_RECORD[:-9] + FORGED_RECORD * 2, 3),
        (b"?" + FORGED_RECORD, 0),
    ],
)
def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path, content, n_whole):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(
        CorruptArchiveError, match=f"a.warc .* byte {n_whole * len(FORGED_RECORD)}"
    ):
        read_warc(spark, str(tmp_path), range_bytes=200)
    assert (
        read_warc(spark, str(tmp_path), range_bytes=200, strict=False).count()
        == n_whole
    )


def test_duplicate_payloads_become_revisit_records(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    above_threshold = "y" * 200
    pages = [
        *((page_id, None, at_threshold) for page_id in (7, 3, 3, None, 9, 9)),
        *((page_id, "u", below_threshold) for page_id in (1, 2)),
        (4, "b", above_threshold),
        (4, "a", above_threshold),
        (5, None, None),
        (6, "u", ""),
    ]
    pages_df = create_df(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS _spread"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert rows(
        jobs.archive_pages(spark, str(tmp_path)).drop("payload_digest")
    ) == sort_rows(
        [
            *[(3, 100, "response", None)] * 2,
            *((page_id, 100, "revisit", 3) for page_id in (7, None, 9, 9)),
            *((page_id, 99, "response", None) for page_id in (1, 2)),
            (4, 200, "response", None),
            (4, 200, "revisit", 4),
            *((page_id, 0, "response", None) for page_id in (5, 6)),
        ]
    )


def test_sample_pages_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
    expected = connection.sql(statements.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert rows(jobs.archive_pages(spark, sample)) == rows(expected)
