"""Tests that streams match batch results regardless of batching, ordering, duplicates and replays."""

import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlace.jobs import streams
from ledgerlace.schemas import TEXT, nullable_struct
from ledgerlace.sources.stores import FolderStore, read_table
from tests.awkward import make_edge_case_tables
from tests.support import (
    block_json,
    create_df,
    make_ledger_tables,
    get_physical_plan,
    rows,
    make_tx,
    make_uploads,
    write_tables,
)

STREAMED_TABLES = {
    "stream_current_blocks": ["block_files"],
    "stream_blocks_to_clusters": ["block_files"],
    "stream_resolve_inputs": ["tx_inputs", "tx_outputs"],
    "stream_address_balances": ["tx_inputs", "tx_outputs"],
    "stream_cluster_updates": ["tx_inputs"],
    "stream_hourly_volume": ["tx_outputs"],
    "stream_watchlist_alerts": ["tx_outputs"],
    "stream_lookup_demand": ["explorer_requests"],
}


def delete_last_commit(target) -> None:
    """Delete the last commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(target.glob("progress/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_duplicates_are_partially_aggregated_before_shuffle(spark, tmp_path):
    seen = FolderStore(spark, str(tmp_path)).keyed_table(
        "seen", nullable_struct(txid=TEXT), ["txid"], ["txid"]
    )
    seen.commit(0, create_df(spark, [("old",), (None,)], "txid string"))
    batch = create_df(
        spark, [("t",)] * 9_999 + [("u",), ("old",), (None,)], "txid string"
    )
    deduplicated = seen.unseen(batch, before=1)
    assert "Arrow" not in get_physical_plan(deduplicated)
    assert re.search(
        r"Exchange .*\n.*HashAggregate.*\n.*Scan", get_physical_plan(deduplicated)
    )
    assert rows(deduplicated) == [("t",), ("u",)]


def test_resolved_input_is_removed_from_pending_inputs(spark, tmp_path):
    target = str(tmp_path / "out")
    source = write_tables(
        tmp_path, **make_ledger_tables(make_tx("s", "f:0 g:0", height=5))
    )
    assert rows(streams.stream_resolve_inputs(spark, source, target)) == []
    write_tables(tmp_path, **make_ledger_tables(make_tx("f", pays=[("A", 7)])))
    assert rows(streams.stream_resolve_inputs(spark, source, target)) == [
        ("s", 0, 5, 7, "A")
    ]
    assert rows(read_table(spark, target, "pending_inputs")) == [("g", 0, "s", 1, 5)]


def test_alerts_are_not_duplicated_when_index_is_missing(spark, tmp_path):
    tables = make_edge_case_tables(seed=2)
    source_dir = tmp_path / "feed"
    target = tmp_path / "out"
    source = write_tables(source_dir, **tables)
    alerts = rows(streams.stream_watchlist_alerts(spark, source, str(target)))
    without_index = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("*.commits")
    )
    write_tables(source_dir, tx_outputs=tables["tx_outputs"])
    assert (
        alerts
        and rows(streams.stream_watchlist_alerts(spark, source, str(without_index)))
        == alerts
    )
    assert FolderStore(spark, str(without_index)).batch_ids("alerts") == [0, 1]


def test_watched_folder_is_ingested_exactly_once_across_restarts(spark, tmp_path):
    folder = tmp_path / "blocks"
    target = str(tmp_path / "out")
    folder.mkdir()
    for height in range(5):
        (folder / f"block{height}.json").write_text(block_json(height, f"t{height}"))
    assert (
        streams.watch_block_folder(spark, str(folder), target, max_files=2).count() == 2
    )

    # Simulate corrupt files.
    (folder / "block5.json").write_text("no answer")
    (folder / "block6.json").touch()
    for max_files in (None, None, 2):
        result = streams.watch_block_folder(spark, str(folder), target, max_files)
        assert rows(result.select("height", "value_sat")) == [
            (h, 5_000_000_000) for h in range(5)
        ]

    stored = spark.read.parquet(f"{target}/typed_txs.parquet").filter("height = 0")
    assert stored.first().vout[0].scriptpubkey.addresses == ["T0"]
    quarantine = spark.read.parquet(f"{target}/typed_txs_quarantine.parquet")
    assert rows(quarantine.select("file_name", "status")) == [
        ("block5.json", "malformed"),
        ("block6.json", "empty"),
    ]


def test_logged_uploads_are_landed_and_ingested_once(spark, tmp_path):
    target = tmp_path / "out"
    source = write_tables(
        tmp_path, block_files=make_uploads(block_json(1, "a"), block_json(2, "b"))
    )
    assert (
        streams.ingest_new_blocks(spark, source, str(target), max_files=1).count() == 1
    )
    mtimes = {
        file: file.stat().st_mtime_ns for file in (target / "deliveries").iterdir()
    }

    write_tables(tmp_path, block_files=make_uploads(block_json(1, "a"), first_id=3))
    result = streams.ingest_new_blocks(spark, source, str(target))
    assert rows(result.select("delivery_id", "txid")) == [(1, "a"), (2, "b"), (3, "a")]
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not list(tmp_path.glob(f"out/progress/*/commits/{batch_id}")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    source = write_tables(
        tmp_path, **make_ledger_tables(make_tx("first", pays="A", time=10))
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_hourly_volume, spark, source, str(tmp_path / "out"), 1
        )
        try:
            wait_for_batch(0)
            write_tables(
                tmp_path,
                **make_ledger_tables(make_tx("late", pays=[(None, 7)], time=5)),
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result()) == [(0, 2, 1007, 1000, 1)]


@pytest.mark.parametrize(
    "limit, value, n_batches",
    [
        ("MAX_FILES_PER_BATCH", 100, 1),
        ("MAX_FILES_PER_BATCH", 3, 2),
        ("BYTES_PER_BATCH", 1, 3),
    ],
)
def test_small_file_backlog_is_batched_up_to_limits(
    spark, tmp_path, monkeypatch, limit, value, n_batches
):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    monkeypatch.setattr(streams, limit, value)
    source = write_tables(
        tmp_path, block_files=make_uploads(*(block_json(n, f"t{n}") for n in range(6)))
    )
    target = str(tmp_path / "target")
    assert streams.ingest_new_blocks(spark, source, target).count() == 6
    assert len(FolderStore(spark, target).batch_ids("typed_txs")) == n_batches
