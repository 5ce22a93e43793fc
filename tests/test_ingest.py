"""Tests for ingesting block files into tables. All corrupt files are synthetic test data."""

import json
from pathlib import Path

import pytest

from ledgerlace import schemas
from ledgerlace.errors import InvalidBlockFileError
from ledgerlace.functions.identifiers import DUPLICATE_TXIDS
from ledgerlace.jobs import chain, clustering, end_to_end, ingest
from ledgerlace.operators.blocks import current_blocks
from ledgerlace.sources import block_files
from ledgerlace.sources.filesystem import staged_folder
from ledgerlace.sources.stores import read_table
from ledgerlace.sources.tables import read_chain
from tests.support import (
    assert_matches_sql,
    block_json,
    create_df,
    sort_rows,
    rows,
    make_uploads,
    write_tables,
)

VALIDATION_CASES = [
    (None, "empty"),
    (" \t\r\n", "empty"),
    ("\f", "malformed"),
    ('{"height": 1', "malformed"),
    ('{"height": 1}}', "malformed"),
    ('{"height": 1}]}', "malformed"),
    ('{"height": 1},', "malformed"),
    ('{"height": 1,}', "malformed"),
    ('{"height": 1} {"height": 2}', "malformed"),
    ('{"height": 1}, {"height": 2}', "malformed"),
    ('[{"height": 1}]', "malformed"),
    ('{"height": 1}],"closed":true}', "malformed"),
    ('{"height": 1}],"x":[1', "malformed"),
    ('{"height": 2}],"documents":[{"height": 1}', "malformed"),
    ("{'height': 1}", "malformed"),
    ('{"height": "1"}', "malformed"),
    ('{"height": 99999999999999999999}', "malformed"),
    ('{"height": 1, "extra": NaN}', "malformed"),
    ('{"height": 1, "difficulty": "NaN"}', "malformed"),
    ('{"height": 1, "tx": {}}', "malformed"),
    ('{"height": 1, "tx": [{"hex": 7}]}', "malformed"),
    ('{"height": 1, "tx": [{"vin": [{"txinwitness": [true]}]}]}', "malformed"),
    ('{"height": 1, "tx": [{"vout": [{"value": "1.5"}]}]}', "malformed"),
    ('{"Height": 1}', "no_height"),
    ('{"error": "busy"}', "no_height"),
    ('{"height": 1, "hash": null, "tx": [null]}', "superseded"),
    ('\n{"height": 1, "difficulty": 3, "extra": {"hash": 7}}\n', "current"),
    ('{"height": 1, "hash"', "malformed"),
]


def test_audit_assigns_status_and_quarantines_invalid_files(spark, tmp_path):
    source = write_tables(
        tmp_path, block_files=make_uploads(*(body for body, _ in VALIDATION_CASES))
    )
    audit = rows(ingest.block_file_audit(spark, source, str(tmp_path)))
    assert [
        (body, row[2]) for (body, _), row in zip(VALIDATION_CASES, audit, strict=True)
    ] == VALIDATION_CASES

    quarantine = spark.read.parquet(str(tmp_path / "quarantine.parquet")).select(
        "body", "status"
    )
    assert rows(quarantine) == sort_rows(
        case for case in VALIDATION_CASES if case[1] not in ("current", "superseded")
    )


def test_flat_encoding_preserves_amount_precision_and_address_order(spark, tmp_path):
    outputs = [
        {"n": 0, "value": 0.29},
        {"n": 1, "value": 1e-8, "scriptPubKey": {"addresses": ["B", None, "A"]}},
        {"n": 2, "value": 20999999.99999999, "scriptPubKey": {"addresses": ["C"]}},
    ]
    inputs = [{"txid": DUPLICATE_TXIDS[0], "vout": 0}, {"txid": "f", "vout": 3}]
    txs = [{"txid": DUPLICATE_TXIDS[0]}, {"txid": "t", "vin": inputs, "vout": outputs}]
    (tmp_path / "block7.json").write_text(json.dumps({"height": 7, "tx": txs}))

    flat_txs = ingest.ingest_block_folder(spark, str(tmp_path)).select(
        "txid", *schemas.LIST_COLUMNS
    )
    amounts = "0.29000000,0.00000001,20999999.99999999"
    assert rows(flat_txs) == [
        (f"{DUPLICATE_TXIDS[0]}-7", "", "", "", "", "", "[]"),
        ("t", "", f"{DUPLICATE_TXIDS[0]},f", "0,3", amounts, "0,1,2", "[, B | A, C]"),
    ]


def test_rerun_adds_only_new_blocks_and_quarantines_invalid_files(spark, tmp_path):
    folder = tmp_path / "blocks"
    target = str(tmp_path / "out")
    folder.mkdir()
    (folder / "block1.json").write_text(block_json(1, "a", "a", hash=None))
    (folder / "block2.json").write_text(block_json(2, "b")[:40])
    (folder / "block3.json").touch()
    with pytest.raises(InvalidBlockFileError):
        ingest.ingest_block_folder(spark, str(folder), target, strict=True)
    assert not Path(target).exists()

    assert ingest.ingest_block_folder(spark, str(folder), target).count() == 2
    quarantine = spark.read.parquet(f"{target}/quarantine.parquet").select(
        "file_name", "status"
    )
    assert rows(quarantine) == [("block2.json", "malformed"), ("block3.json", "empty")]

    (folder / "block2.json").write_text(block_json(2, "b"))
    result = ingest.ingest_block_folder(spark, str(folder), target)
    assert rows(result.select("height", "txid")) == [(1, "a"), (1, "a"), (2, "b")]

    Path(target, "flat_txs.parquet").rename(Path(target, "archived.parquet"))
    assert ingest.ingest_block_folder(spark, str(folder), target).count() == 3


def test_unsafe_file_names_stay_in_landing_folder_and_round_trip(spark, tmp_path):
    names = ["../../x.json", "block1.json.gz", "_hidden", "", "x" * 300]
    delivery_log = [(delivery_id, name, "{}") for delivery_id, name in enumerate(names)]
    folder = tmp_path / "a/b"
    deliveries = create_df(
        spark, delivery_log, "delivery_id long, file_name string, body string"
    )
    block_files.land_deliveries(deliveries, str(folder))
    assert {file.parent for file in tmp_path.rglob("*.json")} == {folder}
    read_back = block_files.read_deliveries(spark, str(folder))
    assert rows(block_files.with_logged_names(read_back, deliveries)) == rows(
        deliveries
    )


def test_quarantine_preserves_original_file_name(spark, tmp_path):
    name = "a folder/é " + "x" * 300
    source = write_tables(
        tmp_path, block_files=[{"delivery_id": 1, "file_name": name, "body": "{"}]
    )
    for _ in range(2):
        ingest.ingest_block_files(spark, source, source)
    assert rows(read_table(spark, source, "quarantine")) == [
        (1, name, "malformed", "{")
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.ingest_block_files, "flat_txs"),
        (end_to_end.files_to_clusters, "combined_txs"),
    ],
)
def test_rerun_skips_processed_files(spark, tmp_path, job, table):
    target = str(tmp_path / "out")
    source = write_tables(
        tmp_path,
        block_files=make_uploads(block_json(1, "a"), block_json(2, "b"), first_id=5),
    )
    job(spark, source, target)
    for landed_file in (tmp_path / "out/deliveries").iterdir():
        landed_file.write_text("would be quarantined if it were parsed again")

    write_tables(
        tmp_path,
        block_files=make_uploads(block_json(2, "superseded"), block_json(3, "late")),
    )
    job(spark, source, target)
    loaded = read_table(spark, target, table).select("height", "txid")
    assert rows(loaded) == [(1, "a"), (2, "b"), (3, "late")]
    assert rows(read_table(spark, target, "quarantine")) == []


def test_rerun_writes_only_changed_heights(spark, tmp_path):
    target = str(tmp_path / "out")
    history = [{"height": height, "txid": f"old{height}"} for height in (1, 2, None)]
    uploads = make_uploads(block_json(2, "a"), block_json(3, "b"))
    source = write_tables(tmp_path, flat_txs=history, block_files=uploads)
    end_to_end.files_to_clusters(spark, source, target)

    write_tables(
        tmp_path,
        flat_txs=[{"txid": "late"}],
        block_files=make_uploads(block_json(3), first_id=9),
    )
    end_to_end.files_to_clusters(spark, source, target)
    combined = rows(read_table(spark, target, "combined_txs").select("height", "txid"))
    assert combined == [
        (None, "late"),
        (None, "oldNone"),
        (1, "old1"),
        (2, "a"),
        (2, "old2"),
    ]
    last_commit = spark.read.parquet(
        str(max(tmp_path.glob("out/combined_txs.commits/*")))
    )
    assert rows(last_commit.select("height").distinct()) == [(None,), (3,)]


def test_exported_blocks_round_trip_after_interrupted_write(spark, awkward, tmp_path):
    listing = rows(chain.export_blocks(spark, awkward, str(tmp_path), end=99_990))
    assert listing == sorted(
        (file.name, file.stat().st_size) for file in tmp_path.iterdir()
    )
    with staged_folder(spark, str(tmp_path)) as folder, pytest.raises(InterruptedError):
        with folder.create(listing[0][0]) as stream:
            # Simulate an interrupted write.
            stream.write(b'{"cut off by a cra')
            stream.flush()
            assert listing == sorted(
                (file.name, file.stat().st_size) for file in tmp_path.iterdir()
            )
            raise InterruptedError
    chain.export_block_files(spark, awkward, str(tmp_path))

    expected = current_blocks(read_chain(spark, awkward)).orderBy("height").collect()
    read_back = block_files.read_blocks(spark, str(tmp_path)).drop("file_name")
    assert read_back.orderBy("height").collect() == expected
    assert {file.name for file in tmp_path.iterdir()} == {
        f"block{b.height}.json" for b in expected
    }
    assert any('"scriptPubKey"' in file.read_text() for file in tmp_path.iterdir())


@pytest.mark.parametrize(
    "body, status",
    [
        (block_json(1, "a")[:60], "malformed"),
        (block_json(1, "a") + " and more", "malformed"),
        ('{"error": "busy"}', "no_height"),
        ("", "empty"),
    ],
    ids=["cut off", "trailing text", "no height", "empty"],
)
def test_read_blocks_raises_on_corrupt_file(spark, tmp_path, body, status):
    (tmp_path / "block0.json").write_text(block_json(0, "z"))
    (tmp_path / "block1.json").write_text(body)
    with pytest.raises(Exception, match=f"block1.json was rejected as {status}"):
        chain.read_blocks(spark, str(tmp_path)).count()


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, awkward, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(clustering, "cluster_flat_table", fail)
        end_to_end.files_to_clusters(spark, awkward, str(tmp_path))

    monkeypatch.setattr(block_files, "read_deliveries", fail)
    result = end_to_end.files_to_clusters(spark, awkward, str(tmp_path))
    assert_matches_sql(result, "files_to_clusters", awkward)
    expected_outputs = {
        "quarantine.parquet",
        "repeated_txids.parquet",
        "cluster_sizes.csv",
    }
    assert expected_outputs <= {entry.name for entry in tmp_path.iterdir()}

    # After a successful run, the next run starts again from file ingestion.
    with pytest.raises(RuntimeError):
        end_to_end.files_to_clusters(spark, awkward, str(tmp_path))


def test_clusters_block_folder_without_stored_history(spark, tmp_path):
    spending_tx = {
        "txid": "t",
        "vin": [{"txid": "a", "vout": 0}, {"txid": "b", "vout": 0}],
    }
    (tmp_path / "block1.json").write_text(block_json(1, "a", "b", "c"))
    (tmp_path / "block2.json").write_text(
        json.dumps({"height": 2, "tx": [spending_tx]})
    )
    clusters = end_to_end.files_to_clusters(
        spark, str(tmp_path), blocks_folder=str(tmp_path)
    )
    assert rows(clusters) == [("A", "A", 2), ("B", "A", 2)]
