"""Tests for JDBC tables on embedded Derby and for Parquet upserts."""

import shutil
import string
from dataclasses import replace
from urllib.parse import urlparse

import pytest

from ledgerlace.errors import IncompleteWriteError
from ledgerlace.jobs import end_to_end, ingest
from ledgerlace.schemas import LONG, TEXT, nullable_struct
from ledgerlace.sources import database as jdbc
from ledgerlace.sources import keyed_table
from ledgerlace.sources.stores import FolderStore, open_store
from tests.awkward import EDGE_CASE_ADDRESSES
from tests.support import (
    assert_matches_sql,
    block_json,
    create_df,
    rows,
    count_scanned_rows,
    make_uploads,
    write_tables,
)

PAIRS_SCHEMA = "id string, component long"


@pytest.fixture(scope="module")
def database(spark):
    # Dummy credentials for testing.
    return replace(
        jdbc.embedded_database(spark),
        properties={"user": "app", "password": "not-real"},
    )


@pytest.mark.parametrize("connections", [1, 5])
def test_jdbc_read_is_partitioned_without_integer_columns(spark, database, connections):
    addresses = [
        None,
        *EDGE_CASE_ADDRESSES,
        *(f"addr{suffix}" for suffix in string.printable),
    ]
    df = create_df(
        spark, [(address, "A") for address in addresses], "id string, component string"
    )
    read_back = open_store(spark, replace(database, connections=connections)).write(
        "texts", df
    )
    assert read_back.rdd.getNumPartitions() == connections
    assert rows(read_back) == rows(df)


def test_failed_jdbc_write_leaves_table_unchanged(spark, database, monkeypatch):
    store = open_store(spark, database)
    store.write("kept", create_df(spark, [("A", 1)], PAIRS_SCHEMA))
    with pytest.raises(Exception, match="other"):
        store.write("kept", create_df(spark, [("B", 2)], "id string, other long"))

    original_checkpoint = jdbc.checkpoint
    monkeypatch.setattr(
        jdbc, "checkpoint", lambda df: replace(original_checkpoint(df), count=7)
    )
    with pytest.raises(IncompleteWriteError):
        store.write("kept", create_df(spark, [("B", 2)], PAIRS_SCHEMA))
    assert rows(store.read("kept")) == [("A", 1)]
    tables = (
        store.read("sys.systables").select("tablename").filter("tablename LIKE 'KEPT%'")
    )
    assert rows(tables) == [("KEPT",)]


def test_database_ingestion_is_idempotent(spark, database, tmp_path):
    source = write_tables(
        tmp_path, block_files=make_uploads(block_json(1, "a"), block_json(2, "b"), None)
    )
    for _ in range(2):
        result = ingest.ingest_block_files(spark, source, database)
        assert rows(result.select("height", "vout_addresses")) == [
            (1, "[A]"),
            (2, "[B]"),
        ]


def test_end_to_end_with_database_target(spark, database, awkward):
    result = end_to_end.files_to_clusters(spark, awkward, database)
    assert_matches_sql(result, "files_to_clusters", awkward)


def test_rejects_sql_injection_in_table_name_and_hides_password(spark, database):
    with pytest.raises(ValueError):
        open_store(spark, database).read("t; DROP TABLE t")
    assert "not-real" not in repr(database)


@pytest.fixture
def table(spark, tmp_path):
    return FolderStore(spark, str(tmp_path)).keyed_table(
        "t", nullable_struct(id=TEXT, component=LONG), ["id"]
    )


def test_commits_upsert_and_delete_by_key(spark, table):
    assert rows(table.read()) == []
    initial_rows = [(None, 1), ("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    table.commit(0, create_df(spark, initial_rows, PAIRS_SCHEMA))
    deleted_keys = create_df(spark, [("a",), ("b",)], "id string")
    table.commit(1, create_df(spark, [("a", 3), (None, 3)], PAIRS_SCHEMA), deleted_keys)
    table.commit(1, create_df(spark, [("replayed", 0)], PAIRS_SCHEMA))
    assert rows(table.read()) == [(None, 3), ("a", 3), ("c", 1)]
    assert rows(table.read(before=1)) == initial_rows


def test_incomplete_commit_is_ignored(spark, table, tmp_path):
    table.commit(0, create_df(spark, [("a", 1)], PAIRS_SCHEMA))
    table.commit(1, create_df(spark, [("a", 2)], PAIRS_SCHEMA))
    max(tmp_path.rglob("_SUCCESS")).unlink()
    assert rows(table.read()) == [("a", 1)]
    table.commit(1, create_df(spark, [("b", 2)], PAIRS_SCHEMA))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_superseded_commits_can_be_deleted_after_compaction(
    spark, table, monkeypatch, tmp_path
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    for version, key in enumerate("abac"):
        table.commit(version, create_df(spark, [(key, version)], PAIRS_SCHEMA))
    superseded = rows(end_to_end.superseded_folders(spark, str(tmp_path)))
    assert len(superseded) == 3
    for (folder,) in superseded:
        shutil.rmtree(urlparse(folder).path)
    assert rows(table.read()) == [("a", 2), ("b", 1), ("c", 3)]
    assert rows(table.read(before=3)) == [("a", 2), ("b", 1)]


def test_small_commits_and_lookups_avoid_full_rewrites_and_scans(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    # Simulate a large table, where each bucket holds many rows.
    monkeypatch.setattr("ledgerlace.plans.buckets.N_BUCKETS", 4_096)
    store = FolderStore(spark, str(tmp_path))
    table = store.keyed_table(
        "t", nullable_struct(id=TEXT, component=LONG), ["id"], lookup=["id"]
    )
    table.commit(
        0, spark.range(400_000).selectExpr("string(id) AS id", "id AS component")
    )
    for version in range(1, 6):
        deleted_keys = create_df(spark, [(str(version),)], "id string")
        table.commit(
            version, create_df(spark, [("0", -version)], PAIRS_SCHEMA), deleted_keys
        )
    version_ranges = sorted(
        tuple(map(int, folder.name.split("-")[:2]))
        for folder in tmp_path.glob("t.commits/*")
    )
    assert version_ranges == [(0, 0), (4, 1), (5, 1), (5, 5)]

    multi_key_result = table.read(
        keys=create_df(spark, [("0",), ("1",), ("5",), ("6",)], "id string")
    )
    assert rows(multi_key_result) == [("0", -5), ("6", 6)]
    single_key_result = table.read(keys=create_df(spark, [("7",)], "id string"))
    assert (
        rows(single_key_result) == [("7", 7)]
        and count_scanned_rows(single_key_result) < 50_000
    )


def test_failed_folder_store_write_leaves_table_unchanged(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.write("clusters", create_df(spark, [("A", 1)], PAIRS_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        store.write(
            "clusters",
            spark.range(9).selectExpr("if(id < 8, 'B', raise_error('lost')) AS id"),
        )
    assert rows(store.read("clusters")) == [("A", 1)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["clusters.parquet"]

    assert rows(
        store.write("clusters", create_df(spark, [("B", 2)], PAIRS_SCHEMA))
    ) == [("B", 2)]
    assert [
        rows(spark.read.parquet(folder)) for folder in store.superseded_folders()
    ] == [[("A", 1)]]


def test_failed_replay_leaves_batch_unchanged(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    initial_batch = create_df(spark, [("A", 1)], PAIRS_SCHEMA)
    for batch_id in (0, 1):
        store.write_batch("log", batch_id, initial_batch)
    with pytest.raises(Exception, match="lost"):
        store.write_batch(
            "log",
            1,
            spark.range(9).selectExpr("if(id < 8, 'B', raise_error('lost')) AS id"),
        )
    assert store.batch_ids("log") == [0, 1]
    assert rows(store.read_batches("log", initial_batch.schema)) == [
        ("A", 1, 0),
        ("A", 1, 1),
    ]

    store.write_batch("log", 1, create_df(spark, [("B", 2)], PAIRS_SCHEMA))
    assert rows(store.read_batches("log", initial_batch.schema)) == [
        ("A", 1, 0),
        ("B", 2, 1),
    ]
    assert [
        rows(spark.read.parquet(folder)) for folder in store.superseded_folders()
    ] == [[("A", 1)]]


def test_overwrite_and_upsert_are_mutually_exclusive(spark, table, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    pairs = create_df(spark, [("a", 1)], PAIRS_SCHEMA)
    table.commit(0, pairs)
    assert rows(store.write("plain", store.read("t"))) == [("a", 1)]
    with pytest.raises(ValueError, match="upserts"):
        store.write("t", pairs)
    with pytest.raises(ValueError, match="upserts"):
        store.keyed_table("plain", pairs.schema, ["id"])
