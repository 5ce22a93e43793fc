"""Tests that dictionary encoding is lossless and keeps raw strings out of intermediate tables."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlace.jobs.catalog import JOBS
from ledgerlace.models.behaviour import Behaviour, EncodedOwnership
from ledgerlace.plans import codes
from ledgerlace.sources.tables import read_ledger
from tests.support import (
    create_df,
    make_ledger_tables,
    rows,
    settings,
    collect_shuffle_metrics,
    make_tx,
    write_tables,
)

ENCODED_JOBS = [
    "suggest_cluster_merges",
    "classify_addresses",
    "predict_change_output",
    "trace_funds_back",
    "score_unusual_transactions",
    "trace_funds_forward",
]


def test_hash_collisions_resolve_to_unique_codes(spark, monkeypatch):
    monkeypatch.setattr(
        codes, "_hash", lambda column, seed: F.xxhash64(F.lit(seed), column) % 40
    )
    names = create_df(
        spark, [(f"name{n}",) for n in range(25)] + [("",), (None,)], "name string"
    )
    codebook = codes.Codebook(names, names)
    encoded_df = names.select(codebook.code("name").alias("name"))
    assert names.dropna().select(codes._hash("name", 0)).distinct().count() < 26
    assert encoded_df.dropna().distinct().count() == 26
    assert rows(codebook.decode(encoded_df, "name")) == rows(names)
    assert codebook.encode(
        spark.range(200).selectExpr("string(id) AS name"), "name"
    ).isEmpty()


def test_ties_are_broken_by_decoded_values(spark, tmp_path):
    txs = []
    for n in range(12):
        txs.append(make_tx(f"mint{n}", pays=[f"A{n}", f"B{n}"]))
        txs.append(make_tx(f"first{n}", f"mint{n}:0 mint{n}:1", ["X"]))
        txs.append(make_tx(f"second{n}", f"mint{n}:0 mint{n}:1", ["X", "Y"]))
    behaviour = Behaviour(
        read_ledger(spark, write_tables(tmp_path, **make_ledger_tables(*txs)))
    )
    assert (
        rows(behaviour.outputs_with_fate().select("next_outputs").dropna())
        == [(1,)] * 24
    )

    singletons = create_df(
        spark,
        [(f"{x}{n}",) * 2 for x in "AB" for n in range(12)],
        "id string, component string",
    )
    expected = sorted(
        (f"{prefix}{n}", f"A{n}") for prefix in ("first", "second") for n in range(12)
    )
    for ownership in (
        EncodedOwnership(behaviour),
        EncodedOwnership(behaviour, singletons),
    ):
        senders = ownership.decode(ownership.senders(), "sender")
        assert rows(behaviour.txids.decode(senders, "txid")) == expected


@pytest.mark.parametrize("job", ENCODED_JOBS)
def test_hot_address_is_not_checkpointed_per_output(spark, tmp_path, monkeypatch, job):
    txs = [make_tx(f"mint{n}", pays=["A", "busy"]) for n in range(20)]
    txs += [
        make_tx(f"pay{n}", f"mint{n}:0 mint{n}:1", ["shop", "busy"]) for n in range(20)
    ]
    extra_tables = dict(
        watchlist=[{"case_id": 1, "address": "shop"}], address_tags=[], tx_reviews=[]
    )
    source = write_tables(tmp_path, **make_ledger_tables(*txs), **extra_tables)
    checkpoint_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "ledgerlace.plans.checkpoints.checkpoint_root", lambda _: str(checkpoint_dir)
    )
    JOBS[job](spark, source).collect()
    written_rows = [
        row
        for path in checkpoint_dir.rglob("part-*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert 1 <= sum("busy" in row.values() for row in written_rows) <= 2


def test_unused_txids_are_not_shuffled(spark, tmp_path):
    # The synthetic txids are long enough to dominate the bytes written if they were shuffled.
    txids = [Random(n).randbytes(2_000).hex() for n in range(30)]
    txs = [
        make_tx("mint", pays=["A"] * 30),
        *(make_tx(txid, f"mint:{n}", ["B"]) for n, txid in enumerate(txids)),
    ]
    behaviour = Behaviour(
        read_ledger(spark, write_tables(tmp_path, **make_ledger_tables(*txs)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = behaviour.txids.encode(
            create_df(spark, [("mint",), ("unknown",)], "txid string"), "txid"
        )
        for df in (behaviour.outputs_with_fate(), encoded_df):
            assert (
                0
                < sum(n_bytes for _, n_bytes in collect_shuffle_metrics(df))
                < len("".join(txids)) / 4
            )


@pytest.mark.parametrize("most_broadcast", [1, 100])
def test_decodes_selection_above_and_below_broadcast_limit(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(codes, "MAX_BROADCAST_CODES", most_broadcast)
    codebook = codes.Codebook(spark.range(50).selectExpr("string(id)"))
    selection = codebook.encode(
        create_df(spark, [("7",), ("7",), ("8",), ("x",), (None,)], "name string"),
        "name",
    )
    assert rows(codebook.decode_selection(selection, "name")) == [
        ("7",),
        ("7",),
        ("8",),
    ]


def test_scored_txid_is_written_only_to_codebook_and_ranking(
    spark, tmp_path, monkeypatch
):
    txs = [
        make_tx("mint", pays=["A"] * 5),
        *(make_tx(f"pay{n}", f"mint:{n}", ["shop"]) for n in range(5)),
    ]
    source = write_tables(tmp_path, **make_ledger_tables(*txs))
    checkpoint_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "ledgerlace.plans.checkpoints.checkpoint_root", lambda _: str(checkpoint_dir)
    )
    scored_rows = JOBS["score_unusual_transactions"](spark, source).collect()
    assert [
        row.rank for row in sorted(scored_rows, key=lambda row: (-row.score, row.txid))
    ] == [1, 2, 3, 4, 5]
    written_rows = [
        row
        for path in checkpoint_dir.rglob("part-*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert sum("pay3" in row.values() for row in written_rows) == 2
