"""Tests for checkpoints and query plans that handle data skew."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerlace.jobs import chain, clustering, ledger
from ledgerlace.operators.ledger import Ledger, look_up_addresses
from ledgerlace.plans.checkpoints import (
    checkpoint,
    checkpoint_root,
    checkpoint_scope,
    materialize,
)
from ledgerlace.plans.skew import (
    fan_out_join,
    first_per_group,
    with_group_totals,
    with_lag,
    with_row_number,
    with_running_total,
)
from ledgerlace.sources.tables import read_ledger
from tests.support import get_physical_plan, rows, settings

# Make Spark plan a few thousand rows like a table too large to broadcast or coalesce.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which every third row has key 0."""
    with settings(spark, LARGE_INPUT_CONF):
        yield spark.range(0, 9_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id div 3) key", "id"
        )


def test_group_totals_use_skew_join(skewed):
    padded = skewed.withColumn("payload", F.sha2(F.col("id").cast("string"), 256))
    result = with_group_totals(padded, "key", F.count("*").alias("n"))
    assert {row.n for row in result.collect()} == {2, 3_002}
    assert "skew=true" in get_physical_plan(result)


def test_running_totals_span_range_partitions(skewed):
    totals = rows(with_running_total(skewed, ["key"], ["id"], F.col("id"), "total"))
    hot_key_ids = [row_id for key, row_id, _ in totals if key == 0]
    assert [total for key, _, total in totals if key == 0] == list(
        accumulate(hot_key_ids)
    )
    assert totals[len(hot_key_ids) :] == [
        row
        for k in range(1, 3_000)
        for row in [(k, 3 * k + 1, 3 * k + 1), (k, 3 * k + 2, 6 * k + 3)]
    ]


def test_row_numbers_are_global_without_partition_keys(skewed):
    numbered = with_row_number(skewed.select("id"), [], [F.desc("id")], "number")
    assert rows(numbered) == [(row_id, 9_000 - row_id) for row_id in range(9_000)]


def test_lag_spans_range_partitions(skewed):
    lagged = rows(with_lag(skewed, ["key"], ["id"], "id", "before").filter("key = 0"))
    assert [prev_id for *_, prev_id in lagged] == [None] + [
        row_id for _, row_id, _ in lagged[:-1]
    ]


def test_first_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "1, Partial" in get_physical_plan(first_per_group(skewed, ["key"], "id"))


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_address_lookup_does_not_fan_out_on_duplicate_outputs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "ledgerlace.operators.ledger.MAX_BROADCAST_INPUTS", broadcast_limit
    )
    inputs = spark.range(3_000).selectExpr(
        "string(id) AS txid", "'f' AS prev_txid", "id % 2 AS prev_n"
    )
    outputs = spark.range(3_000).selectExpr(
        "'f' AS txid", "id % 3 AS n", "'A' AS address"
    )
    assert look_up_addresses(inputs, outputs).count() == 3_000


def test_input_resolution_shuffles_ledger_once(spark, sample):
    with settings(spark, LARGE_INPUT_CONF):
        for result in (
            read_ledger(spark, sample).spends(),
            ledger.resolve_inputs(spark, sample),
        ):
            assert (
                get_physical_plan(result).count("Exchange hashpartitioning(prev_txid")
                == 2
            )
        assert (
            get_physical_plan(read_ledger(spark, sample).spends()).count("Exchange")
            == 2
        )


def test_hot_outpoint_uses_skew_join_without_duplicating_inputs(skewed):
    inputs = skewed.selectExpr(
        "sha2(string(id), 256) txid", "0L vin_index", "'f' prev_txid", "key prev_n"
    )
    outputs = skewed.selectExpr("'f' AS txid", "key AS n", "'A' AS address")
    resolved = Ledger(inputs.union(inputs), outputs).resolved([], ["address"])
    assert [row.address for row in resolved.collect()] == ["A"] * 9_000
    assert "skew=true" in get_physical_plan(resolved)


def test_fan_out_join_spreads_hot_key_across_partitions(skewed):
    left = skewed.filter("id < 90").withColumnRenamed("id", "other")
    partition_sizes = (
        fan_out_join(left, skewed, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(n for _, n in partition_sizes) == 32 * 3_002 + 29 * 4
    assert max(n for _, n in partition_sizes) < 32 * 1_000


def test_job_with_target_cleans_up_intermediate_tables(spark, awkward, tmp_path):
    root = Path(urlparse(checkpoint_root(spark)).path)
    paths_before = set(root.glob("ledgerlace-scratch-*/*"))
    assert clustering.cluster_addresses(spark, awkward, str(tmp_path)).count() > 0
    assert set(root.glob("ledgerlace-scratch-*/*")) == paths_before


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        explode_plan = get_physical_plan(chain.explode_transactions(spark, sample))
        confirmed_plan = get_physical_plan(chain.settled_blocks(spark, sample))
        resolve_plan = get_physical_plan(ledger.resolve_inputs(spark, sample))
    assert "hex" not in explode_plan and "scriptpubkey" not in explode_plan
    assert "LessThanOrEqual(height" in confirmed_plan
    assert "script_type" not in resolve_plan


def test_checkpoint_truncates_lineage_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").touch()
    checkpointed = checkpoint(
        spark.range(5), F.sum("id").alias("total"), root=str(tmp_path)
    )
    assert (checkpointed.count, checkpointed.measured["total"]) == (5, 10)
    assert "Range" not in get_physical_plan(checkpointed.rows)
    assert list(tmp_path.rglob("*.parquet"))
    checkpointed.release()
    assert not list(tmp_path.rglob("*.parquet"))
    assert (tmp_path / "other").exists()


def test_checkpoint_scope_releases_only_its_own_checkpoints(spark, tmp_path):
    unscoped = materialize(spark.range(3), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    with checkpoint_scope():
        assert materialize(unscoped, str(tmp_path)).count() == 3
    assert set(tmp_path.rglob("*")) == paths_before


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        checkpoint_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(make_cluster_session({}))
