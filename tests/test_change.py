"""Tests for the change model's per-output features and their shuffle cost."""

from pyspark.sql import functions as F

from ledgerlace.models import change
from ledgerlace.models.behaviour import Behaviour
from ledgerlace.sources.stores import read_table
from ledgerlace.sources.tables import read_ledger
from tests.support import (
    make_ledger_tables,
    rows,
    settings,
    collect_shuffle_metrics,
    make_tx,
    write_tables,
)


def test_outputs_join_input_addresses_and_transactions_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    txs = [
        make_tx("mint", pays=["A", "A", None, "B"]),
        make_tx("first", "mint:0 mint:1 mint:2", ["B", "A", None]),
        make_tx("second", "mint:3", ["B", "A"]),
    ]
    source = write_tables(tmp_path, **make_ledger_tables(*txs), tx_reviews=[])
    behaviour = Behaviour(read_ledger(spark, source))
    captured_dfs = []

    def capture_examples(examples, *_):
        captured_dfs.append(examples)
        return examples.withColumn("chances", F.expr("map('true', 1D)"))

    monkeypatch.setattr(change, "with_class_chances", capture_examples)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        change.predict_change(behaviour, read_table(spark, source, "tx_reviews"))
        assert (
            sum(
                "value_sat" in columns
                for columns, _ in collect_shuffle_metrics(captured_dfs[0])
            )
            == 3
        )

    is_input_address = F.col("features")[
        change.FEATURES.index("funds_it IS TRUE")
    ].alias("funds_it")
    actual = rows(
        behaviour.txids.decode(
            captured_dfs[0].select("txid", "n", is_input_address), "txid"
        )
    )
    assert actual == [
        ("first", 0, 0),
        ("first", 1, 1),
        ("first", 2, 0),
        ("second", 0, 1),
        ("second", 1, 0),
    ]
