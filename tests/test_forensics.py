"""Tests for fund tracing and watchlist alerts, using examples small enough to check by hand."""

from datetime import datetime

import pytest

from ledgerlace.jobs import forensics, streams
from tests.support import make_ledger_tables, rows, settings, make_tx, write_tables

# A suspect withdraws from an exchange, splits the funds and mixes one output with an untainted one.
LEDGER = make_ledger_tables(
    make_tx("mint", pays=[("exchange", 400), ("clean", 300)]),
    make_tx("withdraw", "mint:0", [("suspect", 400)]),
    make_tx("split", "withdraw:0", [("suspect", 100), (None, 300)]),
    make_tx("blend", "split:0 mint:1", [("friend", 400)]),
    make_tx("onward", "split:1 blend:0", [("shop", 700)]),
)


@pytest.fixture
def source(tmp_path) -> str:
    tags = [("exchange", "mixer"), ("exchange", "exchange"), ("suspect", "fraud")]
    return write_tables(
        tmp_path,
        watchlist=[{"case_id": 1, "address": "suspect"}],
        address_tags=[
            {"tag_id": i, "address": a, "category": c} for i, (a, c) in enumerate(tags)
        ],
        **LEDGER,
    )


def test_forward_trace_follows_outputs_with_null_address(spark, source):
    assert rows(forensics.trace_funds_forward(spark, source)) == [
        (1, "friend", 1, 1, 400),
        (1, "shop", 2, 1, 700),
        (1, "suspect", 0, 2, 500),
    ]
    assert forensics.trace_funds_forward(spark, source, max_steps=1).count() == 2


def test_backward_trace_excludes_case_address_even_if_tagged(spark, source):
    assert rows(forensics.trace_funds_back(spark, source)) == [
        (1, "exchange", 1, 1, 400)
    ]


def test_taint_is_diluted_by_value(spark, source):
    assert rows(
        forensics.taint_shares(spark, source).select("txid", "n", "tainted_sat")
    ) == [
        ("blend", 0, 100),
        ("onward", 0, pytest.approx(400)),
        ("split", 0, 100),
        ("split", 1, 300),
        ("withdraw", 0, 400),
    ]


def test_alerts_start_at_listing_time_regardless_of_session_time_zone(spark, tmp_path):
    # This wall-clock time falls in New York's daylight saving time gap.
    added_at = datetime(2019, 3, 10, 2, 30)
    epoch_seconds = 1_552_185_000
    payments = [
        make_tx(f"t{offset}", pays="AB", time=epoch_seconds + offset)
        for offset in (-1, 0)
    ]
    source = write_tables(
        tmp_path,
        watchlist=[{"case_id": 1, "address": "A", "added_at": added_at}],
        stored_clusters=[{"id": "A", "component": 5}, {"id": "B", "component": 5}],
        **make_ledger_tables(*payments),
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        alerts = streams.stream_watchlist_alerts(spark, source).select(
            "txid", "address", "direct"
        )
    assert rows(alerts) == [("t0", "A", True), ("t0", "B", False)]
