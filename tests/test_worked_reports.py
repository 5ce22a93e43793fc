"""Report tests with hand-computed results for a small ledger, a forked chain and a cluster table."""

from datetime import date

import pytest

from ledgerlace.jobs import chain, clustering, forensics, ledger
from tests.support import make_ledger_tables, rows, make_tx, write_tables

SECONDS_PER_DAY = 86_400
REPEATED_TXID = "d1" * 32


def table(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def duplicate_rows(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {name: records + records[::-1] for name, records in tables.items()}


@pytest.fixture(scope="module")
def circle(tmp_path_factory) -> str:
    """Write a payment cycle: the owner of A and B -> C -> D -> A. C and D also pay a shop that never spends."""
    tables = make_ledger_tables(
        make_tx("f", pays=[("A", 50), ("B", 30), ("C", 20), ("D", 10), (None, 5)]),
        make_tx(
            "ab",
            "f:0 f:1",
            [("C", 60), ("B", 15), (None, 5)],
            height=2,
            time=90 * SECONDS_PER_DAY - 1,
        ),
        make_tx(
            "c",
            "f:2 lost:0",
            [("D", 12), ("shop", 8)],
            height=3,
            time=90 * SECONDS_PER_DAY,
        ),
        make_tx(
            "d",
            "f:3 f:4 c:0",
            [("A", 3), ("shop", 24)],
            height=4,
            time=100 * SECONDS_PER_DAY,
        ),
    )
    watchlist = table(
        "case_id address",
        (1, "A"),
        (1, "B"),
        (1, "ghost"),
        (1, None),
        (2, "B"),
        (2, "D"),
    )
    tags = table(
        "tag_id address entity category",
        (2, "A", "firm", "market"),
        (1, "A", "other", "casino"),
        (3, "B", "firm", "exchange"),
        (4, "C", "firm", None),
        (5, "D", None, "mixer"),
        (6, "shop", "firm", "market"),
    )
    data_dir = tmp_path_factory.mktemp("circle")
    return write_tables(
        data_dir, **duplicate_rows(tables | {"watchlist": watchlist}), address_tags=tags
    )


def test_address_balances(spark, circle):
    assert rows(ledger.address_balances(spark, circle)) == [
        ("A", 2, 53, 1, 50, 3, 1, 4),
        ("B", 2, 45, 1, 30, 15, 1, 2),
        ("C", 2, 80, 1, 20, 60, 1, 3),
        ("D", 2, 22, 2, 22, 0, 1, 4),
        ("shop", 2, 32, 0, 0, 32, 3, 4),
    ]


def test_ledger_completeness_counts_each_input_in_one_category_per_block(spark, circle):
    assert rows(ledger.ledger_completeness(spark, circle)) == [
        (1, None, 1, 1, 1, 0, 0, 0),
        (2, None, 1, 1, 0, 0, 0, 2),
        (3, None, 1, 1, 0, 1, 0, 1),
        (4, None, 1, 1, 0, 0, 1, 2),
    ]


def test_daily_activity_counts_address_as_new_only_on_first_day(spark, circle):
    assert rows(ledger.daily_activity(spark, circle)) == [
        (date(1970, 1, 1), 1, 5, 115, 4, 4, 4),
        (date(1970, 3, 31), 1, 3, 80, 2, 0, 4),
        (date(1970, 4, 1), 1, 2, 20, 2, 1, 5),
        (date(1970, 4, 11), 1, 2, 27, 2, 0, 5),
    ]


def test_attach_anchor_includes_inputs_with_null_address(spark, circle):
    assert rows(clustering.attach_anchor(spark, circle)) == [
        ("ab", 0, "A", "A"),
        ("ab", 1, "B", "A"),
        ("c", 0, "C", "C"),
        ("c", 1, None, "C"),
        ("d", 0, "D", "D"),
        ("d", 1, None, "D"),
        ("d", 2, "D", "D"),
        ("f", 0, None, None),
    ]
    assert rows(clustering.tx_anchor_address(spark, circle)) == [
        ("ab", "A"),
        ("c", "C"),
        ("d", "D"),
    ]
    assert rows(clustering.address_vertices(spark, circle)) == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]


def test_coin_is_dormant_after_ninety_full_days(spark, circle):
    assert rows(forensics.dormant_coins_moved(spark, circle)) == [
        ("c", 1, 20, 90),
        ("d", 2, 15, 100),
    ]


def test_cluster_profiles_include_change_and_break_rank_ties_by_component(
    spark, circle
):
    assert rows(forensics.cluster_profiles(spark, circle)) == [
        ("A", 2, 1, 98, 18, 1, 4, 1),
        ("C", 1, 1, 80, 60, 1, 3, 2),
        ("D", 1, 1, 22, 0, 1, 4, 3),
    ]


def test_payment_cycle_is_reported_once_with_minimum_edge_value(spark, circle):
    assert rows(forensics.round_trips(spark, circle)) == [("A", "C", "D", 3)]


def test_owner_pagerank_is_weighted_by_payment_value(spark, circle):
    a = c = d = shop = 1 / 4
    for _ in range(20):
        contributions = d * 3 / 27, a, c * 12 / 20, c * 8 / 20 + d * 24 / 27
        a, c, d, shop = [
            0.15 / 4 + 0.85 * (contribution + shop / 4)
            for contribution in contributions
        ]
    scores = dict(rows(forensics.owner_rank(spark, circle)))
    assert scores == pytest.approx({"A": a, "C": c, "D": d, "shop": shop})
    assert sum(scores.values()) == pytest.approx(1)


def test_tag_reports_use_only_latest_tags_of_clustered_addresses(spark, circle):
    assert rows(forensics.spread_tags(spark, circle)) == [
        ("A", "A", "exchange", 1, 2),
        ("B", "A", "exchange", 1, 2),
        ("D", "D", "mixer", 1, 1),
    ]
    assert rows(clustering.cluster_tag_agreement(spark, circle)) == [
        (3, 1, 3, 1, 1.0, 1 / 3)
    ]


def test_watchlist_addresses_are_expanded_to_owner_clusters(spark, circle):
    assert rows(forensics.case_dossiers(spark, circle)) == [
        (1, "A", 2, 2, 98, 18, 1),
        (1, "ghost", 1, 1, 0, 0, 0),
        (2, "A", 1, 2, 98, 18, 1),
        (2, "D", 1, 1, 22, 0, 0),
    ]
    assert rows(forensics.watchlist_exposure(spark, circle)) == [
        ("A", 3, 1, 3, 1.0),
        ("C", 60, 1, 60, 1.0),
        ("shop", 24, 1, 32, 0.75),
    ]


def test_link_evidence_breaks_ties_by_smallest_neighbour_then_txid(spark, tmp_path):
    spends = {
        "t5": "f:0 f:1 f:2",
        "t4": "f:0 f:1",
        "t1": "f:2 f:3",
        "t3": "f:1 f:3",
        "t0": "f:4",
    }
    tables = make_ledger_tables(
        make_tx("f", pays="SABTX"), *(make_tx(*spend) for spend in spends.items())
    )
    watchlist = table("case_id address", (1, "S"), (1, "ghost"))
    source = write_tables(tmp_path, **duplicate_rows(tables), watchlist=watchlist)
    assert rows(forensics.cluster_link_evidence(spark, source)) == [
        ("A", 1, "S", "t4"),
        ("B", 1, "S", "t5"),
        ("S", 0, None, None),
        ("T", 2, "A", "t3"),
    ]


def test_double_spends_select_first_spend_by_height_then_txid(spark, tmp_path):
    spends = (
        make_tx("a", "f:0 f:1", height=3),
        make_tx("c", "f:0", height=2),
        make_tx("b", "f:0 lost:7 lost:7", height=2),
    )
    source = write_tables(
        tmp_path,
        **duplicate_rows(
            make_ledger_tables(make_tx("f", pays="AB"), make_tx("g"), *spends)
        ),
    )
    assert rows(ledger.double_spends(spark, source)) == [
        ("f", 0, 3, 3, "b"),
        ("lost", 7, 2, 1, "b"),
    ]


def make_coinbase_tx(txid: str) -> dict:
    output = {
        "n": 0,
        "value": 50,
        "scriptpubkey": {"addresses": ["M"], "type": "pubkey"},
    }
    return {"txid": txid, "vin": [{"coinbase": "cb"}], "vout": [output]}


def make_payment_tx(txid: str | None) -> dict:
    multisig_output = {
        "n": 1,
        "value": 0.29,
        "scriptpubkey": {"addresses": ["B", None, "A"], "type": "multisig"},
    }
    return {
        "txid": txid,
        "vin": [{"txid": "m", "vout": 0}],
        "vout": [{"n": 0}, multisig_output],
    }


@pytest.fixture(scope="module")
def forked(tmp_path_factory) -> str:
    """Write a fork at height 11: block b wins the tie-break, but the next block builds on c. Height 13 is missing."""
    blocks = table(
        "height hash previousblockhash confirmations time ntx tx",
        (10, "a", "z", 6, 0, 2, [make_coinbase_tx("m"), make_payment_tx("t1")]),
        (
            11,
            "c",
            "a",
            5,
            0,
            3,
            [make_coinbase_tx("orphan"), make_payment_tx("t2"), make_payment_tx(None)],
        ),
        (11, "b", "a", 5, 0, 3, [make_coinbase_tx(REPEATED_TXID)]),
        (12, "d", "c", 4, 31 * SECONDS_PER_DAY, None, [make_payment_tx("t2")]),
        (14, "e", "d", 2, 31 * SECONDS_PER_DAY, 0, None),
    )
    other_chain = make_ledger_tables(
        make_tx("f", pays="MZ"), make_tx("s", "f:0 f:1 t1:1")
    )
    return write_tables(
        tmp_path_factory.mktemp("forked"),
        **duplicate_rows(other_chain | {"chain_blocks": blocks}),
    )


def test_block_integrity_checks_parent_tx_count_and_coinbase_of_current_blocks(
    spark, forked
):
    assert rows(chain.block_integrity(spark, forked)) == [
        (10, "a", "no_parent", 2, True, True),
        (11, "b", "ok", 1, False, True),
        (12, "d", "broken", 1, None, False),
        (14, "e", "no_parent", 0, True, False),
    ]


def test_orphaned_transaction_can_be_included_in_later_block(spark, forked):
    expected = [(11, "c", "orphan", "b", None), (11, "c", "t2", "b", 12)]
    assert rows(chain.abandoned_transactions(spark, forked)) == expected


def test_script_type_trends_compute_monthly_shares(spark, forked):
    assert rows(chain.script_type_trends(spark, forked)) == [
        (date(1970, 1, 1), "multisig", 1, 0, 29_000_000, 0.25),
        (date(1970, 1, 1), "pubkey", 2, 0, 100 * 10**8, 0.5),
        (date(1970, 1, 1), "unknown", 1, 1, 0, 0.25),
        (date(1970, 2, 1), "multisig", 1, 0, 29_000_000, 0.5),
        (date(1970, 2, 1), "unknown", 1, 1, 0, 0.5),
    ]


def test_exploded_inputs_and_outputs_preserve_positions(spark, forked):
    suffixed_txid = f"{REPEATED_TXID}-11"
    assert rows(chain.explode_inputs(spark, forked)) == [
        (10, 0, 0, "m", 0, 2, "cb", None, None, None),
        (10, 1, 0, "t1", 0, 2, None, "m", 0, "m-0"),
        (11, 0, 0, suffixed_txid, 0, 3, "cb", None, None, None),
        (12, 0, 0, "t2", 31 * SECONDS_PER_DAY, None, None, "m", 0, "m-0"),
    ]
    assert rows(chain.explode_outputs(spark, forked)) == [
        (10, 0, 0, "m", 0, 50 * 10**8, "M", "pubkey", "m-0"),
        (10, 1, 0, "t1", 0, None, None, None, "t1-0"),
        (10, 1, 1, "t1", 1, 29_000_000, "B | A", "multisig", "t1-1"),
        (11, 0, 0, suffixed_txid, 0, 50 * 10**8, "M", "pubkey", f"{suffixed_txid}-0"),
        (12, 0, 0, "t2", 0, None, None, None, "t2-0"),
        (12, 0, 1, "t2", 1, 29_000_000, "B | A", "multisig", "t2-1"),
    ]


def test_cross_chain_clustering_shares_addresses_but_not_outputs(spark, forked):
    assert rows(clustering.cluster_across_chains(spark, forked)) == [
        ("M", "M", 2),
        ("Z", "M", 1),
    ]


@pytest.fixture(scope="module")
def appended(tmp_path_factory) -> str:
    """Write a cluster table with rerun artifacts: a duplicate row, null ids and an address in two components."""
    members = (
        ("a", 2),
        ("a", 1),
        ("a", 1),
        ("é", 1),
        ("B", 1),
        ("c", 2),
        (None, 2),
        (None, 3),
        ("a%", 4),
    )
    requests = table(
        "request_id input_addr", *enumerate(["a", "A", " a", None, "a%", "c"])
    )
    tables = {
        "stored_clusters": table("id component", *members),
        "explorer_requests": requests * 2,
    }
    return write_tables(tmp_path_factory.mktemp("appended"), **tables)
