"""Tests for address clustering with the multi-input heuristic and for cluster lookups."""

import pytest

from ledgerlace.jobs import clustering
from ledgerlace.operators import explorer as lookups
from tests.support import create_df, make_ledger_tables, rows, make_tx, write_tables

# Four addresses pay a shop and two pay a diner. B is an input to both, so all five form one cluster.
TWO_PURCHASES = [
    make_tx("f", pays="ABCDBE"),
    make_tx("shop", "f:0 f:1 f:2 f:3", ["SHOP"]),
    make_tx("diner", "f:4 f:5", ["DINER"]),
]

CASES = {
    "an output without an address shifts no other": (
        [
            make_tx("f", pays=[None, "B", "C"]),
            make_tx("g", pays="X"),
            make_tx("t", "f:1 g:0"),
        ],
        {"B": "B", "X": "B"},
    ),
    "missing addresses link nobody": (
        [
            make_tx("f", pays=[None, None, "X", "Y"]),
            make_tx("t", "f:0 f:2"),
            make_tx("u", "f:1 f:3"),
        ],
        {"X": "X", "Y": "Y"},
    ),
    "an unresolved input separates nobody": (
        [make_tx("f", pays="AB"), make_tx("t", "f:0 missing:0 f:1")],
        {"A": "A", "B": "A"},
    ),
    "shared control is an address of its own": (
        [
            make_tx("f", pays=["A | B", "C", "A"]),
            make_tx("t", "f:0 f:1"),
            make_tx("u", "f:2"),
        ],
        {"A": "A", "A | B": "A | B", "C": "A | B"},
    ),
    "receiving alone makes no cluster": ([make_tx("f", pays="A")], {}),
}


@pytest.mark.parametrize("txs, expected", CASES.values(), ids=CASES)
def test_edge_cases(spark, tmp_path, txs, expected):
    source = write_tables(tmp_path, **make_ledger_tables(*txs))
    assert rows(clustering.cluster_addresses(spark, source)) == sorted(expected.items())


def test_stored_graph_produces_same_clusters(spark, tmp_path):
    source = write_tables(tmp_path / "ledger", **make_ledger_tables(*TWO_PURCHASES))
    graph = clustering.address_graph(spark, source, str(tmp_path / "graph"))
    assert rows(graph) == [("A", None), ("B", "A"), ("C", "A"), ("D", "A"), ("E", "B")]
    labels = clustering.connected_components(spark, str(tmp_path / "graph"))
    assert rows(labels) == [(address, "A") for address in "ABCDE"]


# The SQL injection payload is synthetic test data.
@pytest.mark.parametrize("address", ["x' OR '1'='1", "%", "a", "A ", None])
def test_lookups_require_exact_address_match(spark, address):
    clusters = create_df(spark, [("A", 1), (None, 1)], "id string, component long")
    assert rows(lookups.cluster_lookup(clusters, address)) == []
    assert rows(lookups.cluster_size(clusters, address)) == [(0,)]


def test_merges_are_cumulative_and_idempotent(spark, tmp_path):
    clusters = [
        {"id": address, "component": component}
        for address, component in zip("BCDE", (9, 9, 4, 2))
    ]
    first = make_ledger_tables(make_tx("f", pays="CD"), make_tx("t", "f:0 f:1"))
    second = make_ledger_tables(make_tx("g", pays="AB"), make_tx("u", "g:0 g:1"))
    first = write_tables(tmp_path / "first", stored_clusters=clusters, **first)
    second = write_tables(tmp_path / "second", stored_clusters=clusters, **second)
    for source in (first, second, first):
        merged_df = clustering.merge_into_stored_clusters(
            spark, source, str(tmp_path / "out")
        )
    expected_merged = [(address, "A", 4, address == "A") for address in "ABCD"]
    assert rows(merged_df) == [*expected_merged, ("E", "E", 2, False)]


def test_transaction_bridging_two_groups_is_weak_link(spark, tmp_path):
    txs = [
        make_tx("f", pays="ABCDEF"),
        make_tx("left", "f:0 f:1 f:2"),
        make_tx("right", "f:3 f:4"),
    ]
    source = write_tables(
        tmp_path, **make_ledger_tables(*txs, make_tx("bridge", "f:2 f:3 f:5"))
    )
    assert rows(clustering.cluster_weak_links(spark, source)) == [
        ("bridge", "A", 3, 3, 2)
    ]


def test_splits_owners_linked_by_mixer_and_service(spark, tmp_path):
    txs = [make_tx("s", pays=["s-hub", *(f"s{i}" for i in range(12))])]
    txs += [make_tx(f"deposit{i}", f"s:0 s:{i + 1}", "X") for i in range(12)]
    for owner in "abc":
        txs.append(make_tx(owner, pays=[f"{owner}{i}" for i in range(8)]))
        txs += [
            make_tx(f"{owner}-{i}", f"{owner}:{i} {owner}:{(i + 1) % 8}", "XY")
            for i in range(8)
        ]
    txs += [
        make_tx("mix", "a:0 b:0 c:0", "XYZ"),
        make_tx("service fee", "s:0 c:3", "X"),
    ]
    source = write_tables(tmp_path, **make_ledger_tables(*txs))

    split_df = clustering.split_superclusters(spark, source, min_size=20, hub_txs=10)
    communities = split_df.selectExpr(
        "left(id, 1)", "component", "community", "community_size"
    )
    expected_owners = [(owner, "a0", f"{owner}0", 8) for owner in "abc"]
    assert rows(communities.distinct()) == [*expected_owners, ("s", "a0", "s-hub", 13)]


def test_does_not_split_owner_with_only_hub_addresses(spark, tmp_path):
    spend_counts = {"f:0 f:1": 8, "f:2 f:3": 8, "f:1 f:2": 4, "f:0 f:3": 4}
    txs = [
        make_tx(f"{pair}/{i}", pair, "X")
        for pair, count in spend_counts.items()
        for i in range(count)
    ]
    source = write_tables(
        tmp_path, **make_ledger_tables(make_tx("f", pays="ABCD"), *txs)
    )
    split_df = clustering.split_superclusters(spark, source, min_size=2, hub_txs=10)
    assert rows(split_df) == [(address, "A", "A", 4) for address in "ABCD"]
