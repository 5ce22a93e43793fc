"""Job tests on small ledgers with hand-computed results, plus invariants that hold across jobs."""

from datetime import date

import pytest

from ledgerlace.jobs import chain, clustering, forensics, ingest, ledger
from ledgerlace.operators import heuristics
from ledgerlace.operators.ledger import Ledger
from ledgerlace.sources.stores import read_table
from tests.support import (
    block_json,
    make_ledger_tables,
    rows,
    get_operator_row_counts,
    make_tx,
    make_uploads,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def stored(tmp_path):
    """Return a writer that appends a reversed copy of each table, as duplicates and row order must not matter."""

    def write_ledger(*txs: dict, **extra_tables: list[dict]) -> str:
        tables = make_ledger_tables(*txs) | extra_tables
        return write_tables(
            tmp_path, **{name: table + table[::-1] for name, table in tables.items()}
        )

    return write_ledger


def test_cluster_growth_by_month(spark, stored):
    source = stored(
        make_tx("f", pays="ABCDE"),
        make_tx("feb1", "f:0 f:1", time=31 * SECONDS_PER_DAY),
        make_tx("feb2", "f:2", time=59 * SECONDS_PER_DAY - 1),
        make_tx("mar", "f:3", time=59 * SECONDS_PER_DAY),
        make_tx("may", "f:1 f:2 f:4 lost:0", time=125 * SECONDS_PER_DAY),
    )
    assert rows(clustering.cluster_growth(spark, source)) == [
        (date(1970, 1, 1), 0, 0, 0, 0),
        (date(1970, 2, 1), 3, 2, 1, 2),
        (date(1970, 3, 1), 4, 3, 2, 2),
        (date(1970, 5, 1), 5, 2, 1, 4),
    ]


def test_peel_chain_follows_larger_output_and_smallest_txid(spark, stored):
    shops = {1: None, 2: "shop2", 3: "shop3", 4: "shop4", 5: "shop5"}
    peel_txs = [
        make_tx(f"p{n}", f"p{n - 1}:1", [(shop, n), ("rest", 90)])
        for n, shop in shops.items()
    ]
    source = stored(
        make_tx("p0", pays=[("minted", 1), ("minted", 99)]),
        *peel_txs,
        make_tx("q3", "p2:1", [("rival", 1), ("rest", 80)]),
        make_tx("small", "p4:0", [("x", 1), ("y", 2)]),
        make_tx("p6", "p5:1", [("even", 40), ("even", 40)]),
    )
    expected = [(f"p{n}", "p1", n, 5, n, shop) for n, shop in shops.items()]
    assert rows(forensics.peel_chains(spark, source)) == expected


def test_change_is_the_only_output_to_a_new_address(spark, stored):
    source = stored(
        make_tx("f", pays=["A", "B", "C", "D", "E", "shop", None]),
        make_tx("plain", "f:0", ["shop", ("new1", 7), None], height=2),
        make_tx("same height", "f:1", [("new1", 8), "shop"], height=2),
        make_tx("two fresh", "f:2", ["new2", "new3"], height=2),
        make_tx("to itself", "f:3", ["D", "new4"], height=2),
        make_tx("one output", "f:4", ["new5"], height=2),
        make_tx("no sender", "f:6", ["shop", "new6"], height=2),
    )
    expected = [("plain", 1, "new1", 7), ("same height", 0, "new1", 8)]
    assert rows(ledger.change_outputs(spark, source)) == expected


def test_detects_coinjoin_candidates(spark, stored):
    def make_outputs(*values: int) -> list[tuple]:
        return [(None, value) for value in values]

    source = stored(
        make_tx("f", pays="ABCC"),
        make_tx("tie", "f:0 f:1 f:2", make_outputs(5, 9, 5, 9, 5, 9)),
        make_tx("too many outputs", "f:0 f:1 f:2", make_outputs(5, 5, 5, 1, 2, 3, 4)),
        make_tx("too few owners", "f:1 f:2 f:3", make_outputs(5, 5, 5)),
        make_tx("zeros", "f:0 f:1 f:2", make_outputs(0, 0, 0, 5, 5)),
    )
    assert rows(ledger.coinjoin_candidates(spark, source)) == [("tie", 3, 9, 3, 6)]


def test_transaction_fees_use_first_matching_status(spark, stored):
    source = stored(
        make_tx("f", pays=[("A", 10), (None, 20), ("C", 30)]),
        make_tx("ok", "f:0 f:1", [("X", 28)]),
        make_tx("over", "f:2", [("X", 31)]),
        make_tx("partly found", "f:0 lost:0", [("X", 50)]),
        make_tx("without outputs", "f:0"),
    )
    assert rows(ledger.transaction_fees(spark, source)) == [
        ("f", 0, 60, None, "coinbase"),
        ("ok", 30, 28, 2, "ok"),
        ("over", 30, 31, -1, "overspent"),
        ("partly found", 10, 50, None, "incomplete"),
        ("without outputs", 10, 0, None, "incomplete"),
    ]


def test_address_statement_debits_output_once_at_first_spend(spark, stored):
    source = stored(
        make_tx("f", pays=[("A", 10), ("A", 5), (None, 3)], height=1),
        make_tx("later claim", "f:0", height=7),
        make_tx("s", "f:0", [("A", 4), ("a", 6)], height=3),
    )
    expected = [("A", 1, 15, 0, 15), ("A", 3, 4, 10, 9), ("a", 3, 6, 0, 6)]
    assert rows(ledger.address_statement(spark, source)) == expected


def test_dust_exposure_counts_distinct_co_spent_addresses(spark, stored):
    dust_outputs = [(f"T{n}", 546) for n in range(10)]
    source = stored(
        make_tx("f", pays=["X", "Y", "Z", "T9", None]),
        make_tx("mail", pays=[*dust_outputs, ("T0", 1), ("X", 547), ("W", 0)]),
        make_tx("unspent", pays=dust_outputs),
        make_tx("too few", pays=[*dust_outputs[:9], (None, 5)]),
        make_tx("large sweep", "mail:0 mail:10 f:0 f:1 f:3 f:4"),
        make_tx("small sweep", "mail:1 mail:0 f:1 f:2"),
    )
    assert rows(forensics.dust_exposure(spark, source)) == [
        ("mail", 10, 3, 3),
        ("unspent", 10, 0, 0),
    ]


def test_dust_exposure_avoids_row_explosion_on_sweep_of_many_dusting_txs(spark):
    outputs_df = spark.range(50_000).selectExpr(
        "string(id div 10) AS txid",
        "id % 10 AS n",
        "string(id) AS address",
        "1L AS value_sat",
    )
    inputs_df = spark.range(5_000).selectExpr(
        "'sweep' AS txid", "string(id) AS prev_txid", "0L AS prev_n"
    )
    exposure_df = heuristics.dust_exposure(Ledger(inputs_df, outputs_df))
    assert [row[1:] for row in rows(exposure_df)] == [(10, 1, 4_999)] * 5_000
    assert max(n_rows for _, n_rows in get_operator_row_counts(exposure_df)) <= 50_000


def test_aggregates_multisig_outputs_per_member(spark, stored):
    source = stored(
        make_tx(
            "f",
            pays=[
                ("A | B", 1),
                ("B | A", 2),
                ("A | B", 4),
                ("A |  | C | A", 8),
                ("D", 16),
            ],
        )
    )
    expected = [("A", 3, 4, 15, 2), ("B", 2, 3, 7, 1), ("C", 1, 1, 8, 1)]
    assert rows(ledger.multisig_members(spark, source)) == expected


def test_counts_distinct_cosigners_across_large_overlapping_multisigs(spark, stored):
    members = [f"M{n:04d}" for n in range(3_000)]
    source = stored(
        make_tx(
            "f",
            pays=[(" | ".join(members[:2_000]), 1), (" | ".join(members[1_000:]), 1)],
        )
    )
    in_one = [(1, 1, 1, 1_999)] * 1_000
    in_both = [(2, 2, 2, 2_999)] * 1_000
    assert [
        row[1:] for row in rows(ledger.multisig_members(spark, source))
    ] == in_one + in_both + in_one


def test_cluster_run_diff_classifies_changes_between_runs(spark, stored):
    previous_clusters = zip("ABCDEFGHIZA", (1, 1, 2, 3, 4, 4, 5, 6, 6, 7, 9))
    source = stored(
        make_tx("f", pays="ABCDEFGHIJ"),
        *(
            make_tx(f"of {inputs}", inputs)
            for inputs in ["f:0 f:1 f:9", "f:2 f:3", "f:4", "f:5", "f:6 f:7", "f:8"]
        ),
        stored_clusters=[
            {"id": address, "component": component}
            for address, component in previous_clusters
        ],
    )
    assert rows(clustering.cluster_run_diff(spark, source)) == [
        (1, "A", 2, "same"),
        (2, "C", 1, "merged"),
        (3, "C", 1, "merged"),
        (4, "E", 1, "split"),
        (4, "F", 1, "split"),
        (5, "G", 1, "merged"),
        (6, "G", 1, "mixed"),
        (6, "I", 1, "split"),
    ]


def test_finds_height_gaps_of_any_size_between_valid_block_files(spark, stored):
    # The truncated file is synthetic test data.
    payloads = [
        *map(block_json, (3, 4, 4, 7, 65_535, 65_537, 400_000)),
        block_json(5)[:-1],
    ]
    gaps_df = ingest.height_gaps(spark, stored(block_files=make_uploads(*payloads)))
    assert rows(gaps_df) == [
        (5, 6, 2),
        (8, 65_534, 65_527),
        (65_536, 65_536, 1),
        (65_538, 399_999, 334_462),
    ]


def test_custom_sql_query_sees_each_input_once(spark, stored):
    source = stored(
        make_tx("f", pays=[("A", 10), ("B", 20)]), make_tx("s", "f:0 f:1 lost:0")
    )
    query = "SELECT txid, count(*), count(address), sum(value_sat) FROM join_result GROUP BY txid"
    assert rows(ledger.query_resolved(spark, source, query)) == [
        ("f", 1, 0, None),
        ("s", 3, 2, 30),
    ]


def test_chain_tip_is_included_without_confirmation_delay(spark, stored):
    source = stored(
        chain_blocks=[{"height": h, "hash": "h", "confirmations": 1} for h in (0, 3, 9)]
    )
    assert rows(chain.settled_blocks(spark, source).select("height", "depth")) == [
        (0, 9),
        (3, 6),
        (9, 0),
    ]
    assert rows(chain.confirmed_blocks(spark, source).select("height")) == [(0,), (3,)]


def test_clustering_variants_only_split_or_only_merge_baseline_clusters(spark, awkward):
    def is_refinement(finer: dict, coarser: dict) -> bool:
        return all(
            coarser[address] == coarser[component]
            for address, component in finer.items()
        )

    baseline = dict(rows(clustering.cluster_addresses(spark, awkward)))
    without_coinjoins = dict(rows(clustering.cluster_without_coinjoins(spark, awkward)))
    assert without_coinjoins.keys() == baseline.keys() and is_refinement(
        without_coinjoins, baseline
    )
    assert is_refinement(
        dict(rows(clustering.cluster_recent_spending(spark, awkward))), baseline
    )
    assert is_refinement(
        baseline, dict(rows(clustering.cluster_with_change(spark, awkward)))
    )
    assert dict(rows(clustering.cluster_height_range(spark, awkward))) == baseline


def test_closing_balance_equals_sum_of_unspent_outputs(spark, awkward):
    closing_balances = {
        address: balance
        for address, *_, balance in rows(ledger.address_statement(spark, awkward))
    }
    utxo_totals = dict(
        rows(ledger.unspent_outputs(spark, awkward).groupBy("address").sum("value_sat"))
    )
    assert closing_balances and closing_balances == {
        address: utxo_totals.get(address, 0) for address in closing_balances
    }
