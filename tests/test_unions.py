"""Tests for the union cardinality of shared sets, using Python sets as the reference."""

import random

import pytest

from ledgerlace.graph import unions
from ledgerlace.plans.checkpoints import materialize
from tests.support import create_df, rows


@pytest.mark.parametrize(
    "max_narrow", [0, 6, 1_000], ids=["all wide", "both kinds", "all narrow"]
)
def test_counts_match_python_sets_across_size_thresholds(spark, max_narrow):
    rng = random.Random(0)
    sets = {
        set_id: set(rng.sample(range(40), size))
        for set_id, size in enumerate([0, 1, 3, 6, 7, 20, 20, 30])
    }
    memberships = {
        owner: rng.sample(list(sets), rng.randint(0, 5)) for owner in range(80)
    }
    own_items = {
        owner: set(rng.sample(range(45), rng.randint(0, 4))) for owner in memberships
    }

    def to_pairs_df(mapping: dict, schema: str):
        return create_df(
            spark,
            [(key, value) for key, values in mapping.items() for value in values],
            schema,
        )

    counts = unions.count_other_items(
        to_pairs_df(memberships, "id long, set_id long"),
        to_pairs_df(sets, "set_id long, item long"),
        to_pairs_df(own_items, "id long, item long"),
        max_narrow,
    )
    all_items = {
        owner: own_items[owner].union(*(sets[i] for i in ids))
        for owner, ids in memberships.items()
    }
    assert rows(counts) == [
        (owner, len(items - own_items[owner]))
        for owner, items in all_items.items()
        if items
    ]


def test_large_shared_sets_are_not_materialized_per_owner(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(unions, "materialize", materialize_spy)
    # All owners share three overlapping sets covering the items below 10,000, and each has one unique set.
    owners = spark.range(5_000)
    memberships = owners.selectExpr("id", "explode(array(-1, -2, -3, id)) AS set_id")
    set_items = memberships.selectExpr(
        "set_id", "id + if(set_id < 0, 2500 * (set_id + 3), 10000) AS item"
    )
    counts = unions.count_other_items(
        memberships, set_items, owners.selectExpr("id", "2 * id AS item")
    )
    assert rows(counts) == [(owner, 10_000) for owner in range(5_000)]
    assert max(df.count() for df in materialized) <= 20_000
