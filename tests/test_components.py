"""Test connected components against a reference DFS. Small tasks force the passes a large graph needs."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlace.errors import NotConvergedError
from ledgerlace.graph import components
from ledgerlace.graph.components import (
    label_components,
    cluster_members,
    connected_components,
)
from tests.awkward import EDGE_CASE_ADDRESSES
from tests.support import reference_connected_components, create_df, rows
from tests.support import settings as session_settings

MEMBERSHIPS_SCHEMA = "link string, id string"


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_labels_each_component_with_smallest_vertex_id(edges):
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    memberships = [(edge, vertex) for edge in edges for vertex in edge]
    expected = reference_connected_components(
        memberships + [(None, vertex) for vertex in range(30)]
    )
    assert dict(enumerate(label_components(30, left, right))) == expected


@pytest.mark.parametrize("seed, rows_per_task", [(0, 40), (1, 150), (2, 10_000)])
def test_random_memberships(spark, seed, rows_per_task):
    rng = Random(seed)
    ids = EDGE_CASE_ADDRESSES + [f"v{i}" for i in range(400)]
    links = [None] * 20 + ids[:300]
    memberships = [(rng.choice(links), rng.choice(ids)) for _ in range(550)]
    memberships_df = create_df(
        spark, memberships + memberships[:50] + [("A", None)], MEMBERSHIPS_SCHEMA
    )
    labels = rows(cluster_members(memberships_df, rows_per_task=rows_per_task))
    assert labels == sorted(reference_connected_components(memberships).items())


@pytest.mark.parametrize(
    "name", ["lpad({}, 5, '0')", "md5(string({}))"], ids=["sorted", "shuffled"]
)
def test_long_path_converges_in_few_passes(spark, name):
    edges = spark.range(9_999).selectExpr(
        f"{name.format('id')} src", f"{name.format('id + 1')} dst"
    )
    vertices = edges.selectExpr("src AS id")
    labels = rows(
        connected_components(vertices, edges, rows_per_task=2_000, max_passes=8)
    )
    assert len(labels) == 10_000
    assert {component for _, component in labels} == {labels[0][0]}


@pytest.mark.parametrize(
    "columns, size",
    [
        (["string(id) AS link", "explode(array('hub', 'leaf' || id)) AS id"], 30_001),
        (["'one' AS link", "if(id = 0, 'hub', 'leaf' || id) AS id"], 30_000),
        (["'one' AS link", "'hub' AS id"], 1),
    ],
    ids=["hub", "huge link", "copies"],
)
def test_skewed_groups_are_split_and_merged(spark, columns, size):
    labels = cluster_members(
        spark.range(30_000).selectExpr(*columns), rows_per_task=5_000
    )
    assert rows(labels.groupBy("component").count()) == [("hub", size)]


def test_direction_self_loops_and_duplicate_edges_do_not_affect_components(spark):
    vertices = create_df(spark, [("a",), ("alone",), ("alone",), (None,)], "id string")
    edges = [("b", "a"), ("a", "b"), ("b", "c"), ("b", "c"), ("e", "e"), ("x", None)]
    labels = connected_components(
        vertices, create_df(spark, edges, "src string, dst string")
    )
    assert rows(labels) == [
        ("a", "a"),
        ("alone", "alone"),
        ("b", "a"),
        ("c", "a"),
        ("e", "e"),
    ]


def test_raises_when_not_converged(spark):
    path_df = spark.range(200).selectExpr(
        "string(id) link", "explode(array('v' || id, 'v' || (id + 1))) id"
    )
    with pytest.raises(NotConvergedError):
        cluster_members(path_df, rows_per_task=20, max_passes=1)


def test_range_contraction_uses_bounded_memory():
    def generate_batches():
        for start in range(0, 60_000, 1_000):
            ids = [f"{i:01000d}" for i in range(start, start + 1_000)]
            yield pa.record_batch(
                {"link": ["one"] * 1_000, "id": ids, "place": [0] * 1_000}
            )

    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    roots = set()
    linked_roots = set()
    for batch in components._contract_range(generate_batches()):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        (linked_roots if batch["id"].null_count else roots).update(
            batch["root"].unique().to_pylist()
        )
    assert peak_bytes < 50_000_000
    assert roots == linked_roots


def test_few_rows_with_long_ids_are_sliced_by_byte_size(spark, monkeypatch):
    original_contract_slice = components._contract_slice

    def contract_with_size_check(batches):
        buffered_batches = list(batches)
        if sum(batch.nbytes for batch in buffered_batches) > 200_000:
            raise MemoryError("A task holds far more than a slice.")
        return original_contract_slice(buffered_batches)

    monkeypatch.setattr(components, "SLICE_BYTES", 100_000)
    monkeypatch.setattr(components, "_contract_slice", contract_with_size_check)
    memberships_df = spark.range(2_000).selectExpr(
        "string(id % 3) AS link", "lpad(id, 500, '0') AS id"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        labels = rows(cluster_members(memberships_df))
    assert labels == [(f"{i:0500d}", f"{i % 3:0500d}") for i in range(2_000)]
