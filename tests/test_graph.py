"""Test task-local and join-based graph algorithms against brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlace.graph import similarity
from ledgerlace.graph.bipartite import shortest_paths
from ledgerlace.graph.cuts import split_components_by_link
from ledgerlace.graph.cycles import find_three_cycles
from ledgerlace.graph.distances import distances_from
from ledgerlace.graph.forests import Forest, find_roots
from ledgerlace.graph.packing import pack_components
from ledgerlace.graph.ranking import page_rank
from tests.support import reference_connected_components, create_df, sort_rows, rows

IN_TASKS, BY_JOINS = 10_000, 60


def make_sparse_memberships(seed: int) -> list[tuple[str, str, str]]:
    """Generate memberships for one large component with bridges and cycles, plus some small ones."""
    rng = Random(seed)
    pairs = {
        (f"t{link}", f"v{member}")
        for link in range(75)
        for member in rng.sample(range(140), rng.choice([2, 2, 2, 3, 5]))
    }
    pairs |= {
        ("s1", ""),
        ("s1", "x"),
        ("s2", "x"),
        ("s2", "y"),
        ("s3", "y"),
        ("s3", "z"),
    }
    labels = reference_connected_components(pairs)
    assert max(Counter(labels[member] for _, member in pairs).values()) > 2 * BY_JOINS
    return [(labels[member], link, member) for link, member in sorted(pairs)]


@pytest.mark.parametrize(
    "seed, rows_per_task", [(0, IN_TASKS), (1, IN_TASKS), (1, BY_JOINS)]
)
def test_component_splits_match_brute_force_link_removal(spark, seed, rows_per_task):
    memberships = make_sparse_memberships(seed)
    expected = []
    for component, removed_link in {
        (component, link) for component, link, _ in memberships
    }:
        subgraph = [
            (None if link == removed_link else link, v)
            for c, link, v in memberships
            if c == component
        ]
        sizes = Counter(reference_connected_components(subgraph).values()).values()
        expected += [
            (component, removed_link, size) for size in sizes if len(sizes) > 1
        ]
    memberships_df = create_df(
        spark, memberships, "component string, link string, id string"
    )
    assert rows(split_components_by_link(memberships_df, rows_per_task)) == sorted(
        expected
    )


@pytest.mark.parametrize("rows_per_task", [IN_TASKS, BY_JOINS])
def test_shortest_paths_match_breadth_first_search(spark, rows_per_task):
    memberships = make_sparse_memberships(2)
    sources = {
        (c, member)
        for c, _, member in [memberships[0], memberships[40], memberships[90]]
    }
    sources.add(("alone", "alone"))
    members = defaultdict(set)
    for _, link, member in memberships:
        members[link].add(member)
    expected = {member: (0, None, None) for _, member in sources}
    for hops in range(1, len(members) + 1):
        visited = set(expected)
        for parent, link in sorted(
            (parent, link) for link in members for parent in members[link] & visited
        ):
            for member in members[link]:
                expected.setdefault(member, (hops, parent, link))

    paths = shortest_paths(
        create_df(spark, memberships, "component string, link string, id string"),
        create_df(spark, sources, "component string, id string"),
        rows_per_task,
    )
    assert rows(paths) == sort_rows(
        (member, *step) for member, step in expected.items()
    )


def test_computes_distances_along_long_path_into_dense_core(spark):
    path_edges = [(f"p{step}", f"p{step + 1}") for step in range(120)]
    layers = [["p120"], *([f"core{depth}-{i}" for i in range(5)] for depth in range(4))]
    core_edges = [
        (a, b)
        for layer, next_layer in zip(layers, layers[1:])
        for a in layer
        for b in next_layer
    ]
    edges = create_df(
        spark,
        [("c", *e) for e in path_edges + core_edges],
        "component string, src string, dst string",
    )
    sources = create_df(spark, [("c", "p0")], "component string, id string")

    expected = {f"p{step}": step for step in range(120)}
    expected |= {
        vertex: 120 + depth for depth, layer in enumerate(layers) for vertex in layer
    }
    assert rows(distances_from(edges, sources, BY_JOINS)) == sorted(expected.items())


def test_find_roots_resolves_long_chain_and_excludes_cycles(spark):
    chain = [(f"v{step}", f"v{step - 1}" if step else None) for step in range(1_000)]
    links = create_df(
        spark, [*chain, ("x", "y"), ("y", "x"), ("z", "x")], "id string, parent string"
    )
    assert rows(find_roots(links)) == sorted(
        (f"v{step}", "v0", step) for step in range(1_000)
    )


def test_forest_aggregates_subtrees_and_root_paths(spark):
    rng = Random(3)
    parents = {
        v: None if v in (0, 20) else v - rng.randint(1, min(v, 4)) for v in range(40)
    }
    paths = {}
    for vertex, parent in parents.items():
        paths[vertex] = [vertex, *paths.get(parent, [])]
    links = create_df(spark, parents.items(), "id long, parent long")
    forest = Forest(links)
    values = links.selectExpr("id", "id AS amount")

    subtree_sums = [(v, sum(u for u in paths if v in paths[u])) for v in paths]
    assert rows(forest.over_subtrees(values, amount=F.sum)) == subtree_sums
    assert rows(forest.over_root_paths(values, amount=F.sum)) == [
        (v, sum(paths[v])) for v in paths
    ]


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration_with_sharded_hub(spark, iterations):
    rng, n_vertices = Random(4), 30
    weights = np.zeros((n_vertices, n_vertices))
    weights[0, 1:] = 1
    for _ in range(40):
        weights[rng.randrange(15), rng.randrange(n_vertices)] = rng.randint(1, 9)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n_vertices
    )
    expected = np.full(n_vertices, 1 / n_vertices)
    for _ in range(iterations):
        expected = 0.15 / n_vertices + 0.85 * expected @ transition_matrix

    edges = [(f"{a:02}", f"{b:02}", weights[a, b]) for a, b in zip(*weights.nonzero())]
    edges_df = create_df(spark, edges, "src string, dst string, weight double")
    scores = [
        score for _, score in rows(page_rank(edges_df, iterations, rows_per_task=8))
    ]
    assert scores == pytest.approx(expected, rel=1e-12)


def test_three_cycles_match_brute_force(spark):
    rng = Random(5)
    vertices = "abcdefghijkl"
    weights = {
        pair: rng.randrange(9)
        for pair in permutations(vertices, 2)
        if "f" in pair or rng.random() < 0.25
    }
    expected = [
        (a, b, c, min(weights[a, b], weights[b, c], weights[c, a]))
        for a, b, c in permutations(vertices, 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= weights.keys()
    ]
    edges = create_df(
        spark,
        [(*pair, w) for pair, w in weights.items()],
        "src string, dst string, weight long",
    )
    assert rows(find_three_cycles(edges)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_pairs_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "COPIES_PER_SHARD", 3)
    rng = Random(6)
    sets = {
        f"s{i:02}": {0, *rng.sample(range(22), rng.randint(1, 12))} for i in range(60)
    }
    sets |= {f"t{i:02}": sets["s00"] | {1, 2, 3} for i in range(10)}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) / len(x | y) >= threshold
    ]
    items = create_df(
        spark, [(name, i) for name in sets for i in sets[name]], "id string, item long"
    )
    assert rows(similarity.find_similar_pairs(items, threshold, min_size=3)) == expected


def test_small_components_are_packed_into_groups_well_below_task_limit(spark):
    n_edges = 1_000 * spark.sparkContext.defaultParallelism
    small_groups, large_df = pack_components(
        spark.range(n_edges).selectExpr("id div 2 AS component"), 1_000
    )
    sizes = [size for _, size in small_groups.count().collect()]
    assert large_df is None and sum(sizes) == n_edges
    assert max(sizes) < 250
