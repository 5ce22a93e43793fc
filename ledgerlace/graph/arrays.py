"""Vectorized algorithms on the subgraph held by a single task, with integer-encoded vertices."""

import numpy as np
import pyarrow as pa

UNREACHED = np.iinfo(np.int64).max


def encode_vertices(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode ``edges (src, dst)``, returning the vertex ids and the src and dst indices."""
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    return endpoints.dictionary, *np.split(endpoints.indices.to_numpy().astype(int), 2)


def label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex in ``range(size)`` with the smallest index in its connected component."""
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root


def shortest_distances(
    size: int,
    src: np.ndarray,
    dst: np.ndarray,
    lengths: np.ndarray,
    sources: np.ndarray,
) -> np.ndarray:
    """Return each vertex's distance from the nearest source over undirected edges, or ``UNREACHED``."""
    endpoints = np.append(src, dst)
    order = np.argsort(endpoints)
    neighbours = np.append(dst, src)[order]
    lengths = np.tile(lengths, 2)[order]
    degrees = np.bincount(endpoints, minlength=size)
    end_offsets = np.cumsum(degrees)

    distances = np.full(size, UNREACHED)
    distances[sources] = 0
    frontier = sources
    while len(frontier):
        counts = degrees[frontier]
        arcs = np.repeat(end_offsets[frontier] - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        candidates = np.repeat(distances[frontier], counts) + lengths[arcs]
        is_shorter = candidates < distances[neighbours[arcs]]
        np.minimum.at(distances, neighbours[arcs[is_shorter]], candidates[is_shorter])
        frontier = np.unique(neighbours[arcs[is_shorter]])
    return distances


class ArrayForest:
    """Aggregations over a forest in which ``parent[v]`` is the parent of vertex v, or -1 for a root."""

    def __init__(self, parent: np.ndarray):
        self._size = len(parent)
        by_parent = np.argsort(parent)
        self.children = by_parent[parent[by_parent] >= 0]
        self.parents = parent[self.children]
        # Binary lifting: entry k holds the vertices with an ancestor 2^k levels up, and those ancestors.
        self._ancestors: list[tuple[np.ndarray, np.ndarray]] = []
        while len(descendants := np.flatnonzero(parent >= 0)):
            self._ancestors.append((descendants, parent[descendants]))
            parent = np.where(parent >= 0, parent[parent], -1)

    def over_subtrees(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate ``values`` over each vertex and all its descendants."""
        values = values.copy()
        for descendants, ancestors in self._ancestors:
            combine.at(values, ancestors, values[descendants])
        return values

    def sizes_and_preorder(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each vertex's subtree size and its preorder index within its tree."""
        sizes = self.over_subtrees(np.ones(self._size, int), np.add)
        offsets = np.cumsum(sizes[self.children]) - sizes[self.children]
        preorder = np.zeros(self._size, int)
        preorder[self.children] = (
            1 + offsets - offsets[np.searchsorted(self.parents, self.parents)]
        )
        for descendants, ancestors in self._ancestors:
            preorder[descendants] += preorder[ancestors]
        return sizes, preorder
