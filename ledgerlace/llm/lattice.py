"""Subword segmentation lattices with forward-backward inference in log space (Kudo, 2018)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlace.llm.batches import flatten_bytes


class PieceTrie(NamedTuple):
    """A trie of byte strings, stored as sorted arrays for vectorised traversal.

    Node 0 is the root. ``steps[i]`` is ``256 * parent + byte`` for the transition to node
    ``i + 1``, and ``pieces[i]`` is the id of the piece that ends at that node, or -1.
    """

    steps: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie from distinct ``pieces``. An empty piece never matches."""
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate([b"", *sorted_prefixes])}
        transitions = [
            256 * nodes[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes
        ]
        return cls(
            np.array(transitions),
            np.array(
                [piece_ids.get(prefix, -1) for prefix in sorted_prefixes], np.int32
            ),
        )


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    Nodes are byte boundaries and edges are piece occurrences. The forward and backward passes
    process all words together, one byte at a time. Every single byte must be a piece.
    """

    def __init__(self, words: pa.BinaryArray, trie: PieceTrie):
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets), dtype=np.int32)
        byte_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts, stops, piece_ids = _find_piece_occurrences(
            data, offsets[1:][byte_to_word], trie
        )

        depths = starts - offsets[byte_to_word[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        bounds = np.cumsum(np.bincount(depths)).tolist()
        self._layers = [slice(low, high) for low, high in zip([0, *bounds], bounds)]
        # A word of n bytes has n + 1 nodes, so a node's id is its byte offset plus its word index.
        self._words = byte_to_word[starts[order]]
        self._pieces = piece_ids[order]
        self._sources, self._targets = (
            starts[order] + self._words,
            stops[order] + self._words,
        )
        self._first_nodes = offsets[:-1] + np.arange(len(words))
        self._last_nodes = offsets[1:] + np.arange(len(words))

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over its segmentations."""
        return self._forward(log_probs[self._pieces])[self._last_nodes]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        weights = log_probs[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(
            self._last_nodes, self._targets, self._sources, weights, self._layers[::-1]
        )
        edge_log_probs = forward[self._sources] + weights + backward[self._targets]
        posterior = np.exp(edge_log_probs - forward[self._last_nodes][self._words])
        return np.bincount(
            self._pieces, posterior * word_counts[self._words], len(log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._first_nodes, self._sources, self._targets, weights, self._layers
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node from its word's start node."""
        log_totals = np.full(self._last_nodes[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                log_totals, targets[layer], log_totals[sources[layer]] + weights[layer]
            )
        return log_totals


def _find_piece_occurrences(
    data: np.ndarray, word_ends: np.ndarray, trie: PieceTrie
) -> list[np.ndarray]:
    """Return the start, stop and id of each piece in ``data`` that ends at or before ``word_ends[start]``."""
    starts = stops = np.arange(len(data), dtype=np.int32)
    nodes = np.zeros(len(data), np.int64)
    matches = []
    while len(starts):
        transitions = 256 * nodes + data[stops]
        indices = np.minimum(
            np.searchsorted(trie.steps, transitions), len(trie.steps) - 1
        )
        exists = trie.steps[indices] == transitions
        starts = starts[exists]
        stops = stops[exists] + 1
        indices = indices[exists]
        is_piece = trie.pieces[indices] >= 0
        matches.append(
            (starts[is_piece], stops[is_piece], trie.pieces[indices[is_piece]])
        )
        can_extend = stops < word_ends[starts]
        starts = starts[can_extend]
        stops = stops[can_extend]
        nodes = indices[can_extend] + 1
    return [np.concatenate(column) for column in zip(*matches)]
