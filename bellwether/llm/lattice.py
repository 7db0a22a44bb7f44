"""Subword segmentation lattices over a fixed vocabulary, scored with the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from bellwether.llm.arrays import BitVector, to_byte_buffers
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

# Probabilities are scaled by BYTE_SCALE per byte to avoid logarithms in the inner loop. Sums stay within float64
# range for words of up to MAX_WORD_BYTES, provided every piece probability is at least MIN_PROBABILITY.
BYTE_SCALE = 1e7
MAX_WORD_BYTES = 40
MIN_PROBABILITY = 1e-14


class PieceVocabulary:
    """A trie of byte-string pieces. All single bytes are added as a fallback, so any text can be segmented.

    Nodes are numbered in breadth-first order, so a child's id is the number of edges up to and including its own.
    """

    def __init__(self, pieces: Iterable[bytes]):
        valid_pieces = {piece for piece in pieces if 0 < len(piece) <= MAX_WORD_BYTES}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = {
            piece[:size] for piece in self.pieces for size in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        edges = np.zeros(256 * len(nodes), bool)
        edges[
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes if prefix]
        ] = True
        self.edges = BitVector(edges)
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.scales = BYTE_SCALE ** np.array([len(piece) for piece in self.pieces])


class Lattice:
    """A segmentation lattice for a batch of non-empty words, each at most ``MAX_WORD_BYTES`` long.

    A word of n bytes has n + 1 states, and each matching piece is an arc between two states. Arcs are grouped by
    start offset and length, and ordered by start offset. Each group has at most one arc per word.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        data, offsets = to_byte_buffers(words)
        self.sizes = np.diff(offsets)
        self.scales = vocabulary.scales
        self.first_states = offsets[:-1] + np.arange(len(words))
        self.last_states = self.first_states + self.sizes
        self.arcs = []
        for start in range(self.sizes.max()):
            word_ids = np.flatnonzero(self.sizes > start)
            node = np.zeros(len(word_ids), np.int64)
            end = start
            while len(word_ids):
                edge = 256 * node + data[offsets[word_ids] + end]
                in_trie = np.flatnonzero(vocabulary.edges[edge])
                word_ids = word_ids[in_trie]
                node = vocabulary.edges.rank(edge[in_trie] + 1)
                end = end + 1
                piece_ids = vocabulary.piece_at[node]
                matched = np.flatnonzero(piece_ids >= 0)
                self.arcs.append(
                    (
                        self.first_states[word_ids[matched]] + start,
                        end - start,
                        piece_ids[matched],
                    )
                )
                active = np.flatnonzero(self.sizes[word_ids] > end)
                word_ids, node = word_ids[active], node[active]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under the piece probabilities, marginalised over its segmentations."""
        return np.log(
            self._forward(probabilities * self.scales)[self.last_states]
        ) - self.sizes * np.log(BYTE_SCALE)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        weights = probabilities * self.scales
        forward = self._forward(weights)
        backward = np.zeros_like(forward)
        counts = np.zeros_like(weights)
        backward[self.last_states] = word_counts / forward[self.last_states]
        for source, length, piece_ids in reversed(self.arcs):
            arc_backward = weights[piece_ids] * backward[source + length]
            backward[source] += arc_backward
            np.add.at(counts, piece_ids, forward[source] * arc_backward)
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(self.last_states[-1] + 1)
        forward[self.first_states] = 1
        for source, length, piece_ids in self.arcs:
            np.add.at(forward[length:], source, forward[source] * weights[piece_ids])
        return forward
