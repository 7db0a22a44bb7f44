"""A compressed FM-index over the words of one shard, with search vectorised across passages.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the search Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

from __future__ import annotations

import numpy as np

from bellwether.llm.arrays import BitVector, sizes_to_offsets, run_start_mask
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

_SEPARATOR = 0
_NO_POSITION = np.iinfo(np.int64).max


class WaveletTree:
    """A wavelet tree that supports rank queries over a symbol sequence.

    Each node splits its alphabet range by cumulative frequency rather than at the midpoint, which keeps the bits per
    symbol close to the sequence's entropy. ``cum_counts[c]`` is the number of symbols less than ``c`` in the sequence.
    The alphabet must have at least two symbols.
    """

    def __init__(self, symbols: np.ndarray, cum_counts: np.ndarray):
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        levels, node_count = [], 0
        while len(low):
            split = np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes = cum_counts[high] - cum_counts[low]
            is_right = symbols >= np.repeat(split, sizes)
            node_count += len(low)
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, node_count + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            levels.append((is_right, sizes, split, children))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
        bits, sizes, self.split, self.children = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self.offset = sizes_to_offsets(sizes)
        self.ones_before = self.bits.rank(self.offset)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in column ``i`` of ``positions``."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            ones = (
                self.bits.rank(positions + self.offset[node]) - self.ones_before[node]
            )
            is_right = symbols >= self.split[node]
            positions = np.where(is_right, ones, positions - ones)
            node = self.children[2 * node + is_right]
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, query_ids[done]] = positions.take(done, axis=1)
                active = np.flatnonzero(node >= 0)
                query_ids = query_ids[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks


class FMIndex:
    """An FM-index over passages of symbols in ``[0, alphabet)``, tracking each symbol's position in the corpus.

    Stores the Burrows-Wheeler transform in a wavelet tree instead of the text. A *row* is a suffix array entry. For
    each LCP interval (a range of rows with a common prefix), the index stores its parent interval and its earliest
    corpus position.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        alphabet: int,
    ):
        text = np.insert(symbols + 1, offsets[1:], _SEPARATOR)
        suffix_array, self.common = _build_suffix_and_lcp_arrays(text)
        self.below = sizes_to_offsets(np.bincount(text, minlength=alphabet + 1))
        self.transform = WaveletTree(text[suffix_array - 1], self.below)
        self.positions = np.append(
            np.insert(positions, offsets[1:], _NO_POSITION)[suffix_array], _NO_POSITION
        )
        next_smaller = len(text) - _previous_smaller_indices(self.common[::-1])[::-1]
        self.enclosing = np.stack(
            [_previous_smaller_indices(self.common), next_smaller]
        )
        branches = np.sort(self.enclosing[0] << 32 | self.enclosing[1])
        self.branches = branches[run_start_mask(branches)]
        row_ranges = np.column_stack([self.branches >> 32, self.branches & 0xFFFFFFFF])
        self.earliest_in_branch = np.minimum.reduceat(
            self.positions, row_ranges.ravel()
        )[::2]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each symbol that is indexed at an earlier position.

        Each passage is scanned right to left. The match is extended by backward search as long as it still has an
        earlier occurrence; otherwise it is shortened to the common prefix of the parent LCP interval.
        """
        statistics = np.zeros(len(symbols), np.int64)
        start, cursor = offsets[:-1], offsets[1:] - 1
        length = np.zeros(len(cursor), np.int64)
        rows = np.stack([length, length + self.below[-1]])
        while len(active := np.flatnonzero(cursor >= start)):
            start = start[active]
            cursor = cursor[active]
            length = length[active]
            rows = rows.take(active, 1)
            symbol = symbols[cursor] + 1
            extended = self.below[symbol] + self.transform.rank(symbol, rows)
            has_match = self._earliest(*extended) < positions[cursor]
            should_advance = has_match | (length == 0)
            boundary = np.where(self.common[rows[0]] >= self.common[rows[1]], *rows)
            rows = np.where(has_match, extended, self.enclosing.take(boundary, 1))
            statistics[cursor] = length = np.where(
                has_match, length + 1, np.maximum(self.common[boundary], 0)
            )
            cursor = cursor - should_advance
        return statistics

    def _earliest(self, start_rows: np.ndarray, stop_rows: np.ndarray) -> np.ndarray:
        earliest = np.where(
            start_rows < stop_rows, self.positions[start_rows], _NO_POSITION
        )
        multi_row = np.flatnonzero(stop_rows - start_rows > 1)
        branch = np.searchsorted(
            self.branches, start_rows[multi_row] << 32 | stop_rows[multi_row]
        )
        earliest[multi_row] = self.earliest_in_branch[branch]
        return earliest


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array by prefix doubling.

    Each LCP entry compares a row with the previous row, and the array has a -1 sentinel at each end.
    Every separator sorts as a distinct symbol, so common prefixes never cross passage boundaries.
    """
    separator_counts = np.cumsum(text == _SEPARATOR)
    ranks = [
        np.where(
            text == _SEPARATOR, separator_counts, separator_counts[-1] + text
        ).astype(np.int32)
    ]
    while True:
        step = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-step] |= ranks[-1][step:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = run_start_mask(rank_pairs[suffix_array])
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _previous_smaller_indices(lcp: np.ndarray) -> np.ndarray:
    """Find the index of each entry's previous smaller value by pointer jumping. Both -1 sentinels map to 0."""
    previous = np.arange(len(lcp)) - 1
    previous[[0, -1]] = 0
    active = np.arange(1, len(lcp) - 1)
    while len(active := active[lcp[previous[active]] >= lcp[active]]):
        previous[active] = previous[previous[active]]
    return previous
