"""Word shingles and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from bellwether.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    mix64,
    numbered,
    concat_ranges,
    slice_by_size,
)
from bellwether.llm.words import TokenizedTexts, hash_ngrams
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

# A pair is pruned if its estimated similarity is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 6
# Sized so that a batch of shingles stays in the CPU cache across all permutations.
_SHINGLE_BATCH_SIZE = 2**16


class MinHasher:
    """Build ``width``-word shingle sets and MinHash sketches tuned for a Jaccard similarity of ``threshold``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with at least one word but fewer than ``width``
    produces a single shingle. Enough LSH bands of ``band_rows`` MinHash values are used to keep the false negative
    rate at the threshold below ``miss_rate``. A signature stores ``bits`` bits of each MinHash value.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        width: int = 5,
        bits: int = 2,
        band_rows: int = 6,
        miss_rate: float = 1e-6,
    ):
        if not 0 < threshold <= 1 or min(width, bits, band_rows) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes at least 1."
            )
        self.threshold = Fraction(str(threshold))
        self.width = width
        self.bits = bits
        self.band_rows = band_rows
        self.bands = (
            1
            if threshold == 1
            else math.ceil(math.log(miss_rate) / math.log(1 - threshold**band_rows))
        )
        self.permutations = 64 * math.ceil(self.bands * band_rows / 64)
        self._by_chance = 2.0**-bits
        match_rate = self._by_chance + (1 - self._by_chance) * threshold
        standard_error = math.sqrt(
            match_rate * (1 - match_rate) / self.permutations
        ) / (1 - self._by_chance)
        self.lowest_estimate = threshold - ESTIMATE_MARGIN * standard_error

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = TokenizedTexts(texts, fold_case=True)
        hashes, starts, counts = self._padded(words, words.hashes())
        return _sort_and_deduplicate(hash_ngrams(hashes, self.width)[starts], counts)

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`hashed_sets`, but return dense, collision-free shingle ids comparable only within this call."""
        words = TokenizedTexts(texts, fold_case=True)
        word_ids, starts, counts = self._padded(words, words.numbered()[0] + 1)
        shingles = word_ids[starts[:, None] + np.arange(self.width)]
        shingle_ids, _ = numbered(
            from_byte_buffers(
                shingles, np.arange(len(starts) + 1) * self.width * word_ids.itemsize
            )
        )
        return _sort_and_deduplicate(shingle_ids.copy(), counts)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash value for every permutation, rehashed so that the low bits are uniform."""
        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        factors = seeds.astype(np.uint32) | np.uint32(1)
        hashes32 = shingles.astype(np.uint32)
        minima = np.zeros((self.permutations, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for chunk in slice_by_size(np.diff(offsets)[non_empty], _SHINGLE_BATCH_SIZE):
            set_ids = non_empty[chunk]
            values, starts = (
                hashes32[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]],
                offsets[set_ids] - offsets[set_ids[0]],
            )
            permuted = np.empty_like(values)
            minima[:, set_ids] = [
                np.minimum.reduceat(np.multiply(values, factor, permuted), starts)
                for factor in factors
            ]
        return mix64(minima.T + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per set and band. Sets share a key if all of the band's MinHash values match."""
        banded = minima[:, : self.bands * self.band_rows].reshape(
            len(minima), self.bands, self.band_rows
        )
        return np.ascontiguousarray(banded.sum(axis=2)).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into 64-bit integers, ordered by bit plane."""
        planes = np.concatenate(
            [(minima >> plane & 1).astype(np.uint8) for plane in range(self.bits)],
            axis=1,
        )
        return np.ascontiguousarray(np.packbits(planes, axis=1)).view(np.int64)

    def similarity(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``signature`` to each of ``others``, correcting for b-bit collisions."""
        planes = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.permutations // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
            / self.permutations
        )
        return (match_rate - self._by_chance) / (1 - self._by_chance)

    def _padded(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad short texts and return the padded word values, shingle start offsets and per-text shingle counts."""
        sizes = np.where(words.counts > 0, np.maximum(words.counts, self.width), 0)
        counts = np.maximum(sizes - self.width + 1, 0)
        padded = np.insert(values, np.repeat(words.bounds[1:], sizes - words.counts), 0)
        return padded, concat_ranges(sizes_to_offsets(sizes)[:-1], counts), counts


def _sort_and_deduplicate(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(counts)
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    unique_indices = np.flatnonzero(is_new)
    return values[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
