"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from bellwether.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    mix64,
    numbered,
    to_byte_buffers,
)
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

# All separator sets are ASCII, so texts can be split directly on their UTF-8 bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. Null texts have no words.

    Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``, and word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        data, self.text_bounds = to_byte_buffers(texts)
        self.data = data.tobytes().lower() if fold_case else data.tobytes()
        self.separators = separators
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        return numbered(
            from_byte_buffers(
                self.data.translate(None, self.separators),
                sizes_to_offsets(self.ends - self.starts),
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        codes, vocabulary = self.numbered()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[codes]

    def passages(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> pa.BinaryArray:
        """Return the text spanned by each ``[start, stop)`` range of word indices."""
        byte_ranges = zip(
            self.starts[start_indices].tolist(), self.ends[stop_indices - 1].tolist()
        )
        return pa.array(
            [self.data[start:end] for start, end in byte_ranges], pa.binary()
        )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each sliding window of ``ngram_size`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
