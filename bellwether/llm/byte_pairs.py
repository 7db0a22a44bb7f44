"""Pre-tokenization and merging for byte-pair encoding (BPE) models loaded from ``tokenizers`` JSON files.

Two types are supported: byte-level tokenizers, which preserve every byte, and end-of-word suffix tokenizers, which
lowercase the text, drop whitespace and mark the last symbol of each word. Other configurations are rejected to
avoid incorrect token counts.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bellwether.llm.arrays import from_byte_buffers, numbered, to_byte_buffers
from bellwether.llm.words import WHITE_SPACE
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

# Maximum number of piece results cached per task.
PIECE_CACHE_SIZE = 300_000
MERGED_SENTINEL = -1

# Normalizer and pre-tokenizer settings of the two supported types, as they appear in the JSON files.
_BYTE_LEVEL_OPTIONS = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL_OPTIONS | {"use_regex": True},
}
_WORD_END_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL_OPTIONS | {"use_regex": False},
        ],
    },
}

# Vocabulary files map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_TO_LATIN_1 = {0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)
# Bit flags for the splits allowed after or before each byte: 1 = before whitespace, 2 = before punctuation.
_SPLIT_AFTER_FLAGS = bytes(
    3 if bytes([byte]).isalnum() else byte > 0x20 for byte in range(256)
)
_SPLIT_BEFORE_FLAGS = bytes(
    (byte in WHITE_SPACE) + 2 * (byte in _PUNCTUATION) for byte in range(256)
)


def split_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into chunks and deduplicate them so that each distinct chunk is processed once.

    Splits only where both tokenizer types would in any context: before whitespace that follows non-whitespace, and
    before punctuation that follows an ASCII letter or digit. Returns each chunk's dictionary index, the distinct
    chunks, and each text's offsets into the chunk sequence.
    """
    data, offsets = to_byte_buffers(texts)
    after_flags, before_flags = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (_SPLIT_AFTER_FLAGS, _SPLIT_BEFORE_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_flags[:-1] & before_flags[1:]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_indices, distinct_chunks = numbered(from_byte_buffers(data, boundaries))
    return (
        chunk_indices,
        distinct_chunks.to_numpy(zero_copy_only=False),
        np.searchsorted(boundaries, offsets),
    )


class BytePairModel:
    """The vocabulary and merge rules of a tokenizer file, loaded on the driver and serialised with each task."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is neither a byte-level nor a word-end byte-pair tokenizer."
            )
        model = config["model"]
        vocab = config["model"]["vocab"]
        self.word_end = (model["end_of_word_suffix"] or "").encode()
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.token_ids = {
            _token_to_bytes(token): token_id for token, token_id in vocab.items()
        } | self.special_ids
        self._byte_ids = [self.token_ids[bytes([byte])] for byte in range(256)]
        self._last_byte_ids = [
            self.token_ids[bytes([byte]) + self.word_end] for byte in range(256)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        longest_first = sorted(
            (token.decode() for token in self.special_ids), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._text_rules = Tokenizer.from_str(
            json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )

    def pieces(self, chunk: bytes) -> list[bytes]:
        """Pre-tokenize a chunk into special tokens and normalised words. Merges never cross piece boundaries.

        Plain Latin words take a fast path. Everything else goes through the file's normalizer and pre-tokenizer,
        using the Unicode tables of the ``tokenizers`` library.
        """
        text = chunk.decode(errors="replace")
        if _LATIN_WORD.fullmatch(text):
            return [text.lstrip().lower().encode() if self.word_end else chunk]
        normalizer = self._text_rules.normalizer
        pre_tokenizer = self._text_rules.pre_tokenizer
        pieces = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pieces.append(part.encode())
            else:
                words = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if self.word_end else part
                )
                pieces.extend(_token_to_bytes(word) for word, _ in words)
        return pieces

    def merge(self, piece: bytes) -> tuple[list[int], int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, in O(n log n).

        Returns one slot per initial symbol, holding a token id or ``MERGED_SENTINEL``, and the number of merges.
        Active slots form a doubly linked list. Candidate pairs are kept in a heap, and stale entries are skipped.
        """
        if piece in self.special_ids:
            return [self.special_ids[piece]], 0
        # The trailing sentinel guards both ends: it follows the last symbol and, as index -1, precedes the first.
        slots = [
            *map(self._byte_ids.__getitem__, piece[:-1]),
            self._last_byte_ids[piece[-1]],
            MERGED_SENTINEL,
        ]
        next_links = list(range(1, len(slots) + 1))
        prev_links = list(range(-1, len(slots)))
        get_rank = self._ranks.get
        merges = self._merges
        merge_count = 0
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(slots)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left_id, right_id, merged_id = merges[rank]
            if slots[pos] != left_id or slots[right_pos := next_links[pos]] != right_id:
                continue
            slots[pos], slots[right_pos] = merged_id, MERGED_SENTINEL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            merge_count += 1
            if (rank := get_rank((slots[prev_pos], merged_id))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged_id, slots[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return slots[:-1], merge_count


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def _is_supported(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    expected_config = (
        _WORD_END_CONFIG if model.get("end_of_word_suffix") else _BYTE_LEVEL_CONFIG
    )
    chunk_indices, _, _ = split_chunks(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        model["type"] == "BPE"
        and all(config[step] == settings for step, settings in expected_config.items())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and len(chunk_indices) == len(added_tokens)
    )
