"""Byte-level byte-pair encoding (BPE) and decoding.

If two bytes are never adjacent in any token, no merge can join them, so the text can be split between them.
Each distinct fragment is encoded once, independently of the others, and the token ids are concatenated.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.batches import limit_arrow_batch_size
from bellwether.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    concat_by_offsets,
    to_byte_buffers,
)
from bellwether.llm.byte_pairs import (
    PIECE_CACHE_SIZE,
    MERGED_SENTINEL,
    BytePairModel,
    split_chunks,
)
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)


def encode(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding tokens or truncating.

    Special tokens in the text map to their own ids. Null and empty texts produce an empty array, and invalid UTF-8
    is encoded as U+FFFD. Rows are encoded independently with no shuffle, so duplicates are preserved and empty input
    gives empty output. An existing ``token_ids`` column is replaced.
    """
    model = _load_byte_level_model(tokenizer_path)
    adjacency = build_byte_adjacency(model.token_ids)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(PIECE_CACHE_SIZE)
        def encode_fragment(fragment: bytes) -> bytes:
            slots, _ = model.merge(fragment)
            return array(
                "i", [token_id for token_id in slots if token_id != MERGED_SENTINEL]
            ).tobytes()

        return (
            _encode_batch(texts, model, adjacency, encode_fragment) for texts in batches
        )

    return limit_arrow_batch_size(documents_df).withColumn(
        "token_ids", encode_texts("text")
    )


def decode(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    An existing ``decoded`` column is replaced.
    """
    id_to_token = {
        token_id: token
        for token, token_id in _load_byte_level_model(tokenizer_path).token_ids.items()
    }
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(unknown_id + 1)],
        pa.large_binary(),
    )

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten_token_ids(id_lists)
        tokens = vocab.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        texts = concat_by_offsets(tokens, offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return limit_arrow_batch_size(documents_df).withColumn(
        "decoded", decode_ids("token_ids")
    )


def pack_token_ids(documents_df: DataFrame) -> DataFrame:
    """Pack ``token_ids`` into a ``packed_ids`` column of little-endian uint32 values for use in training files.

    Null ids and null arrays produce no bytes. An existing ``packed_ids`` column is replaced.
    """

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten_token_ids(id_lists)
        return from_byte_buffers(ids.astype("<u4"), 4 * offsets).cast(pa.binary())

    return limit_arrow_batch_size(documents_df).withColumn(
        "packed_ids", pack_ids("token_ids")
    )


def build_byte_adjacency(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a 256x256 matrix where ``[a, b]`` is true if byte ``b`` directly follows byte ``a`` in any token."""
    data, offsets = to_byte_buffers(pa.array(list(tokens), pa.binary()))
    interior_positions = np.delete(np.arange(len(data) + 1), offsets)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[interior_positions - 1], data[interior_positions]] = True
    return adjacency


def split_at_unmergeable_bytes(
    pieces: pa.Array, adjacency: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split pieces between bytes that cannot merge. Return the fragments and each piece's offsets into them."""
    data, offsets = to_byte_buffers(pieces)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~adjacency[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_batch(
    texts: pa.Array,
    model: BytePairModel,
    adjacency: np.ndarray,
    encode_fragment: Callable[[bytes], bytes],
) -> pa.ListArray:
    chunk_indices, chunks, chunk_offsets = split_chunks(texts)
    pieces = list(map(model.pieces, chunks))
    piece_offsets = sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
    fragments, fragment_offsets = split_at_unmergeable_bytes(
        pa.array(chain.from_iterable(pieces), pa.large_binary()), adjacency
    )
    encoded_fragments = pa.array(
        map(encode_fragment, fragments.to_numpy(zero_copy_only=False)),
        pa.large_binary(),
    )
    encoded_chunks = concat_by_offsets(
        encoded_fragments, fragment_offsets[piece_offsets]
    )
    id_bytes, byte_offsets = to_byte_buffers(encoded_chunks.take(chunk_indices))
    return pa.ListArray.from_arrays(
        byte_offsets[chunk_offsets] // 4, id_bytes.view(np.int32)
    )


def _load_byte_level_model(path: str) -> BytePairModel:
    model = BytePairModel(path)
    if model.word_end:
        raise ValueError(
            f"{path} drops case and white space, so its ids cannot be decoded."
        )
    return model


def _flatten_token_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened non-null ids and each list's offsets into them."""
    ids = id_lists.flatten()
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    null_positions = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    return ids.drop_null().to_numpy(), offsets - np.searchsorted(
        null_positions, offsets
    )
