"""Count BPE tokens without materializing token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.batches import limit_arrow_batch_size
from bellwether.llm.arrays import sizes_to_offsets
from bellwether.llm.byte_pairs import PIECE_CACHE_SIZE, BytePairModel, split_chunks


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without truncating it or adding any tokens.

    A word's token count is its number of initial symbols minus its number of merges. A special token in the text
    counts as one. Null and empty texts count as 0, and invalid UTF-8 bytes are treated as U+FFFD. Rows are processed
    independently with no shuffle, so duplicate rows are preserved and empty input returns an empty result. An
    existing ``n_tokens`` column is overwritten.
    """
    model = BytePairModel(tokenizer_path)

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(PIECE_CACHE_SIZE)
        def count_piece_tokens(piece: bytes) -> int:
            symbols, num_merges = model.merge(piece)
            return len(symbols) - num_merges

        for texts in batches:
            chunk_ids, chunks, row_offsets = split_chunks(texts)
            tokens_per_chunk = np.array(
                [sum(map(count_piece_tokens, model.pieces(chunk))) for chunk in chunks],
                np.int64,
            )
            yield pa.array(
                np.diff(sizes_to_offsets(tokens_per_chunk[chunk_ids])[row_offsets])
            )

    return limit_arrow_batch_size(documents).withColumn(
        "n_tokens", count_tokens_udf("text")
    )
