"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each row is a *segment* that holds the postings for a few megabytes of text.
Building and searching therefore need no shuffle, and the postings of a frequent term are distributed like the corpus.
Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.batches import Columns, map_batches
from bellwether.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from bellwether.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, select_with_key
from bellwether.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from bellwether.runtime import (
    checkpoint_rows,
    new_scratch_dir,
    register_module_by_value,
)

register_module_by_value(__name__)

QUERY_BLOCK_BYTES = 2 * 2**20
CANDIDATES_AT_ONCE = 500_000

_SEGMENT_SCHEMA = (
    f"documents array<struct<{DOCUMENT_KEY_SCHEMA}, n_words bigint>>, "
    "terms array<binary>, frequencies array<int>, positions array<int>"
)
# Each row is megabytes in size, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index, stored in Parquet with one segment per row."""

    segments: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str | None = None) -> PhraseIndex:
        """Index all documents into a new directory (a scratch directory by default). Null text has no words."""
        folder = folder or new_scratch_dir(documents.sparkSession)
        map_batches(
            select_with_key(documents, "text"), _build_inverted_index, _SEGMENT_SCHEMA
        ).write.options(**_PARQUET_OPTIONS).parquet(folder)
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return the document key and ``n_words`` of every indexed row."""
        return self.segments.select(F.inline("documents"))

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find all occurrences of each ``window``-word n-gram in the query items (``item_id``, ``text``).

        A non-empty item shorter than ``window`` is searched as a single phrase. Words must match in order, with at
        most ``slop`` intervening words in total. Each result row has the document key, ``item_id``, the word positions
        ``start`` and ``stop`` (exclusive), and the number of ``skipped`` words, which is 0 for an exact match.

        Items are processed in blocks of about ``QUERY_BLOCK_BYTES``, with one index scan per block.
        """
        items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
        num_blocks = math.ceil(
            (items.selectExpr("sum(octet_length(text) + 16)").first()[0] or 1)
            / QUERY_BLOCK_BYTES
        )
        schema = f"{DOCUMENT_KEY_SCHEMA}, item_id {dict(items.dtypes)['item_id']}, start int, stop int, skipped int"
        matches = []
        for block_id in range(num_blocks):
            phrases = _Phrases(
                items.filter(
                    f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
                ).toArrow(),
                window,
            )
            matches.append(
                checkpoint_rows(
                    map_batches(
                        self.segments, partial(_search_segments, phrases, slop), schema
                    )
                )
            )
        return reduce(DataFrame.union, matches)


def _build_inverted_index(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = TokenizedTexts(batch["text"], NON_ALPHANUMERIC, fold_case=True)
    term_ids, terms = words.numbered()
    segment = {
        "documents": pa.StructArray.from_arrays(
            [*batch.select(DOCUMENT_KEY).columns, words.counts],
            [*DOCUMENT_KEY, "n_words"],
        ),
        "terms": terms,
        "frequencies": np.bincount(term_ids),
        "positions": np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32),
    }
    yield {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in segment.items()
    }


class _Phrases:
    """The distinct n-grams of each item, as rows of ``vocabulary`` indices. Short phrases are padded with -1."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(
            items["text"].combine_chunks(), NON_ALPHANUMERIC, fold_case=True
        )
        term_ids, self.vocabulary = words.numbered()
        phrase_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_idx = parent_indices(phrase_counts)
        positions = concat_ranges(words.bounds[:-1], phrase_counts)[
            :, None
        ] + np.arange(window)
        terms = np.where(
            positions < words.bounds[item_idx + 1, None],
            term_ids.take(positions, mode="clip"),
            -1,
        )
        distinct = np.unique(
            np.column_stack([item_idx, terms]).astype(np.int32), axis=0
        )
        self.item_ids = items["item_id"].combine_chunks().take(distinct[:, 0])
        self.terms = distinct[:, 1:]


class _Postings:
    """The posting lists of one segment. Word positions are numbered consecutively across its documents."""

    def __init__(self, frequencies: np.ndarray, positions: np.ndarray):
        self.frequencies = frequencies
        self.positions = positions
        self.bounds = sizes_to_offsets(frequencies)
        self.entries = np.append(
            parent_indices(frequencies) << 32 | positions, len(frequencies) << 32
        )

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or the sentinel 2**31 if none exists."""
        term_prefixes = terms.astype(np.int64) << 32
        return np.minimum(
            self.entries[np.searchsorted(self.entries, term_prefixes + positions)]
            - term_prefixes,
            2**31,
        )

    def occurrences(
        self, terms: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ``terms`` row index, start and stop of each match, in batches of bounded size.

        Candidate starts are the postings of a phrase's rarest term, minus that term's offset in the phrase. They are
        pruned against the other posting lists in ascending frequency order, and a final pass in word order finds the
        stop position of each match.
        """
        frequency_order = np.argsort(np.append(self.frequencies, 2**31)[terms], axis=1)
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        counts = self.frequencies[rarest_terms]
        for chunk in slice_by_size(counts, max(CANDIDATES_AT_ONCE // (slop + 1), 1)):
            phrase_idx = chunk.start + parent_indices(counts[chunk])
            start = (
                self.positions[
                    concat_ranges(self.bounds[rarest_terms[chunk]], counts[chunk])
                ]
                - frequency_order[phrase_idx, 0]
            )
            candidate_starts = start[:, None] - np.arange(slop + 1)
            phrase_idx, start = np.divmod(
                np.unique(
                    (phrase_idx[:, None] << 32 | candidate_starts)[
                        candidate_starts >= 0
                    ]
                ),
                2**32,
            )
            for offsets in frequency_order.T[1:]:
                term = terms[phrase_idx, offsets[phrase_idx]]
                expected_pos = start + offsets[phrase_idx]
                is_match = (term < 0) | (
                    self.next_position(term, expected_pos) <= expected_pos + slop
                )
                phrase_idx = phrase_idx[is_match]
                start = start[is_match]
            stop = start
            for term in terms[phrase_idx].T:
                stop = np.where(term < 0, stop, self.next_position(term, stop) + 1)
            is_match = self.next_position(terms[phrase_idx, 0], start) == start
            is_match &= stop - start <= (terms[phrase_idx] >= 0).sum(axis=1) + slop
            yield phrase_idx[is_match], start[is_match], stop[is_match]


def _search_segments(
    phrases: _Phrases, slop: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for segment in zip(*batch.columns):
        documents, vocabulary, frequencies, positions = (
            column.values for column in segment
        )
        segment_term_ids = pc.index_in(
            phrases.vocabulary, vocabulary.cast(pa.large_binary())
        ).fill_null(-1)
        terms = np.append(segment_term_ids.to_numpy(), np.int32(-1))[phrases.terms]
        candidate_phrases = np.flatnonzero(
            ((terms >= 0) == (phrases.terms >= 0)).all(axis=1)
        )
        terms = terms[candidate_phrases]
        doc_offsets = sizes_to_offsets(documents.field("n_words").to_numpy())
        for phrase_idx, start, stop in _Postings(
            frequencies.to_numpy(), positions.to_numpy()
        ).occurrences(terms, slop):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            within_doc = stop <= doc_offsets[doc_idx + 1]
            phrase_idx, start, stop, doc_idx = (
                phrase_idx[within_doc],
                start[within_doc],
                stop[within_doc],
                doc_idx[within_doc],
            )
            yield {
                name: documents.field(name).take(doc_idx) for name in DOCUMENT_KEY
            } | {
                "item_id": phrases.item_ids.take(candidate_phrases[phrase_idx]),
                "start": start - doc_offsets[doc_idx],
                "stop": stop - doc_offsets[doc_idx],
                "skipped": stop - start - (terms[phrase_idx] >= 0).sum(axis=1),
            }
