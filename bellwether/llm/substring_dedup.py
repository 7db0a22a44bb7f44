"""Exact substring deduplication across a corpus, with one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content instead:

1. A window's *anchor* is its minimizer: the minimum hash of the shorter word n-grams it contains. Identical windows
   have the same anchor, and adjacent windows usually share one.
2. Windows whose anchor occurs only once cannot be duplicates. The rest are grouped into passages and routed to a
   shard keyed by one of the anchor's locations, so that a duplicated passage stays together.
3. Each shard indexes its distinct passages and queries that index with all of its passages. A matching statistic of
   at least the window length marks a duplicate. Hashes are only used for routing; words are compared exactly.
4. A frequent anchor is salted across several shards to limit skew. The first occurrence of each window in those
   shards goes through a second pass, which is sharded by the hash of the full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.batches import Columns, map_batches, map_groups
from bellwether.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    numbered,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from bellwether.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_by_key,
    select_with_key,
)
from bellwether.llm.fm_index import FMIndex
from bellwether.llm.words import TokenizedTexts, hash_ngrams
from bellwether.runtime import checkpoint_rows, register_module_by_value

register_module_by_value(__name__)

# Tuning parameters that do not affect results: the number of windows per passage, the number of consecutive words
# in a document that map to one shard key, and the target number of occurrences of an anchor per shard.
MAX_WINDOWS_PER_PASSAGE = 96
HOME_WORDS = 512
SHARD_OCCURRENCES = 128

_ANCHOR_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, windows int, anchor bigint, recurs boolean"
)
# A row with null `words` is a confirmed duplicate span. `dealt` marks passages whose anchor was salted.
_PASSAGE_SCHEMA = f"shard bigint, {DOCUMENT_KEY_SCHEMA}, start int, stop int, words binary, dealt boolean"
_REPORT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def remove_repeats_with_stats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``,
    then by start position. Every row is returned with the duplicates removed from ``text`` and the remaining
    whitespace preserved, plus ``n_words``, ``n_removed`` and ``removed_spans`` (input word positions, stop exclusive).
    These overwrite input columns of the same names.

    Null or empty text has no words and is left unchanged. Null ids sort last. Duplicate rows are treated as one
    document, so they get the same result and are not deduplicated against each other. Different texts with the same
    id are ordered by their hash. Texts are never truncated for the search, and empty input returns an empty result.
    """
    stats_columns = ("n_words", "n_removed", "removed_spans")
    return _deduplicate_texts(documents, window).select(
        *_restore_input_columns(documents.drop(*stats_columns)), *stats_columns
    )


def deduplicate_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Like :func:`remove_repeats_with_stats`, but return only input columns and drop rows that lose all their words."""
    return (
        _deduplicate_texts(documents, window)
        .filter("n_removed < n_words OR n_words = 0")
        .select(*_restore_input_columns(documents))
    )


def _deduplicate_texts(documents: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    passthrough = F.struct(
        *(
            f"`{name.replace('`', '``')}`"
            for name in documents.columns
            if name != "text"
        )
    )
    keyed_docs = select_with_key(documents, "text", passthrough.alias("others"))

    # Both joins use all columns of keyed_docs, so Spark can shuffle the texts once and reuse the exchange.
    routed = join_by_key(
        keyed_docs,
        _route_passages_to_shards(keyed_docs.drop("others"), window),
        "inner",
    )
    passages = map_batches(routed, _extract_passages, _PASSAGE_SCHEMA)
    first_pass = map_groups(
        passages,
        "shard",
        partial(_find_repeated_spans, window),
        _PASSAGE_SCHEMA,
        order=(*DOCUMENT_KEY, "start"),
    )
    second_pass = map_groups(
        first_pass, "shard", partial(_find_repeated_spans, window), _PASSAGE_SCHEMA
    )
    repeated_spans = second_pass.groupBy(*DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_set(struct(start, stop))) AS repeats")
    )
    schema = (
        f"{keyed_docs.select('others').schema.toDDL()}, text string, {_REPORT_SCHEMA}"
    )
    return map_batches(
        join_by_key(keyed_docs, repeated_spans, "left"), _remove_repeated_spans, schema
    )


def _restore_input_columns(documents: DataFrame) -> list[Column]:
    return [
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in documents.columns
    ]


def _route_passages_to_shards(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's word ranges that may contain a duplicate window, with the target shard of each."""
    anchors = map_batches(texts, partial(_find_anchor_runs, window), _ANCHOR_SCHEMA)
    # Without the checkpoint, AQE could not split the skewed partition of a frequent anchor in the join below.
    shared_anchors = checkpoint_rows(
        anchors.groupBy("anchor")
        .agg(
            F.expr("count(*) > 1 OR bool_or(recurs) AS shared"),
            F.expr(f"min(hash(doc_id, variant, start DIV {HOME_WORDS})) AS home"),
            F.expr(
                f"shiftleft(1L, int(ceil(log2(ceil(count(*) / {SHARD_OCCURRENCES}))))) AS salts"
            ),
        )
        .filter("shared")
        .drop("shared")
    )
    return (
        anchors.join(shared_anchors, "anchor")
        .withColumn("stretch", F.expr(f"start DIV {MAX_WINDOWS_PER_PASSAGE}"))
        .withColumn(
            "shard",
            F.expr(
                "xxhash64(home, salts, pmod(xxhash64(doc_id, variant, stretch), salts))"
            ),
        )
        .groupBy(*DOCUMENT_KEY, "stretch", "shard", F.expr("salts > 1 AS dealt"))
        .agg(
            F.expr("min(start) AS start"),
            F.expr(f"max(start + windows) + {window - 1} AS stop"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("collect_list(struct(shard, start, stop, dealt)) AS routes"))
    )


def _find_anchor_runs(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield runs of consecutive windows that share an anchor, split every ``MAX_WINDOWS_PER_PASSAGE`` windows.

    In periodic text, a run can contain its anchor several times and so duplicate itself. ``recurs`` flags this case.
    """
    words = TokenizedTexts(batch["text"])
    ngram_size = max(2 * window // 5, 1)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
    min_hashes = ngram_hashes[: max(len(words.starts) - window + 1, 0)].copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    window_counts = np.maximum(words.counts - window + 1, 0)
    row_idx = parent_indices(window_counts)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    anchors = min_hashes[window_starts]
    run_starts = np.flatnonzero(run_start_mask(row_idx, anchors))
    chunks_per_run = -(
        -np.diff(run_starts, append=len(row_idx)) // MAX_WINDOWS_PER_PASSAGE
    )
    run_starts = np.repeat(
        run_starts, chunks_per_run
    ) + MAX_WINDOWS_PER_PASSAGE * concat_ranges(0, chunks_per_run)
    window_counts = np.diff(run_starts, append=len(row_idx))
    ngram_counts = window_counts + window - ngram_size
    is_anchor = ngram_hashes[
        concat_ranges(window_starts[run_starts], ngram_counts)
    ] == np.repeat(anchors[run_starts], ngram_counts)
    yield _take_keys(batch, row_idx[run_starts]) | {
        "start": window_starts[run_starts] - words.bounds[row_idx[run_starts]],
        "windows": window_counts,
        "anchor": anchors[run_starts],
        "recurs": np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), sizes_to_offsets(ngram_counts))
        )
        > 1,
    }


def _extract_passages(batch: pa.RecordBatch) -> Iterator[Columns]:
    batch = batch.filter(_document_start_mask(batch))
    words = TokenizedTexts(batch["text"])
    row_idx = parent_indices(batch["routes"].value_lengths().to_numpy())
    shard, start, stop, is_salted = batch["routes"].flatten().flatten()
    passages = words.passages(
        words.bounds[row_idx] + start.to_numpy(),
        words.bounds[row_idx] + stop.to_numpy(),
    )
    yield _take_keys(batch, row_idx) | {
        "shard": shard,
        "start": start,
        "stop": stop,
        "words": passages,
        "dealt": is_salted,
    }


def _find_repeated_spans(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the duplicate spans in a batch of complete shards, plus the windows that need a cross-shard check."""
    yield batch.filter(batch["words"].is_null())
    passages = batch.filter(batch["words"].is_valid()).sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    if not passages.num_rows:
        return
    words = TokenizedTexts(passages["words"])
    symbols, vocabulary = words.numbered()
    row_idx = parent_indices(words.counts)
    start = concat_ranges(passages["start"].to_numpy(), words.counts)
    positions = np.cumsum(_document_start_mask(passages))[row_idx] << 32 | start

    _, distinct_rows = np.unique(numbered(passages["words"])[0], return_index=True)
    word_idx = concat_ranges(words.bounds[distinct_rows], words.counts[distinct_rows])
    index = FMIndex(
        symbols[word_idx],
        sizes_to_offsets(words.counts[distinct_rows]),
        positions[word_idx],
        len(vocabulary),
    )
    is_duplicate = index.matching_statistics(symbols, words.bounds, positions) >= window

    run_bounds = np.append(
        np.flatnonzero(run_start_mask(row_idx, is_duplicate)), len(row_idx)
    )
    first_window = run_bounds[:-1][is_duplicate[run_bounds[:-1]]]
    last_window = run_bounds[1:][is_duplicate[run_bounds[:-1]]] - 1
    yield _take_keys(passages, row_idx[first_window]) | {
        "shard": passages["doc_id"].fill_null(0).to_numpy()[row_idx[first_window]]
        + passages["variant"].to_numpy()[row_idx[first_window]],
        "start": start[first_window],
        "stop": start[last_window] + window,
        "words": pa.nulls(len(first_window)),
        "dealt": np.zeros(len(first_window), bool),
    }
    is_salted = passages["dealt"].to_numpy(zero_copy_only=False)
    candidate_idx = concat_ranges(
        words.bounds[:-1][is_salted], words.counts[is_salted] - window + 1
    )
    candidate_idx = candidate_idx[~is_duplicate[candidate_idx]]
    candidate_windows = words.passages(candidate_idx, candidate_idx + window)
    yield _take_keys(passages, row_idx[candidate_idx]) | {
        "shard": hash_ngrams(TokenizedTexts(candidate_windows).hashes(), window)[
            ::window
        ].view(np.int64),
        "start": start[candidate_idx],
        "stop": start[candidate_idx] + window,
        "words": candidate_windows,
        "dealt": np.zeros(len(candidate_idx), bool),
    }


def _remove_repeated_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Merge each document's sorted duplicate spans and remove them from the text, along with trailing whitespace."""
    words = TokenizedTexts(batch["text"])
    row_idx = parent_indices(batch["repeats"].value_lengths().fill_null(0).to_numpy())
    span_starts, span_stops = (
        words.bounds[row_idx] + endpoints.to_numpy()
        for endpoints in batch["repeats"].flatten().flatten()
    )
    running_max_stop = np.maximum.accumulate(span_stops)
    is_new_span = run_start_mask(row_idx) | (span_starts > np.roll(running_max_stop, 1))
    row_idx, span_starts, span_stops = (
        row_idx[is_new_span],
        span_starts[is_new_span],
        running_max_stop[np.roll(is_new_span, -1)],
    )
    span_bounds = np.searchsorted(row_idx, np.arange(batch.num_rows + 1))

    byte_starts = words.starts[span_starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[span_stops],
        words.text_bounds[row_idx + 1],
    )
    retained_bytes = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_stops], [*byte_starts, len(words.data)])
    )
    texts = from_byte_buffers(
        retained_bytes,
        words.text_bounds - sizes_to_offsets(byte_stops - byte_starts)[span_bounds],
    ).view(pa.large_string())
    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[row_idx], span_stops - words.bounds[row_idx]],
        ["start", "stop"],
    )
    yield {
        "others": batch["others"],
        "text": pc.if_else(batch["text"].is_valid(), texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(span_stops - span_starts)[span_bounds]),
        "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }


def _take_keys(batch: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_idx) for name in DOCUMENT_KEY}


def _document_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    key_columns = (
        batch["doc_id"].is_null(),
        batch["doc_id"].fill_null(0),
        batch["variant"],
    )
    return run_start_mask(
        *(column.to_numpy(zero_copy_only=False) for column in key_columns)
    )
