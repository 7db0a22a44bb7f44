"""Language identification with one unigram model per language over a fixed vocabulary of subword pieces.

A word's probability is the sum over all its segmentations, computed with the forward algorithm. A text's probability
is the product over its words. Piece probabilities are estimated by expectation-maximisation, as in Kudo, "Subword
Regularization" (2018). The vocabulary itself is never trained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.batches import Columns, limit_arrow_batch_size, map_batches
from bellwether.llm.arrays import (
    from_byte_buffers,
    numbered,
    parent_indices,
    concat_ranges,
    to_byte_buffers,
    slice_by_size,
)
from bellwether.llm.lattice import MIN_PROBABILITY, Lattice, PieceVocabulary
from bellwether.llm.words import NON_LETTERS, TokenizedTexts
from bellwether.runtime import checkpoint_rows, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
# Limits the size of the model sent to the executors: 64 MB for a vocabulary of 32,000 pieces.
MAX_LANGUAGES = 256
# Longer words, such as those in scripts without spaces, are split into parts of about this size.
MAX_PART_BYTES = 32
LATTICE_BATCH_BYTES = 2**18


def read_piece_vocabulary(model_path: str) -> PieceVocabulary:
    """Load a SentencePiece vocabulary without control, unknown or byte pieces. Word-start markers become spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return PieceVocabulary(
        model.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids
    )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the sorted ``languages``, with ``priors`` and one row of piece ``probabilities`` each."""

    vocabulary: PieceVocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language for each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        row_ids, part_ids, parts = _split_word_parts(texts)
        sizes = pc.binary_length(parts).to_numpy()
        lattices = [
            Lattice(parts[chunk], self.vocabulary)
            for chunk in slice_by_size(sizes, LATTICE_BATCH_BYTES)
        ]
        log_joint = np.empty((len(self.languages), len(texts)))
        for lang_id, probabilities in enumerate(self.probabilities):
            part_log_probs = np.concatenate(
                [[], *(lattice.log_likelihoods(probabilities) for lattice in lattices)]
            )
            log_joint[lang_id] = np.log(self.priors[lang_id]) + np.bincount(
                row_ids, part_log_probs[part_ids], len(texts)
            )
        has_letters = np.bincount(row_ids, minlength=len(texts)) > 0
        predicted_ids = np.where(
            has_letters, log_joint.argmax(axis=0), len(self.languages)
        )
        posterior = has_letters / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return pa.array([*self.languages, UNDETERMINED]).take(predicted_ids), posterior


def fit_languages(
    labelled: DataFrame,
    vocabulary: PieceVocabulary,
    passes: int = 3,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on all labelled rows (``text``, ``lang``) with ``passes`` iterations of expectation-maximisation.

    The corpus is read once, in full, and aggregated into word counts per language. Rows with a null in either column
    or with no letters are ignored, and rows are not deduplicated. ``smoothing`` is added to every piece's count.
    """
    texts = labelled.filter("lang IS NOT NULL").select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    batch_counts = map_batches(
        texts, _count_parts, "lang string, part binary, uses bigint"
    )
    part_counts = checkpoint_rows(
        batch_counts.groupBy("lang", "part").agg(F.sum("uses").alias("uses"))
    )
    lang_counts = dict(
        sorted(part_counts.groupBy("lang").sum("uses").take(MAX_LANGUAGES + 1))
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = list(lang_counts)
    priors = np.array(list(lang_counts.values())) / max(sum(lang_counts.values()), 1)
    shape = len(languages), len(vocabulary.pieces)
    model = LanguageModel(vocabulary, languages, priors, np.full(shape, 1 / shape[1]))
    for _ in range(passes):
        expected = map_batches(
            part_counts,
            partial(_compute_expected_counts, model),
            "language int, piece int, uses double",
        )
        lang_ids, piece_ids, piece_counts = (
            expected.groupBy("language", "piece").sum("uses").toArrow().columns
        )
        counts = np.full(shape, float(smoothing))
        counts[lang_ids.to_numpy(), piece_ids.to_numpy()] += piece_counts.to_numpy()
        probabilities = np.maximum(
            counts / counts.sum(axis=1, keepdims=True), MIN_PROBABILITY
        )
        model = LanguageModel(vocabulary, languages, priors, probabilities)
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Existing columns with those names are overwritten. Null texts and texts with no letters get ``und`` and 0, as do
    all texts if the model has no languages. Ties go to the language that sorts first. Rows are scored independently
    and without truncation, so duplicates are preserved and empty input produces empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(model.identify(texts), ["lang_pred", "score"])

    prediction = identify(F.make_valid_utf8("text"))
    return limit_arrow_batch_size(documents).withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _split_word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Extract words containing a letter, lowercase them, prepend a space and split long ones at character boundaries.

    Returns the row index and part index of each occurrence, and the array of parts.
    """
    words = TokenizedTexts(texts, NON_LETTERS, fold_case=True)
    word_ids, unique_words = words.numbered()
    unique_words = unique_words.view(pa.large_string())
    prefixed = pc.binary_replace_slice(pc.utf8_lower(unique_words), 0, 0, " ")
    data, offsets = to_byte_buffers(
        pc.if_else(pc.match_substring_regex(unique_words, r"\pL"), prefixed, "")
    )
    counts = -(-np.diff(offsets) // MAX_PART_BYTES)
    part_starts = np.repeat(offsets[:-1], counts) + MAX_PART_BYTES * concat_ranges(
        0, counts
    )
    for _ in range(3):
        part_starts -= data[part_starts] & 0xC0 == 0x80
    first_part = np.cumsum(counts) - counts
    n_parts = counts[word_ids]
    parts = from_byte_buffers(data, np.append(part_starts, len(data)))
    return (
        np.repeat(parent_indices(words.counts), n_parts),
        concat_ranges(first_part[word_ids], n_parts),
        parts,
    )


def _count_parts(batch: pa.RecordBatch) -> Iterator[Columns]:
    row_ids, part_ids, parts = _split_word_parts(batch["text"])
    lang_ids, languages = numbered(batch["lang"])
    pairs, counts = np.unique(
        part_ids * len(languages) + lang_ids[row_ids], return_counts=True
    )
    yield {
        "lang": languages.take(pairs % len(languages)),
        "part": parts.take(pairs // len(languages)),
        "uses": counts,
    }


def _compute_expected_counts(
    model: LanguageModel, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for lang in batch["lang"].unique():
        lang_id = model.languages.index(lang.as_py())
        lang_batch = batch.filter(pc.equal(batch["lang"], lang))
        lattice = Lattice(lang_batch["part"], model.vocabulary)
        counts = lattice.expected_counts(
            model.probabilities[lang_id], lang_batch["uses"].to_numpy()
        )
        piece_ids = np.flatnonzero(counts)
        yield {
            "language": np.full(len(piece_ids), lang_id),
            "piece": piece_ids,
            "uses": counts[piece_ids],
        }
