import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellwether.llm import language_id
from bellwether.llm.language_id import fit_languages, predict_languages
from bellwether.llm.lattice import (
    MAX_WORD_BYTES,
    MIN_PROBABILITY,
    Lattice,
    PieceVocabulary,
)
from bellwether.llm.reports import language_predictions, read_corpus_table
from tests.llm.corpora import (
    column,
    documents,
    needs_tokenizers,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

VOCABULARY = PieceVocabulary([b"ab", b"ba", b"aba", b"bbab", b" a", "да".encode()])
LABELLED_SCHEMA = "lang string, text string"


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return [
        [prefix_id, *rest]
        for prefix_id in prefix_ids
        for rest in enumerate_segmentations(word[len(VOCABULARY.pieces[prefix_id]) :])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)))
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word in words:
        segmentations = [
            (pieces, probabilities[pieces].prod())
            for pieces in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for pieces, probability in segmentations:
            np.add.at(counts, pieces, 3 * probability / likelihoods[-1])
    lattice = Lattice(pa.array(words), VOCABULARY)
    np.testing.assert_allclose(
        lattice.log_likelihoods(probabilities), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities, np.full(len(words), 3)), counts
    )


@pytest.mark.parametrize("probability", [MIN_PROBABILITY, 1.0])
def test_max_length_word_does_not_underflow_or_overflow(probability):
    lattice = Lattice(pa.array([b"z" * MAX_WORD_BYTES]), VOCABULARY)
    (log_likelihood,) = lattice.log_likelihoods(
        np.full(len(VOCABULARY.pieces), probability)
    )
    assert log_likelihood == pytest.approx(
        MAX_WORD_BYTES * math.log(probability), abs=1e-9
    )


@needs_tokenizers
def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = language_predictions(spark, sample_dir).join(labels, "doc_id").collect()
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark):
    labelled = [("one", "abab aba"), ("two", "да дада"), ("two", "да дада")]
    labelled += [(None, "abab"), ("mute", None), ("mute", "1")]
    model = fit_languages(
        with_conflicting_columns(table(spark, labelled, LABELLED_SCHEMA)), VOCABULARY
    )
    assert model.languages == ["one", "two"]
    texts = [
        None,
        "",
        "12 — 🙂 …",
        "ABA!",
        "ДА",
        "да" * 200_000,
        "да " + "abab " * 50_000,
    ]
    predictions = predict_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    assert column(predictions, "lang_pred") == [
        "und",
        "und",
        "und",
        "one",
        "two",
        "two",
        "one",
    ]
    assert [round(score) for score in column(predictions, "score")] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert column(predict_languages(documents(spark, [None]), model), "lang_pred") == [
        "und"
    ]


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([("b", "x"), ("a", "x")], ("a", 0.5)), ([], ("und", 0.0))],
)
def test_handles_tied_scores_and_empty_training_set(spark, labelled, expected):
    model = fit_languages(table(spark, labelled, LABELLED_SCHEMA), VOCABULARY, passes=1)
    assert rows_of(
        predict_languages(documents(spark, ["x"]), model), "lang_pred", "score"
    ) == [expected]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(
            table(spark, [("a", "x"), ("b", "x")], LABELLED_SCHEMA), VOCABULARY
        )
