import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellwether.llm import substring_dedup
from bellwether.llm.arrays import sizes_to_offsets
from bellwether.llm.fm_index import FMIndex, WaveletTree
from bellwether.llm.substring_dedup import (
    deduplicate_substrings,
    remove_repeats_with_stats,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def deduplicate_brute_force(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed]
        )
    return deduplicated


def make_overlapping_texts(seed):
    """Generate texts that mix random words with slices of shared passages, periodic runs and irregular whitespace."""
    rng = random.Random(seed)
    shared_passages = [
        random_words(-1, 300),
        random_words(-2, 19),
        ["la"] * 260,
        ["a", "b", "c"] * 9,
        random_words(-3, 400, vocabulary=2),
    ]
    texts = []
    for i in range(80):
        words = []
        for passage in rng.choices(
            [*shared_passages, random_words(i + 10, 60)], k=rng.randrange(4)
        ):
            start = rng.choice([0, rng.randrange(len(passage))])
            words += passage[start : start + rng.choice([19, 20, 21, 45, 400])]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return [
        *texts,
        *texts[:10],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text_of(["z"] * 21),
        text_of(random_words(1, 30_000) * 2),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=25), min_size=1, max_size=6
    ),
    st.integers(1, 6),
)
def test_matching_statistics_return_longest_earlier_matches(passages, n_indexed):
    symbols = np.concatenate(passages)
    offsets = sizes_to_offsets(list(map(len, passages)))
    positions = np.arange(len(symbols))
    indexed_offsets = offsets[: n_indexed + 1]
    index = FMIndex(
        symbols[: indexed_offsets[-1]],
        indexed_offsets,
        positions[: indexed_offsets[-1]],
        alphabet=4,
    )
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage))
    ]
    expected = [
        max(
            (
                len(commonprefix([suffix, earlier]))
                for earlier in suffixes[: min(pos, indexed_offsets[-1])]
            ),
            default=0,
        )
        for pos, suffix in enumerate(suffixes)
    ]
    assert index.matching_statistics(symbols, offsets, positions).tolist() == expected


def test_wavelet_tree_ranks_are_correct_and_size_is_near_entropy():
    symbols = np.minimum(np.random.default_rng(0).zipf(2.0, 5000), 999)
    counts = np.bincount(symbols)
    tree = WaveletTree(symbols, sizes_to_offsets(counts))
    positions = np.arange(0, 5000, 7)
    (ranks,) = tree.rank(symbols[positions], positions[None])
    assert ranks.tolist() == [
        (symbols[:pos] == symbols[pos]).sum() for pos in positions
    ]
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert tree.offset[-1] < entropy + 2 * len(symbols)


def test_removes_only_later_occurrences_of_full_windows(spark):
    texts = ["a b c d", "x  a\nb c\ty", "b c", "A b c d\n", "p q r p q r s"]
    result = (
        remove_repeats_with_stats(documents(spark, texts), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.n_words, row.n_removed, row.removed_spans) for row in result
    ] == [
        ("a b c d", 4, 0, []),
        ("x  y", 5, 3, [(1, 4)]),
        ("b c", 2, 0, []),
        ("A ", 4, 3, [(1, 4)]),
        ("p q r s", 7, 3, [(3, 6)]),
    ]


@pytest.mark.parametrize(
    "occurrences",
    [substring_dedup.SHARD_OCCURRENCES, 2],
    ids=["plain", "frequent anchors"],
)
def test_matches_brute_force(spark, monkeypatch, as_if_huge, occurrences):
    monkeypatch.setattr(substring_dedup, "SHARD_OCCURRENCES", occurrences)
    texts = make_overlapping_texts(occurrences)
    result = column(remove_repeats_with_stats(documents(spark, texts)), "text")
    assert list(map(words_of, result)) == deduplicate_brute_force(texts, 20)
    assert result[90 : 90 + len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (2, "a b c"),
        (2, "a b c"),
        (3, "a b c x"),
        (3, "d e f"),
        (None, "g h i"),
    ]
    input_df = with_conflicting_columns(table(spark, rows, "doc_id int, text string"))
    assert rows_of(
        remove_repeats_with_stats(input_df, window=3),
        "doc_id",
        "text",
        "n_words",
        "others",
    ) == [
        (2, "a b c", 3, "extra"),
        (2, "a b c", 3, "extra"),
        (3, "d e f", 3, "extra"),
        (3, "x", 4, "extra"),
        (None, "", 3, "extra"),
        (None, "g h i", 3, "extra"),
    ]


def test_drops_emptied_documents_and_shuffles_text_once(spark, as_if_huge):
    result = deduplicate_substrings(
        documents(spark, ["a b c", "a b c", "", None]), window=3
    )
    assert sorted(result.collect()) == [(0, "a b c"), (2, ""), (3, None)]
    assert (
        "ReusedExchange [doc_id"
        in result._jdf.queryExecution().executedPlan().toString()
    )
