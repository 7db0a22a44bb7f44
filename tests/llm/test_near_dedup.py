import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bellwether.llm import near_dedup
from bellwether.llm.minhash import MinHasher
from bellwether.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def find_groups_brute_force(texts):
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in (words_of(lower_ascii(text)) for text in texts)
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 85 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_near_duplicate_texts():
    """Generate near-duplicates around the threshold, a transitive chain, and pairs among texts sharing boilerplate."""
    rng = random.Random(0)

    def replace_random_words(words, n_edits):
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"e{rng.random()}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]

    texts = [
        text_of(replace_random_words(random_words(1, 120), rng.randrange(4)))
        for _ in range(60)
    ]
    texts += [
        text_of(random_words(2, 400)[start : start + 104]) for start in range(0, 200, 8)
    ]
    pages = [random_words(3, 100) + random_words(seed, 30) for seed in range(10, 50)]
    texts += [
        *map(text_of, pages),
        *(text_of(replace_random_words(page, 1)) for page in pages[:15]),
    ]
    texts += [
        text_of(random_words(4, 104)),
        text_of(random_words(4, 89)).upper(),
        text_of(random_words(5, 104)),
        text_of(random_words(5, 88)),
    ]
    texts += [
        text_of(random_words(6, 20_000)),
        text_of(random_words(6, 19_000)),
        "a b",
        "A\nB",
        "a b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimates_correct_for_hash_collisions(bits):
    hasher = MinHasher(width=1, bits=bits)
    for shift, similarity in [(0, 1), (20, 2 / 3), (60, 1 / 4), (100, 0)]:
        texts = [
            text_of(f"{pair}-{n}" for n in range(start, start + 100))
            for pair in range(100)
            for start in (0, shift)
        ]
        pairs = hasher.signatures(
            hasher.minima(*hasher.hashed_sets(pa.array(texts)))
        ).reshape(100, 2, -1)
        assert 8 * pairs[0, 0].nbytes == bits * hasher.permutations
        assert np.mean(
            [hasher.similarity(pair[0], pair[1:]) for pair in pairs]
        ) == pytest.approx(similarity, abs=0.02)


def test_band_collision_rate_matches_independent_permutations():
    hasher = MinHasher(0.8, width=1)
    texts = [
        text_of(f"{pair}-{n}" for n in range(start, start + 45))
        for pair in range(3000)
        for start in (0, 5)
    ]
    keys = hasher.band_keys(hasher.minima(*hasher.hashed_sets(pa.array(texts))))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**hasher.band_rows
    assert collisions.min() > 0
    assert collisions.mean() == pytest.approx(hasher.bands * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        hasher.bands * collision_prob * (1 - collision_prob), rel=0.1
    )


@pytest.mark.parametrize(
    "block_members", [near_dedup.BLOCK_MEMBERS, 3], ids=["one tile", "many tiles"]
)
def test_matches_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block_members)
    texts = make_near_duplicate_texts()
    assert rows_of(
        find_near_duplicates(documents(spark, texts), MinHasher(0.85))
    ) == find_groups_brute_force(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark, as_if_huge):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A b"),
        (3, "A b"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string")
    )
    result = drop_near_duplicates(input_df)
    assert result.columns == input_df.columns
    assert rows_of(result, "doc_id", "text") == [
        (2, "a b"),
        (4, None),
        (5, None),
        (None, "a b"),
    ]
