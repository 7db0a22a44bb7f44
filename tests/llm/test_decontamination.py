import re

import pytest

from bellwether.llm import phrase_index
from bellwether.llm.decontamination import measure_contamination, drop_contaminated
from bellwether.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
)
from tests.support import rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_matches_brute_force(texts, items, window, slop):
    matches = []
    for item_id, item in enumerate(map(terms_of, items)):
        for phrase in {
            tuple(item[i : i + window]) for i in range(max(len(item) - window + 1, 1))
        } - {()}:
            for doc_id, words in enumerate(map(terms_of, texts)):
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    lookahead = enumerate(
                        words[start : start + len(phrase) + slop], start + 1
                    )
                    stops = [
                        next((stop for stop, word in lookahead if word == term), None)
                        for term in phrase
                    ]
                    if None not in stops:
                        matches.append(
                            (
                                doc_id,
                                item_id,
                                start,
                                stops[-1],
                                stops[-1] - start - len(phrase),
                            )
                        )
    return sorted(matches)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_query_blocks(
    spark, monkeypatch, tmp_path, slop
):
    monkeypatch.setattr(phrase_index, "QUERY_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 2000)
    texts = [
        *(text_of(random_words(seed, seed, vocabulary=5)) for seed in range(60)),
        "W1,w2;  W3-w4",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        *(text_of(random_words(100 + seed, seed, vocabulary=6)) for seed in range(12)),
        "w1 w2 w3 w4",
        *EDGE_CASE_TEXTS,
    ]
    PhraseIndex.build(documents(spark, texts), str(tmp_path / "index"))
    matches = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        table(spark, enumerate(items), ITEMS_SCHEMA), 4, slop
    )
    assert rows_of(matches.drop("variant")) == find_matches_brute_force(
        texts, items, 4, slop
    )


def test_flags_contamination_at_five_percent_overlap(spark):
    item = [f"q{i}" for i in range(15)]
    texts = [
        text_of(item[:13], random_words(0, 247)),
        text_of(item[:13], random_words(1, 248)),
        text_of(random_words(2, 5), item[:12]),
        text_of(item[12:], random_words(3, 5)),
        text_of(item, ["short", "item"], item[1:], random_words(4, 200_000)),
        None,
    ]
    items = table(
        spark,
        [(10, text_of(item)), (10, text_of(item)), (9, "Short, item!"), (8, "?!")],
        ITEMS_SCHEMA,
    )
    report = measure_contamination(PhraseIndex.build(documents(spark, texts)), items)
    assert rows_of(report.drop("variant")) == [
        (0, 260, 13, [10], True),
        (1, 261, 13, [10], False),
        (2, 17, 0, [], False),
        (3, 8, 0, [], False),
        (4, 200_031, 31, [9, 10], False),
        (5, 0, 0, [], False),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "leak"),
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
        (None, "leak"),
        (None, "fine"),
        (3, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string")
    )
    result = drop_contaminated(
        input_df, with_conflicting_columns(table(spark, [(None, "leak")], ITEMS_SCHEMA))
    )
    assert result.columns == input_df.columns
    assert rows_of(result, "doc_id", "text") == [
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
        (3, None),
        (None, "fine"),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [(["some words"], []), ([None, "..."], [(1, "some words")])]
)
def test_drops_nothing_when_corpus_or_benchmark_has_no_words(spark, texts, items):
    assert drop_contaminated(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    ).count() == len(texts)
