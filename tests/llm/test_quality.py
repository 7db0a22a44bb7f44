import numpy as np
import pytest

from bellwether.llm.quality import fit_beta_prior, drop_low_quality, evaluate_quality
from bellwether.llm.url_filter import url_host
from tests.llm.corpora import random_words, table, text_of, with_conflicting_columns
from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
GOOD_TEXT = text_of(random_words(0, 50))


def test_computes_metrics_and_applies_base_rules(spark):
    repeated_words = random_words(1, 25)
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \t\n\n\v\f\r": (0, 0, 0, 0, 0, True),
        "é🙂 #* $%&|<>": (2, 11, 8, 0, 0, True),
        "a\n \na\n \na\r\na": (4, 4, 0, 2, 4, True),
        "a b c x a b c": (7, 7, 0, 0, 6, True),
        "ab c d a bc d": (6, 8, 0, 0, 0, True),
        text_of(random_words(0, 49)): (
            49,
            len("".join(random_words(0, 49))),
            0,
            0,
            0,
            True,
        ),
        GOOD_TEXT: (50, len(GOOD_TEXT) - 49, 0, 0, 0, False),
        text_of(repeated_words, random_words(2, 50), repeated_words): (
            100,
            len("".join(repeated_words * 2 + random_words(2, 50))),
            0,
            0,
            50,
            False,
        ),
        text_of(repeated_words, random_words(2, 49), repeated_words): (
            99,
            len("".join(repeated_words * 2 + random_words(2, 49))),
            0,
            0,
            50,
            True,
        ),
        "la\n" * 100_000: (100_000, 200_000, 0, 99_999, 100_000, True),
    }
    result = evaluate_quality(
        table(
            spark,
            [(doc_id, text, None) for doc_id, text in enumerate(expected)],
            DOCUMENTS_SCHEMA,
        )
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = [row[1:] for row in rows_of(result, "doc_id", *metric_columns)]
    assert actual == [(*row, not row[-1]) for row in expected.values()]


def test_drops_low_quality_host_but_keeps_host_with_few_samples(spark, as_if_huge):
    bad_text = text_of(f"{word}$$$" for word in random_words(1, 60))
    texts_by_host = {
        f"site{i}": [GOOD_TEXT] * 20 + [bad_text] * (i % 4) for i in range(30)
    }
    texts_by_host |= {
        "farm": [GOOD_TEXT] * 4 + [bad_text] * 36,
        "unlucky": [GOOD_TEXT, bad_text, bad_text],
    }
    rows = [
        (0, text, f"https://{host}.example/")
        for host, texts in texts_by_host.items()
        for text in texts
    ]
    result = evaluate_quality(
        table(spark, rows, "doc_id bigint, text string, url string"), url_host("url")
    ).collect()
    assert len(result) == len(rows)
    assert {row.host for row in result if not row.kept} == {"farm.example"}
    assert not any(row.kept for row in result if row.host == "farm.example")
    rates = {row.host: row.host_failure_rate for row in result}
    assert (
        0
        < rates["site0.example"]
        < rates["unlucky.example"]
        < 0.5
        < rates["farm.example"]
        < 0.9
    )


def test_recovers_beta_prior_from_host_stats(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        table(spark, host_stats, "documents bigint, failures bigint")
    ) == pytest.approx((2, 8), rel=0.1)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, GOOD_TEXT, "a"),
        (1, GOOD_TEXT, "a"),
        (1, "short", "a"),
        (None, GOOD_TEXT, None),
        (None, None, None),
    ]
    input_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    result = drop_low_quality(input_df)
    assert result.columns == input_df.columns
    assert rows_of(result, "doc_id", "text", "kept") == [
        (1, GOOD_TEXT, "extra"),
        (1, GOOD_TEXT, "extra"),
        (None, GOOD_TEXT, "extra"),
    ]
