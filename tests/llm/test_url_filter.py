import math
import random
import re

import pytest

from bellwether.llm.boosting import BoostedTrees
from bellwether.llm.reports import URL_RULES, url_verdicts
from bellwether.llm.url_filter import (
    SPAM_WORDS,
    UrlModel,
    classify_urls,
    label_by_keywords,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import rows_of

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed, count):
    """Yield (url, blocked) pairs: benign URLs and three kinds of spam, not separable by any single feature."""
    rng = random.Random(seed)
    for _ in range(count):
        name, path = (
            "".join(rng.choices("aeinorst", k=rng.randint(4, 12))) for _ in range(2)
        )
        spam_urls = [
            f"https://{rng.getrandbits(48):x}.example/{rng.getrandbits(24)}",
            f"https://{name}.example/{path}?a=b&c=d&e=f",
            f"https://{name}.invalid/{path}",
        ]
        benign_url = (
            f"https://{name}.example/{path}{rng.choice(['', '.html', '?page=2'])}"
        )
        yield rng.choice([(benign_url, False), (rng.choice(spam_urls), True)])


def test_url_parsing_and_rule_matching_edge_cases(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://org/fr/a\nb#top": ("org", "/fr/a\nb", "org/fr/", "allow"),
        "http://É.example.com/de/": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://dotnet/"
        + "🙂" * 50_000: ("dotnet", "/" + "🙂" * 50_000, None, "allow"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [*enumerate(expected), (0, None)], "page_id int, url string")
    )
    classified_df = classify_urls(
        pages_df, UrlModel.fit(table(spark, [("x", None)], LABELLED_SCHEMA)), URL_RULES
    )
    actual = [
        row[1:]
        for row in rows_of(classified_df, "page_id", "host", "path", "rule", "verdict")
    ]
    assert actual == [expected[None], *expected.values()]
    assert set(pages_df.columns) < set(classified_df.columns)


def test_weak_labels_match_only_whole_words_in_host(spark):
    labels = {
        "http://my-Poker7.example/": True,
        "http://roads.example/poker": False,
        None: False,
    }
    assert (
        dict(label_by_keywords(table(spark, labels.items(), LABELLED_SCHEMA)).collect())
        == labels
    )


def test_model_blocks_spam_hosts_and_allows_benign_hosts_on_sample_table(
    spark, sample_dir
):
    unmatched_rows = url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    assert {
        row.verdict
        for row in unmatched_rows
        if set(re.split("[.-]", row.host)) & set(SPAM_WORDS)
    } == {"block"}
    assert {row.verdict for row in unmatched_rows if "-" not in row.host} == {"allow"}


def test_model_is_accurate_on_holdout_and_rules_take_precedence(spark, as_if_huge):
    model = UrlModel.fit(
        table(spark, make_labelled_urls(0, 600), LABELLED_SCHEMA), trees=3
    )
    holdout = [
        *make_labelled_urls(1, 400),
        ("https://99999.example.org/fr/9?a=1&b=2&c=3", False),
    ]
    *predictions, rule_match = (
        classify_urls(table(spark, holdout, LABELLED_SCHEMA), model, URL_RULES)
        .orderBy("rule")
        .collect()
    )
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 396
    assert (rule_match.verdict, rule_match.block_probability > 0.5) == ("allow", True)


def test_each_tree_takes_newton_step_on_residuals(spark):
    train_df = table(
        spark,
        [(0, 5, False), (1, 5, True)] * 20,
        "useful int, constant int, label boolean",
    )
    model = BoostedTrees.fit(
        train_df, ["constant", "useful"], "label", trees=2, depth=1, learning_rate=1.0
    )
    log_odds = 0.0
    for tree in model.trees:
        probability = 1 / (1 + math.exp(-log_odds))
        log_odds += 20 * (1 - probability) / (20 * probability * (1 - probability) + 1)
        assert tree.splits == {1: ("useful", 0)}
    assert len(model.trees) == 2
    assert train_df.filter("label").select(model.probability()).first()[
        0
    ] == pytest.approx(1 / (1 + math.exp(-log_odds)))
