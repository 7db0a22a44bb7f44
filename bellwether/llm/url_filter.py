"""Rule-based URL filtering that falls back to boosted trees on lexical features, implemented entirely in Spark SQL."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import evaluated_once
from bellwether.llm.boosting import BoostedTrees
from bellwether.operators.skew import salted_join
from bellwether.runtime import stored

ALLOW, BLOCK = "allow", "block"
# Prior weight, in URLs, for smoothing each suffix's block rate towards 0.5.
SUFFIX_PRIOR_URLS = 10
# Hostname keywords for gambling, pharmacy, adult, piracy and advertising sites.
SPAM_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("pharma", "pills", "viagra"),
    *("escort", "porn", "xxx"),
    *("keygen", "warez"),
    *("ads", "adserver", "tracker"),
)

_ENTROPY_SQL = """aggregate(
    transform(array_distinct(regexp_extract_all(url, '(?s).', 0)), one -> 1 - length(replace(url, one)) / length(url)),
    0D,
    (bits, share) -> bits - share * log2(share)
)"""
_COUNT_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": r"regexp_count(host, r'\.')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "parameters": r"regexp_count(regexp_extract(url, r'^[^?#]*\?([^#]*)'), '[^&;]+')",
}
# Fixed bin widths: 1/8 on a log2 scale for counts, 1/16 bit for entropy, and 1/128 for ratios.
_LEXICAL_BINS = {
    **{
        name: f"8 * log2(1 + {count_expr})"
        for name, count_expr in _COUNT_FEATURES.items()
    },
    "digit_share": "128 * regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"16 * {_ENTROPY_SQL}",
}
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "extension": r"lower(regexp_extract(path, r'\.([A-Za-z0-9]{1,8})\z'))",
}
_SUFFIX_BINS = {
    "block_rate": f"128 * (coalesce(blocked_urls, 0) + {SUFFIX_PRIOR_URLS / 2}D) / (seen + {SUFFIX_PRIOR_URLS})",
    "frequency": "4 * log2(1 + seen)",
}
FEATURES = (
    *_LEXICAL_BINS,
    *(f"{suffix}_{name}" for suffix in _SUFFIXES for name in _SUFFIX_BINS),
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label a ``url`` as ``blocked`` if its host contains one of the keywords as a whole word.

    These are weak labels, for use when no reviewed labels exist. The keywords are not model features, so the trees
    learn the lexical patterns of these URLs and generalize to others.
    """
    has_keyword = url_host("url").rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    )
    return pages.select("url", has_keyword.alias("blocked"))


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the label counts per top-level domain and file extension used for the suffix features."""

    trees: BoostedTrees
    suffix_counts: DataFrame

    @classmethod
    def fit(cls, labelled_urls: DataFrame, **boosting_params: float) -> UrlModel:
        """Train on all rows (``url``, boolean ``blocked``) with a non-null label. See :meth:`BoostedTrees.fit`."""
        features = stored(
            _extract_lexical_features(
                labelled_urls.filter("blocked IS NOT NULL"), "blocked"
            ).drop("host", "path")
        )
        stack_args = ", ".join(f"'{suffix}', {suffix}" for suffix in _SUFFIXES)
        suffix_counts = stored(
            features.selectExpr(
                "blocked", f"stack({len(_SUFFIXES)}, {stack_args}) AS (kind, suffix)"
            )
            .groupBy("kind", "suffix")
            .agg(
                F.expr("count(*) AS urls"), F.expr("count_if(blocked) AS blocked_urls")
            )
        )
        return cls(
            BoostedTrees.fit(
                _with_suffix_features(features, suffix_counts),
                FEATURES,
                "blocked",
                **boosting_params,
            ),
            suffix_counts,
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` to rows with a ``url``.

    The longest matching rule determines the verdict. If no rule matches, the verdict is ``block`` when the probability
    exceeds ``threshold`` and ``allow`` otherwise. A model trained without labels allows everything. A null URL is
    treated as empty, URLs are never truncated, duplicate rows are preserved, and empty input returns an empty result.
    Input columns with any of the five output names are overwritten.
    """
    features = _with_suffix_features(
        _extract_lexical_features(pages, F.struct("*").alias("row")),
        model.suffix_counts,
    )
    rule = match_longest_rule(rules, F.col("host"), F.col("path"))
    block_probability = model.trees.probability()
    result_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"],
            F.when(block_probability > threshold, BLOCK).otherwise(ALLOW),
        ),
        "block_probability": block_probability,
    }
    input_columns = {
        name: F.col("row")[name]
        for name in pages.columns
        if name.lower() not in result_columns
    }
    return features.select(
        *(
            column.alias(name)
            for name, column in (input_columns | result_columns).items()
        )
    )


def _extract_lexical_features(pages: DataFrame, passthrough: Column | str) -> DataFrame:
    urls = pages.select(
        F.expr("make_valid_utf8(coalesce(url, '')) AS url"), passthrough
    )
    return evaluated_once(
        evaluated_once(urls, host=url_host("url"), path=url_path("url")),
        **{name: F.expr(f"int({expr})") for name, expr in _LEXICAL_BINS.items()},
        **{name: F.expr(expr) for name, expr in _SUFFIXES.items()},
    )


def _with_suffix_features(features: DataFrame, suffix_counts: DataFrame) -> DataFrame:
    for suffix in _SUFFIXES:
        suffix_lookup = suffix_counts.filter(F.col("kind") == suffix).select(
            F.col("suffix").alias(suffix), "urls", "blocked_urls"
        )
        features = (
            salted_join(features, suffix_lookup, [suffix], "left", salt_by=["url"])
            .withColumn("seen", F.expr("coalesce(urls, 0)"))
            .withColumns(
                {
                    f"{suffix}_{name}": F.expr(f"int({expr})")
                    for name, expr in _SUFFIX_BINS.items()
                }
            )
            .drop("urls", "blocked_urls", "seen")
        )
    return features
