"""Document-level and host-level quality filters, implemented entirely in Spark SQL.

Rule failures are counted per host, and each host's failure rate is shrunk towards a beta prior fitted to all hosts.
This avoids blocking a host on a small sample, while a consistently low-quality host has all its documents dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import evaluated_once
from bellwether.llm.documents import DOCUMENT_KEY, select_with_key, exclude_by_keys
from bellwether.operators.skew import salted_join
from bellwether.runtime import checkpoint_rows, stored

MAX_FAILURE_RATE = 0.5

# A document that fails a base rule is always rejected. All rules count towards its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

_WORDS_SQL = r"array_remove(split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' '), '')"
_LINES_SQL = r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
_TRIGRAM_STARTS_SQL = "slice(words, 1, greatest(size(words) - 2, 0))"
# Sorting makes duplicate trigrams adjacent. Most texts skip the sort because their trigram hashes are all distinct.
_SORTED_TRIGRAMS_SQL = f"""if(
    size(array_distinct(transform({_TRIGRAM_STARTS_SQL}, (word, at) -> xxhash64(word, words[at + 1], words[at + 2]))))
        >= size(words) - 2,
    array(),
    sort_array(transform(
        {_TRIGRAM_STARTS_SQL}, (word, at) -> struct(concat_ws(' ', word, words[at + 1], words[at + 2]) AS gram, at AS start)
    ))
)"""
_REPEAT_WORD_COUNT_SQL = """size(array_distinct(flatten(transform(
    filter(windows, (one, at) -> one.gram IN (get(windows, at - 1).gram, get(windows, at + 1).gram)),
    one -> array(one.start, one.start + 1, one.start + 2)
))))"""


def evaluate_quality(
    documents: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each row's quality metrics, failed rules, host status and ``kept`` flag.

    Words are split on ASCII whitespace. The metrics, computed over the full text, are ``n_words``, ``word_chars``,
    ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in a trigram that occurs more than once). A row is kept unless it is ``base_failed``
    or ``host_blocked``. A host is blocked when its smoothed ``host_failure_rate`` exceeds ``max_failure_rate``.

    Null text is treated as empty and therefore fails. A row with a null host is filtered by the base rules only.
    Duplicate rows are counted separately, ids do not affect the result, and other columns are ignored. Empty input
    returns an empty result.
    """
    metrics = checkpoint_rows(
        _compute_metrics(
            select_with_key(documents, "text", F.lower(host).alias("host"))
        )
    )
    host_rates = stored(host_failure_rates(metrics).select("host", "host_failure_rate"))
    return (
        salted_join(metrics, host_rates, ["host"], "left", salt_by=DOCUMENT_KEY)
        .withColumn(
            "host_blocked",
            F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False)),
        )
        .withColumn("kept", F.expr("NOT base_failed AND NOT host_blocked"))
    )


def drop_low_quality(
    documents: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their input columns.

    Rows with the same id and text are treated as one document, which is dropped if any of its hosts is blocked.
    """
    return exclude_by_keys(
        documents,
        stored(
            evaluate_quality(documents, host, max_failure_rate)
            .filter("NOT kept")
            .select(*DOCUMENT_KEY)
        ),
    )


def host_failure_rates(metrics: DataFrame) -> DataFrame:
    """Return the ``documents`` and ``failures`` counts and the posterior mean ``host_failure_rate`` per ``host``."""
    host_counts = checkpoint_rows(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(size(failed_rules) > 0) AS failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    return host_counts.withColumn(
        "host_failure_rate",
        (F.col("failures") + alpha) / (F.col("documents") + alpha + beta),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' failure rates by the method of moments (Kleinman, 1973).

    Only overdispersion (variance beyond binomial sampling noise) is used. The prior weight is capped at the total
    document count, with a minimum of 2.
    """
    num_hosts, num_docs, num_failures, weighted_squared_rates, squared_sizes = (
        host_counts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
            "sum(pow(documents, 2))",
        ).first()
    )
    if not num_hosts:
        return 1.0, 1.0
    mean = num_failures / num_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_squared_rates - num_docs * mean**2 - variance * (num_hosts - 1)
    )
    max_overdispersion = variance * (
        num_docs - squared_sizes / num_docs - (num_hosts - 1)
    )
    prior_weight = (
        min(max_overdispersion / overdispersion - 1, num_docs)
        if overdispersion > 0 and max_overdispersion > 0
        else num_docs
    )
    return mean * max(prior_weight, 2), (1 - mean) * max(prior_weight, 2)


def _compute_metrics(documents: DataFrame) -> DataFrame:
    texts = documents.withColumn("text", F.expr("coalesce(text, '')"))
    tokenized = evaluated_once(
        texts, words=F.expr(_WORDS_SQL), lines=F.expr(_LINES_SQL)
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _REPEAT_WORD_COUNT_SQL,
    }
    with_trigrams = evaluated_once(tokenized, windows=F.expr(_SORTED_TRIGRAMS_SQL))
    metrics = evaluated_once(
        with_trigrams,
        **{name: F.expr(f"bigint({expr})") for name, expr in metric_exprs.items()},
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(condition), name) for name, condition in RULES.items()))
    )
    base_failed = F.expr(" OR ".join(BASE_RULES.values()))
    return metrics.select(
        *DOCUMENT_KEY,
        "host",
        *metric_exprs,
        failed_rules.alias("failed_rules"),
        base_failed.alias("base_failed"),
    )
