"""Detect and remove training documents that contain benchmark items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.llm.documents import DOCUMENT_KEY, join_by_key, exclude_by_keys
from bellwether.llm.phrase_index import PhraseIndex
from bellwether.runtime import stored

DEFAULT_NGRAM_SIZE = 13
MIN_HIT_RATIO = 0.05

_COVERED_WORDS_SQL = """aggregate(
    sort_array(collect_set(struct(start, stop))),
    struct(0L AS words, 0 AS reach),
    (seen, hit) -> struct(
        seen.words + greatest(hit.stop - greatest(hit.start, seen.reach), 0) AS words,
        greatest(seen.reach, hit.stop) AS reach
    ),
    seen -> seen.words
)"""


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
    slop: int = 0,
    min_hit_ratio: float = MIN_HIT_RATIO,
) -> DataFrame:
    """Measure each indexed row's overlap with the benchmark (``item_id``, ``text``).

    A word is a *hit* if it falls within a :meth:`PhraseIndex.search` match. The output has the document key,
    ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``, which is true if there is at least
    one hit and ``n_hit / n_words`` is at least ``min_hit_ratio``.

    Null and empty texts have no words in either input, and long texts are never truncated. Duplicate rows get the same
    result; different texts with the same id or a null id are scored separately. Duplicate benchmark items count once.
    Items with a null id produce hits but are omitted from ``item_ids``. An empty benchmark flags no documents, an
    empty corpus produces an empty report, and other columns are ignored.
    """
    threshold = Fraction(str(min_hit_ratio))
    hits = (
        index.search(benchmark, ngram_size, slop)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(f"{_COVERED_WORDS_SQL} AS n_hit"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    return join_by_key(index.documents(), hits, "left").selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce({threshold.denominator} * n_hit >= {threshold.numerator} * n_words, false) AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
    slop: int = 0,
    min_hit_ratio: float = MIN_HIT_RATIO,
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns."""
    report = measure_contamination(
        PhraseIndex.build(documents), benchmark, ngram_size, slop, min_hit_ratio
    )
    return exclude_by_keys(
        documents, stored(report.filter("contaminated").select(*DOCUMENT_KEY))
    )
