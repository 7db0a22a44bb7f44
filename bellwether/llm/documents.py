"""Document keys and helpers for joining and filtering on them.

A document table has an integer ``doc_id`` and a ``text``. Ids may be null or duplicated, so documents use a composite
key of ``doc_id`` and ``variant``, a hash of the text. Duplicate rows share a key and therefore a result, while
different texts with the same id are treated as separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.operators.skew import split_by_bloom_filter
from bellwether.runtime import is_broadcastable

DOCUMENT_KEY = ("doc_id", "variant")
DOCUMENT_KEY_SCHEMA = "doc_id bigint, variant int"


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key and the given columns."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("variant"),
        *columns,
    )


def join_by_key(rows: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on the document key, using null-safe equality for ``doc_id``."""
    renamed = results.withColumnsRenamed({"doc_id": "_doc_id", "variant": "_variant"})
    return rows.join(
        renamed, F.expr("doc_id <=> _doc_id AND variant = _variant"), how
    ).drop("_doc_id", "_variant")


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys``, preserving all columns."""
    return _filter_join(documents, keys, "left_anti")


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys``, preserving all columns."""
    return _filter_join(documents, keys, "left_semi")


def _filter_join(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run a semi or anti join. If ``keys`` is too large to broadcast, shuffle only rows that pass a Bloom filter."""
    rows = select_with_key(documents, F.struct("*").alias("row"))
    keys = keys.select(*DOCUMENT_KEY)
    if is_broadcastable(keys):
        return join_by_key(rows, keys, how).select("row.*")
    candidates, unmatched = split_by_bloom_filter(rows, keys, DOCUMENT_KEY)
    joined = join_by_key(candidates, keys, how)
    return (joined.union(unmatched) if how == "left_anti" else joined).select("row.*")
