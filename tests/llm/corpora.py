"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "\0",
    "no break space\u0085 İSTANBUL ΟΔΟΣ 日本語 🙂",
    "x" * 70_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "others",
    "variant",
    "words",
    "start",
    "host",
    "rule",
    "n_words",
    "n_tokens",
    "kept",
    "score",
    "a.b",
)

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def random_words(seed: int, size: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``size`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(size)]


def text_of(*runs: Iterable[str]) -> str:
    return " ".join(word for run in runs for word in run)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]
