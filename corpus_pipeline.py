"""From raw documents to token ids: quality rules, near-dedup, substring dedup, decontamination and encoding.

Each stage takes the session, the previous stage's output and the data directory. All but the last return the
columns of ``documents``, including any extra ones, and empty input produces empty output. See the operators'
docstrings for how nulls, ties and duplicate rows are handled.

    spark-submit --py-files bellwether.zip corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.llm.bpe_codec import encode
from bellwether.llm.decontamination import drop_contaminated
from bellwether.llm.near_dedup import drop_near_duplicates
from bellwether.llm.quality import drop_low_quality
from bellwether.llm.reports import (
    BYTE_LEVEL_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from bellwether.llm.substring_dedup import deduplicate_substrings
from bellwether.runtime import build_session, new_scratch_dir
from bellwether.sources.warehouse import glob


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with short, null or repetitive text, and all documents from mostly low-quality sources."""
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per connected component of documents with 5-word shingle similarity >= 0.8."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, drop documents with all words removed, and recompute ``n_chars``."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's byte-level ``token_ids`` and their count, ``n_tokens``. Null text yields no tokens."""
    encoded = encode(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, writing each result as Parquet and reading it back for the next.

    Results are written to ``<output_dir>/<stage>/attempt-<n>``, by default in a scratch directory. Given the output
    directory of a failed run, the pipeline reuses the completed stages and resumes from there.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_prefix = f"{output_dir}/{name}/attempt-"
        if not glob(spark, f"{attempt_prefix}*/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(
                f"{attempt_prefix}{len(glob(spark, f'{attempt_prefix}*')) + 1}"
            )
        docs = spark.read.parquet(
            glob(spark, f"{attempt_prefix}*/_SUCCESS")[0].removesuffix("/_SUCCESS")
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir)
