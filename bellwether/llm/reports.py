"""Reports that run each corpus operator on a full table from an input directory, using production settings.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.llm import bpe_codec
from bellwether.llm.chat import render_per_participant
from bellwether.llm.decontamination import measure_contamination
from bellwether.llm.language_id import (
    fit_languages,
    predict_languages,
    read_piece_vocabulary,
)
from bellwether.llm.minhash import MinHasher
from bellwether.llm.near_dedup import find_near_duplicates
from bellwether.llm.phrase_index import PhraseIndex
from bellwether.llm.quality import evaluate_quality
from bellwether.llm.substring_dedup import remove_repeats_with_stats
from bellwether.llm.token_counts import count_tokens
from bellwether.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    label_by_keywords,
)
from bellwether.llm.warc import build_catalogue, read_warc, write_warc
from bellwether.runtime import new_scratch_dir

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_END_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate 20-word sequences and report the removed word count and a digest of the remaining text."""
    return remove_repeats_with_stats(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        r"sha2(trim(regexp_replace(coalesce(text, ''), r'\s(?:\s+|(?<! ))', ' ')), 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark and a digest of the matching item ids."""
    index = PhraseIndex.build(read_corpus_table(spark, input_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, input_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_predictions(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them, flagging the holdout set."""
    documents = read_corpus_table(spark, input_dir, "documents").withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    )
    vocabulary = read_piece_vocabulary(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = fit_languages(documents.filter("NOT held_out"), vocabulary)
    return predict_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and word-end BPE tokens, and flag documents that exceed the context length."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return count_tokens(
        documents, resolve_tokenizer_path(WORD_END_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to a new directory (scratch by default), read them back and return the catalogue."""
    archive_dir = archive_dir or new_scratch_dir(spark)
    write_warc(
        read_corpus_table(spark, input_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return build_catalogue(read_warc(spark, archive_dir)).drop("url")


def host_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report quality metrics and flag documents that are too short, repetitive or from a low-quality host."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_corpus_table(spark, input_dir, "documents"))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "host", "host_failure_rate"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to boosted trees trained on spam keyword labels."""
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    return classify_urls(pages, UrlModel.fit(label_by_keywords(pages)), URL_RULES).drop(
        "url"
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents that are transitively connected by a five-word shingle similarity of at least 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, input_dir, "documents"), MinHasher(threshold=0.85)
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; report token count and digests of the ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    encoded = bpe_codec.encode(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_path
    )
    return bpe_codec.pack_token_ids(
        bpe_codec.decode(encoded, tokenizer_path)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render every conversation in ChatML once for each participant, with the spans to train on."""
    return render_per_participant(read_corpus_table(spark, input_dir, "conversations"))
