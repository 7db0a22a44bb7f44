from tokenizers import Tokenizer

import corpus_pipeline
from bellwether.llm.reports import BYTE_LEVEL_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    needs_tokenizers,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
)
from tests.support import rows_of

pytestmark = needs_tokenizers

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_words(99, 15)


def write_corpus(spark, corpus_dir, texts):
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts]
    documents = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    table(
        spark, [(1, text_of(BENCHMARK_ITEM))], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return documents


def test_applies_all_stages(spark, tmp_path):
    first_text = text_of(random_words(1, 100))
    long_text = text_of(random_words(2, 40_000))
    texts = [
        (1, first_text),
        (1, first_text),
        (2, long_text),
        (3, "too short"),
        (4, None),
        (5, text_of(random_words(1, 84))),
        (6, text_of(random_words(1, 30), random_words(3, 70))),
        (7, text_of(random_words(2, 60))),
        (8, text_of(random_words(4, 80), BENCHMARK_ITEM)),
        (None, text_of(random_words(5, 60))),
    ]
    documents = write_corpus(spark, tmp_path, texts)
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}/attempt-1")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.dtypes for df in stage_outputs] == [documents.dtypes] * 4
    assert [
        [doc_id for (doc_id,) in rows_of(df, "doc_id")] for df in stage_outputs
    ] == [
        [1, 1, 2, 5, 6, 7, 8, None],
        [1, 2, 6, 7, 8, None],
        [1, 2, 6, 8, None],
        [1, 2, 6, None],
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    expected_texts = {
        1: first_text,
        2: long_text,
        6: text_of(random_words(3, 70)),
        None: text_of(random_words(5, 60)),
    }
    assert rows_of(result, "doc_id", "text", "n_chars", "token_ids", "n_tokens") == [
        (
            doc_id,
            text,
            len(text),
            tokenizer.encode(text).ids,
            len(tokenizer.encode(text)),
        )
        for doc_id, text in expected_texts.items()
    ]


def test_handles_empty_corpus_and_resumes_failed_run(spark, tmp_path, monkeypatch):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 0

    (tmp_path / "out/bpe_encoding/attempt-1/_SUCCESS").unlink()
    *completed_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in completed_stages), last_stage],
    )
    assert (
        "token_ids"
        in corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").columns
    )
    assert (tmp_path / "out/bpe_encoding/attempt-2/_SUCCESS").exists()
