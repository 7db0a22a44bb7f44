import hashlib
import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bellwether.llm.bpe_codec import (
    decode,
    encode,
    split_at_unmergeable_bytes,
    build_byte_adjacency,
    pack_token_ids,
)
from bellwether.llm.byte_pairs import BytePairModel
from bellwether.llm.reports import (
    BYTE_LEVEL_TOKENIZER,
    WORD_END_TOKENIZER,
    bpe_round_trip,
    read_corpus_table,
    token_counts,
    resolve_tokenizer_path,
)
from bellwether.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    needs_tokenizers,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

pytestmark = needs_tokenizers

EDGE_CASE_FRAGMENTS = [
    *(chr(code) for code in range(0x3001) if chr(code).isspace()),
    *"    \n\n.,;:!?'\"-_<|>019aAsStÉéßÿ×÷ªİıΣσſKǅ½٣日🙂̸́​᠎﻿\x00\x7f가",
    *(
        "'s",
        "'LL",
        "'re",
        "the",
        " The",
        "aaaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def make_edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(4000)
    ]
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x20000, 11),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "".join(f" a{chr(code)}  b{chr(code)}." for code in code_points),
    ]


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_END_TOKENIZER, BYTE_LEVEL_TOKENIZER])
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), resolve_tokenizer_path(name)
    )
    assert column(counts_df, "n_tokens") == list(
        map(len, encode_with_reference_tokenizer(name, texts))
    )


def test_token_ids_match_reference_tokenizer_and_round_trip(spark):
    texts = make_edge_case_texts()
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    input_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    rows = sorted(
        decode(encode(input_df, path), path)
        .select("doc_id", "token_ids", "decoded")
        .collect()
    )
    assert [row.token_ids for row in rows] == encode_with_reference_tokenizer(
        BYTE_LEVEL_TOKENIZER, texts
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    id_sequences = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(size)]
        for size in range(80)
    ]
    token_ids_df = table(
        spark,
        enumerate([*id_sequences, None, [None, -1, 0]]),
        "doc_id int, token_ids array<int>",
    )
    expected = Tokenizer.from_file(path).decode_batch(
        id_sequences, skip_special_tokens=False
    )
    assert column(decode(token_ids_df, path), "decoded") == [*expected, "", "!"]
    assert column(pack_token_ids(token_ids_df), "packed_ids")[-2:] == [
        b"",
        struct.pack("<2i", -1, 0),
    ]


def test_splits_at_unmergeable_byte_pairs():
    fragments, offsets = split_at_unmergeable_bytes(
        pa.array([b"abcab", b"ca"]), build_byte_adjacency([b"abc", b"a", b"b"])
    )
    assert (fragments.to_pylist(), offsets.tolist()) == (
        [b"abc", b"ab", b"c", b"a"],
        [0, 2, 4],
    )


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="neither"):
        BytePairModel(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="cannot be decoded"):
        encode(documents(spark, []), resolve_tokenizer_path(WORD_END_TOKENIZER))


def test_token_reports_match_reference_on_sample_tables(spark, sample_dir):
    doc_ids, texts = zip(
        *rows_of(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    counts = map(len, encode_with_reference_tokenizer(WORD_END_TOKENIZER, texts))
    assert rows_of(token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    packed_ids = (
        struct.pack(f"<{len(tokens)}I", *tokens)
        for tokens in encode_with_reference_tokenizer(BYTE_LEVEL_TOKENIZER, texts)
    )
    assert rows_of(bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(token_bytes) // 4,
            hashlib.sha256(token_bytes).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, token_bytes in zip(doc_ids, texts, packed_ids)
    ]
