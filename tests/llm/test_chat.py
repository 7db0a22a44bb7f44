from collections import defaultdict

from bellwether.llm.chat import TURN_CHARS, ChatTemplate, render_per_participant
from bellwether.llm.reports import chat_perspectives, read_corpus_table
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import rows_of

# All conversations below are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("S:", "A:", "%s:", ".", "|")


def get_loss_span_texts(row):
    return [row.text[span.start : span.stop] for span in row.loss_spans]


def test_renders_each_speaker_as_assistant(spark):
    turns = [(1, 3, "cy", "A:"), (1, 0, "system", "rules"), (1, 1, "ann b", "hi🙂")]
    turns += [(1, 2, "bo", ""), (1, 4, "ann b", "bye")]
    rows = sorted(
        render_per_participant(
            table(spark, turns, TURNS_SCHEMA), MINIMAL_TEMPLATE
        ).collect()
    )
    assert [
        (row.speaker, row.text, get_loss_span_texts(row), row.n_loss_chars)
        for row in rows
    ] == [
        ("ann b", "S:rules.|A:hi🙂.|bo:.|cy:A:.|A:bye.|", ["hi🙂.", "bye."], 8),
        ("bo", "S:rules.|ann_b:hi🙂.|A:.|cy:A:.|ann_b:bye.|", ["."], 1),
        ("cy", "S:rules.|ann_b:hi🙂.|bo:.|A:A:.|ann_b:bye.|", ["A:."], 3),
    ]
    assert rows[0].turn_mask == [False, True, False, False, True]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    turns = [
        (1, None, "a", "z"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
        (2, 0, "system", "alone"),
    ]
    input_df = with_conflicting_columns(
        table(spark, [*turns, (None, None, None, None)], TURNS_SCHEMA)
    )
    result = render_per_participant(
        input_df.selectExpr("*", "1 AS speaker", "2 AS name"), MINIMAL_TEMPLATE
    )
    assert rows_of(result, "conv_id", "speaker", "text") == [
        (1, "a", "A:x.|A:y.|A:z.|"),
        (None, "unknown", "A:.|"),
    ]


def test_splits_long_conversation_without_losing_turns(spark, as_if_huge):
    texts = [f"{i:03}" for i in range(100)] + ["x" * 100_000]
    turns = [(None, i, "ab"[i % 2], text) for i, text in enumerate(texts)]
    input_df = table(spark, [*turns, *turns[:5], (1, 0, "a", "short")], TURNS_SCHEMA)
    rows = render_per_participant(
        input_df, MINIMAL_TEMPLATE, part_chars=10 * (TURN_CHARS + 4)
    ).collect()
    assert sorted(
        span_text for row in rows for span_text in get_loss_span_texts(row)
    ) == sorted(f"{text}." for text in [*texts, "short"])
    parts = {(row.part, row.n_turns) for row in rows if row.conv_id is None}
    assert parts == {*((part, 10) for part in range(10)), (10, 1)}


def test_does_not_split_long_conversation_by_default(spark):
    turns = [(1, i, "ab"[i % 2] if i else "c", f"{i:0400}") for i in range(3000)]
    rows = sorted(
        render_per_participant(
            table(spark, turns, TURNS_SCHEMA), MINIMAL_TEMPLATE
        ).collect()
    )
    assert [(row.part, row.speaker, row.n_turns) for row in rows] == [
        (0, speaker, 3000) for speaker in "abc"
    ]
    for row in rows:
        assert row.text == "".join(
            f"{'A' if role == row.speaker else role}:{text}.|"
            for *_, role, text in turns
        )
        assert get_loss_span_texts(row) == [
            f"{text}." for *_, role, text in turns if role == row.speaker
        ]


def test_sample_data_matches_reference_rendering(spark, sample_dir):
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows_of(
        read_corpus_table(spark, sample_dir, "conversations")
    ):
        conversations[conv_id].append((role, f"{text}<|im_end|>"))
    expected = {}
    for conv_id, turns in conversations.items():
        for speaker in {role for role, _ in turns} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in turns} | {
                "system": "system",
                speaker: "assistant",
            }
            text = "".join(
                f"<|im_start|>{headers[role]}\n{body}\n" for role, body in turns
            )
            expected[conv_id, speaker] = text, [
                body for role, body in turns if role == speaker
            ]
    rows = chat_perspectives(spark, sample_dir).collect()
    assert len(rows) == len(expected)
    assert {
        (row.conv_id, row.speaker): (row.text, get_loss_span_texts(row)) for row in rows
    } == expected
