"""Convert multi-speaker conversations into chat training examples using only Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import evaluated_once
from bellwether.operators.skew import rank_in_groups

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Per-turn overhead added to the text and name lengths when sizing a part. This also limits the turns per part.
TURN_CHARS = 256
# Appending to an array copies it, so spans are buffered in a small array and flushed in chunks of this size.
_SPAN_CHUNK_SIZE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Turn headers and delimiters, defaulting to ChatML. ``%s`` in the user header is the speaker's name."""

    system_header: str = "<|im_start|>system\n"
    assistant_header: str = "<|im_start|>assistant\n"
    user_header: str = "<|im_start|>user name=%s\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"


def render_per_participant(
    conversations: DataFrame,
    template: ChatTemplate | None = None,
    part_chars: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    Each input row (``conv_id``, ``turn``, ``role``, ``text``) is one turn, and ``role`` identifies the speaker. System
    turns keep their role. The output has ``conv_id``, ``part``, ``speaker``, ``n_turns``, the rendered ``text``,
    ``turn_mask`` (true for the speaker's turns), ``loss_spans`` (half-open code-point ranges covering those turns'
    content and end marker) and ``n_loss_chars``. Masks are positional, so markers inside a text do not affect them.

    By default, each conversation is rendered in full as part 0 and must fit in one row. If ``part_chars`` is set,
    conversations are split at turn boundaries into parts, numbered by their offset divided by ``part_chars``, and each
    part is rendered for the speakers it contains. Turns are never truncated or dropped.

    Turns are ordered by number (nulls last), then by speaker and text, and duplicate rows are removed. A null text is
    treated as empty, a null role becomes ``unknown``, and rows with a null ``conv_id`` form one conversation. Empty
    input and system-only conversations or parts produce no rows. Other columns are ignored.
    """
    turns = conversations.selectExpr(
        "struct(conv_id) AS dialogue",
        "turn",
        f"coalesce(role, '{UNKNOWN_SPEAKER}') AS name",
        "coalesce(text, '') AS content",
    )
    turns_with_part = (
        turns.withColumn("part", F.expr("0L"))
        if part_chars is None
        else _assign_parts(turns, part_chars)
    )
    speaker_dialogues = (
        turns_with_part.groupBy("dialogue", "part")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(turn IS NULL AS unnumbered, turn, name, content))) AS turns"
            )
        )
        .withColumn(
            "speaker", F.explode(F.array_remove(F.array_distinct("turns.name"), SYSTEM))
        )
    )
    return _render(speaker_dialogues, template or ChatTemplate())


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add a ``part`` column based on a distributed running total of turn sizes."""
    size_expr = f"length(content) + length(name) + {TURN_CHARS}L"
    order_by = [F.asc_nulls_last("turn"), F.asc("name"), F.asc("content")]
    ranked = rank_in_groups(turns.distinct(), ["dialogue"], order_by, size_expr)
    return ranked.selectExpr(*turns.columns, f"amount_before DIV {part_chars} AS part")


def _render(speaker_dialogues: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_message(turn: Column) -> Column:
        is_assistant = turn["name"] == F.col("speaker")
        header = (
            F.when(is_assistant, template.assistant_header)
            .when(turn["name"] == SYSTEM, template.system_header)
            .otherwise(
                F.format_string(
                    template.user_header, F.regexp_replace(turn["name"], r"\s", "_")
                )
            )
        )
        body = F.concat(turn["content"], F.lit(template.end_of_turn))
        return F.struct(
            is_assistant.alias("own"), header.alias("header"), body.alias("body")
        )

    def add_span(acc: Column, msg: Column) -> Column:
        start = acc["length"] + F.length(msg["header"])
        stop = start + F.length(msg["body"])
        is_full = F.size(acc["recent"]) == _SPAN_CHUNK_SIZE
        flushed = F.when(is_full, concat_spans(acc)).otherwise(acc["older"])
        buffer = F.when(is_full, empty_spans).otherwise(acc["recent"])
        appended = F.when(
            msg["own"],
            F.array_append(buffer, F.struct(start.alias("start"), stop.alias("stop"))),
        )
        length = stop + len(template.separator)
        return F.struct(
            length.alias("length"),
            flushed.alias("older"),
            appended.otherwise(buffer).alias("recent"),
        )

    def concat_spans(acc: Column) -> Column:
        return F.concat(acc["older"], acc["recent"])

    empty_spans = F.expr("CAST(array() AS array<struct<start: bigint, stop: bigint>>)")
    initial = F.struct(
        F.expr("0L").alias("length"),
        empty_spans.alias("older"),
        empty_spans.alias("recent"),
    )
    rendered = F.transform(
        "messages",
        lambda msg: F.concat(msg["header"], msg["body"], F.lit(template.separator)),
    )
    messages = evaluated_once(
        speaker_dialogues, messages=F.transform("turns", build_message)
    )
    return evaluated_once(
        messages, loss_spans=F.aggregate("messages", initial, add_span, concat_spans)
    ).select(
        "dialogue.conv_id",
        "part",
        "speaker",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.col("messages.own").alias("turn_mask"),
        "loss_spans",
        F.expr(
            "aggregate(loss_spans, 0L, (chars, span) -> chars + span.stop - span.start) AS n_loss_chars"
        ),
    )
