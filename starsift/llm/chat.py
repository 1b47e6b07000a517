"""Render conversations from each participant's perspective, with loss spans for training.

In a participant's view, their own turns get the assistant role, other participants become named
users, and only the assistant turns count towards the loss. Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import materialise, text_or_empty
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.operators.rows import with_column_evaluated_once

UNKNOWN_SPEAKER = "unknown"

# Per-turn overhead in characters, added to the text length so that turns per part are bounded too.
_TURN_WEIGHT = 1000


@dataclass(frozen=True)
class Template:
    """Chat template, ChatML by default. ``system`` names the speaker of system messages."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    after_header: str = "\n"
    after_turn: str = "\n"
    assistant: str = "assistant"
    named_user: str = "user name="
    system: str = "system"


def rotate_perspectives(
    turns: DataFrame,
    template: Template = Template(),
    part_chars: int = 1_000_000,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per conversation, ``perspective`` (a participant) and ``part``.

    Each row contains the ``messages`` (role, name, content), the rendered ``text``, ``n_turns``,
    ``n_loss_chars`` and the ``loss_spans`` covering the participant's content and end markers.
    Spans are code point offsets with exclusive ends.

    A conversation has a single part 0 unless it exceeds ``part_chars``, counting 1,000 extra
    characters per turn. Longer ones are split at turn boundaries; their parts concatenate in order
    to the full rendering, and every participant gets all parts. No turn is dropped or truncated.

    Turns are sorted by ``order`` (nulls first), then by speaker and text. Duplicate rows become
    repeated turns. Null text is treated as empty, a null speaker becomes ``unknown``, and turns with
    a null conversation id form one conversation. The system speaker is not a participant, so a
    conversation with only system turns produces no rows. Other columns are ignored.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be positive")
    turn_rows = turns.select(
        F.struct(F.col(conversation).alias("id")).alias("talk"),
        F.col(order).alias("order"),
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty(text).alias("content"),
    )
    views = _build_speaker_views(turn_rows, part_chars).filter(
        F.col("perspective") != template.system
    )
    messages = F.transform("turns", lambda turn: _build_message(turn, template))
    views = with_column_evaluated_once(views, "messages", messages)
    views = with_column_evaluated_once(
        views, "loss_spans", _loss_spans(F.col("messages"), template)
    )
    rendered = F.transform(
        "messages", lambda message: _render_message(message, template)
    )
    n_loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return views.select(
        F.col("talk.id").alias(conversation),
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        "messages",
        F.array_join(rendered, "").alias("text"),
        "loss_spans",
        n_loss_chars.alias("n_loss_chars"),
    )


def _build_speaker_views(turn_rows: DataFrame, part_chars: int) -> DataFrame:
    """Return the sorted ``turns`` of each part, once per speaker in the full conversation."""
    weight = F.length("content").cast("bigint") + _TURN_WEIGHT
    sizes = turn_rows.groupBy("talk").agg(F.sum(weight).alias("size"))
    long_conversations = materialise(
        sizes.filter(F.col("size") > part_chars).select("talk"), "long-conversations"
    )
    fields = ["order", "speaker", "content"]
    turns = F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")

    single_part = (
        lookup_join(turn_rows, long_conversations, "talk", "left_anti")
        .groupBy("talk")
        .agg(turns)
    )
    speakers = F.explode(F.array_distinct("turns.speaker"))
    views = single_part.select(
        "*", F.lit(0).cast("bigint").alias("part"), speakers.alias("perspective")
    )
    if long_conversations.isEmpty():
        return views

    rows_to_split = lookup_join(turn_rows, long_conversations, "talk", "left_semi")
    with_offsets = with_exclusive_prefix_sum(
        rows_to_split, "talk", fields, weight, "before"
    )
    parts = with_offsets.groupBy(
        "talk", F.expr(f"before div {part_chars:d}").alias("part")
    ).agg(turns)
    perspectives = rows_to_split.select(
        "talk", F.col("speaker").alias("perspective")
    ).distinct()
    return views.unionByName(
        lookup_join(materialise(parts, "parts"), perspectives, "talk")
    )


def _build_message(turn: Column, template: Template) -> Column:
    is_assistant = turn.speaker == F.col("perspective")
    is_system = turn.speaker == template.system
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, turn.speaker).alias("name"),
        turn.content.alias("content"),
    )


def _render_header(message: Column, template: Template) -> Column:
    # Sanitise the name so that it cannot terminate the header or inject a template marker.
    name = F.regexp_replace(message["name"], r"[^\p{L}\p{M}\p{N}_.@-]", "_")
    role_label = (
        F.when(message.role == "assistant", template.assistant)
        .when(message.role == "system", template.system)
        .otherwise(F.concat(F.lit(template.named_user), name))
    )
    return F.concat(F.lit(template.start), role_label, F.lit(template.after_header))


def _render_message(message: Column, template: Template) -> Column:
    suffix = F.lit(template.end + template.after_turn)
    return F.concat(_render_header(message, template), message.content, suffix)


def _loss_spans(messages: Column, template: Template) -> Column:
    """Compute the span of each message's content and end marker, then keep the assistant spans."""

    def add_span(spans: Column, message: Column) -> Column:
        offset = F.zeroifnull(
            F.try_element_at(spans, F.lit(-1)).end + len(template.after_turn)
        )
        start = offset + F.length(_render_header(message, template))
        end = start + F.length(message.content) + len(template.end)
        return F.array_append(spans, F.struct(start.alias("start"), end.alias("end")))

    spans = F.aggregate(
        messages, F.array().cast("array<struct<start: int, end: int>>"), add_span
    )
    return F.filter(spans, lambda _, index: F.get(messages, index).role == "assistant")
