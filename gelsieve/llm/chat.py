"""Convert a multi-speaker conversation into one training example per participant.

In a participant's example that participant is the assistant, everyone else is a named user, and the
loss covers only the participant's messages. Only built-in Spark functions are used. Message text is
shuffled once, except in long conversations, which need an extra ranking step first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted
from gelsieve.llm.expressions import bound, prefix_scan, sanitized_text
from gelsieve.operators.frames import lookup_join, alias_columns
from gelsieve.operators.ordering import with_rank
from gelsieve.sources.scratch import staged


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape each marker in the text by inserting a space, which prevents message injection."""
        pattern = "|".join(
            f"(?<={re.escape(tag[0])})(?={re.escape(tag[1:])})"
            for tag in (self.start, self.end)
        )
        return F.regexp_replace(text, pattern, " ")


def render_per_participant(
    messages: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    max_messages: int = 1024,
) -> DataFrame:
    """Render one row per conversation, part and participant from ``conv_id``, ``turn``, the speaker and ``text``.

    Each row has the participant as ``assistant``, the rendered ``text``, and ``messages`` with each
    message's turn, role, name and the span of its content and end marker. ``loss_spans`` holds the
    spans of the assistant's messages and ``loss_chars`` their total length. Spans are zero-based,
    end-exclusive code point offsets. Other input columns are ignored.

    To bound task memory, an example is split into parts of ``max_messages`` messages, numbered from
    0 in ``part``. Every participant has a row for every part, even if they have no message in it.
    Parts are not standalone examples: concatenating the texts, messages and loss spans in ``part``
    order gives the same example for any ``max_messages``. Spans are relative to that full example,
    in which the row's ``text`` begins at offset ``text_start``. A conversation without participants
    is rendered once, with a null ``assistant`` and no loss.

    Messages are deduplicated and sorted by turn (nulls first), speaker and text. Null text is treated
    as empty, and long text is not truncated. System messages keep their role, and a null speaker
    becomes a user named "unknown"; neither is a participant. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be positive")
    message = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.col(quoted(speaker)).cast("string").alias("speaker"),
        sanitized_text().alias("content"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    df = messages.select(
        F.struct("conv_id").alias("conversation"), message.alias("message")
    )
    long_ids = staged(
        df.groupBy("conversation")
        .count()
        .filter(F.col("count") > max_messages)
        .drop("count"),
        "long",
    )

    short_df = _collect_messages(
        lookup_join(df, long_ids, "conversation", "anti").withColumn("part", F.lit(0)),
        template,
    )
    participants = F.filter(
        F.array_distinct("said.speaker"), lambda name: name != template.system_speaker
    )
    short_df = short_df.withColumn(
        "assistant", F.explode_outer(participants)
    ).withColumn("text_start", F.lit(0))

    parts = _assign_parts(
        lookup_join(df, long_ids, "conversation", "semi"), max_messages
    )
    long_df = lookup_join(
        _collect_messages(parts, template),
        _text_offsets(parts, template),
        ["conversation", "part"],
        "inner",
    )

    first_turn = F.col("said")[0]["turn"].alias("first_turn")
    example = F.inline(F.array(_render_example(template)))
    combined_df = short_df.unionByName(long_df)
    return combined_df.select(
        "conversation.conv_id", first_turn, "part", "assistant", example, "text_start"
    )


def _assign_parts(df: DataFrame, max_messages: int) -> DataFrame:
    """Deduplicate messages and assign each a ``part`` based on its rank within the conversation."""
    ranked = with_rank(df.distinct(), ["conversation", "message"])
    first_ranks = ranked.groupBy("conversation").agg(
        F.min("rank_no").alias("first_rank")
    )
    part = F.floor((F.col("rank_no") - F.col("first_rank")) / max_messages)
    return lookup_join(ranked, first_ranks, "conversation").select(
        "conversation", "message", part.alias("part")
    )


def _collect_messages(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each part's distinct messages, sorted and escaped, into the ``said`` array."""
    messages = F.transform(
        F.array_sort(F.collect_set("message")),
        lambda msg: _escape_message(msg, template),
    )
    return df.groupBy("conversation", "part").agg(messages.alias("said"))


def _text_offsets(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute ``text_start``, the total length of the preceding parts, for each part and participant.

    A message's header varies only with whether its speaker is the assistant, so two lengths per
    message give the rendered length for every participant, and the running sum needs no text.
    """
    keys = ["conversation", "part"]
    speaker = F.col("message.speaker")

    def rendered_length(assistant: Column) -> Column:
        return F.sum(
            F.length(
                _concat_message(_format_message(F.col("message"), assistant, template))
            )
        )

    df = df.withColumn("message", _escape_message(F.col("message"), template))
    by_speaker = df.groupBy(*keys, speaker.alias("assistant"))
    sizes = staged(
        by_speaker.agg(
            *alias_columns(
                {
                    "heard": rendered_length(F.lit(None)),
                    "spoken": rendered_length(speaker),
                }
            )
        ),
        "sizes",
    )
    participants = sizes.filter(F.col("assistant") != template.system_speaker).select(
        "conversation", "assistant"
    )
    parts = sizes.groupBy(*keys).agg(F.sum("heard").alias("all_heard"))
    joined = lookup_join(
        lookup_join(parts, participants.distinct(), "conversation"),
        sizes,
        [*keys, "assistant"],
    )

    length = F.col("all_heard") + F.coalesce(F.col("spoken") - F.col("heard"), F.lit(0))
    text_end = F.sum(length).over(
        Window.partitionBy("conversation", "assistant").orderBy("part")
    )
    return joined.select(*keys, "assistant", (text_end - length).alias("text_start"))


def _escape_message(message: Column, template: ChatTemplate) -> Column:
    name = F.regexp_replace(
        F.coalesce(message["speaker"], F.lit(template.unknown_speaker)), r"(?U)\s+", "_"
    )
    return message.withField("name", template.defused(name)).withField(
        "content", template.defused(message["content"])
    )


def _format_message(
    message: Column, assistant: Column, template: ChatTemplate
) -> Column:
    """Build the role, name, header and body of an escaped message for the given assistant."""
    role = (
        F.when(message["speaker"] == template.system_speaker, "system")
        .when(message["speaker"] == assistant, "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", message["name"])
    header = F.concat(
        F.lit(template.start), F.concat_ws(" name=", role, name), F.lit("\n")
    )
    body = F.concat(message["content"], F.lit(template.end))
    return F.struct(
        *alias_columns(
            {
                "turn": message["turn"],
                "role": role,
                "name": name,
                "header": header,
                "body": body,
            }
        )
    )


def _concat_message(line: Column) -> Column:
    return F.concat(line["header"], line["body"], F.lit("\n"))


def _render_example(template: ChatTemplate) -> Column:
    """Render one part of an example from the ``said``, ``assistant`` and ``text_start`` columns."""

    def with_span(line: Column, line_end: Column) -> Column:
        end = F.col("text_start") + line_end - 1
        return (
            line.dropFields("header", "body")
            .withField("start", end - F.length(line["body"]))
            .withField("end", end)
        )

    def build_example(lines: Column, messages: Column) -> Column:
        assistant_msgs = F.filter(messages, lambda msg: msg["role"] == "assistant")
        fields = {
            "text": F.array_join(F.transform(lines, _concat_message), ""),
            "messages": messages,
            "loss_spans": F.transform(
                assistant_msgs, lambda msg: msg.dropFields("turn", "role", "name")
            ),
            "loss_chars": F.aggregate(
                assistant_msgs,
                F.lit(0).cast("long"),
                lambda acc, msg: acc + msg["end"] - msg["start"],
            ),
        }
        return F.struct(*alias_columns(fields))

    def render_lines(lines: Column) -> Column:
        lengths = F.transform(
            lines, lambda line: F.length(_concat_message(line)).cast("long")
        )
        line_ends = prefix_scan(lengths, lambda acc, length: acc + length)
        return bound(
            F.zip_with(lines, line_ends, with_span),
            lambda messages: build_example(lines, messages),
        )

    return bound(
        F.transform(
            "said", lambda msg: _format_message(msg, F.col("assistant"), template)
        ),
        render_lines,
    )
