"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as the template's start marker, the role, a newline, the text, the end marker
and a newline. A marker inside the text could inject a fake turn, so it is escaped with a backslash
after its first character. Markers that already have backslashes there get one more, which makes
escaping reversible and leaves all other text unchanged. Only native Spark expressions are used; no
Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.llm.frames import clean_text
from scripflow.operators.ranking import with_position_range_partitioned
from scripflow.session import broadcast_if_small, materialize

TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, other `reserved` tokens, and the `trained` role that the loss applies to."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained: str = "assistant"

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if (
                len(token) < 2
                or first_chars & set(token[1:])
                or set("\\\n") & set(token)
            ):
                raise InputError(
                    f"{token!r} cannot be escaped: a control string needs two characters, no "
                    "backslash or line feed, and a first character that none has further on."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens that must be escaped in text."""
        return self.start, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in `text`."""
        return F.regexp_replace(text, self._leads(backslashes="*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore the control tokens escaped by `escape`."""
        return F.regexp_replace(text, self._leads(backslashes="+") + r"\\", "$1")

    def _leads(self, backslashes: str) -> str:
        patterns = (
            rf"\Q{token[0]}\E(?=\\{backslashes}+\Q{token[1:]}\E)"
            for token in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render each `conv_id` as `formatted` text, with `loss_spans` as code point ranges.

    The spans cover only the trained role's text. Turns are ordered by `turn` (nulls last), then by
    role and text. Duplicate rows are kept, a null role or text is treated as empty, and rows with
    a null ID form one conversation. The text is shuffled only once.

    A conversation with more than `part_turns` turns is sorted across tasks and split into several
    rows with `whole` set to false. Concatenate them in `part` order to get the full text.
    """
    role = template.escape(F.url_encode(clean_text("role")))
    escaped_df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        "turn",
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        template.escape(clean_text()).alias("body"),
        F.col("role").eqNullSafe(template.trained).alias("trained"),
    )
    turn_counts_df = escaped_df.groupBy("chat").count()
    long_chats_df = broadcast_if_small(
        turn_counts_df.filter(F.col("count") > part_turns).select("chat")
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
    if long_chats_df.isEmpty():
        return _render_turns(escaped_df, template).withColumns(single_part_cols)
    # Add a unique tiebreaker so the sort can split a long run of duplicates across partitions.
    long_chat_turns_df = escaped_df.join(long_chats_df, "chat").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = with_position_range_partitioned(
        materialize(long_chat_turns_df), ["chat"], [*_turn_order(), "copy"]
    )
    chunked_df = numbered_df.withColumn(
        "part", F.expr(f"(position - 1) div {part_turns}")
    )
    return (
        _render_turns(escaped_df.join(long_chats_df, "chat", "left_anti"), template)
        .withColumns(single_part_cols)
        .unionByName(
            _render_turns(chunked_df, template, ["part"]).withColumn(
                "whole", F.lit(False)
            )
        )
    )


def parse_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` into one row per `conv_id`, for validation or hashing.

    Each row has `turns` as (role, text) structs, the unescaped `loss_texts` and `formatted_chars`.
    """

    def parse_turn(segment: Column) -> Column:
        encoded_role = F.substr(
            F.substring_index(segment, "\n", 1), F.lit(len(template.start) + 1)
        )
        text = template.unescape(F.substr(segment, F.instr(segment, "\n") + 1))
        return F.struct(
            F.url_decode(template.unescape(encoded_role)).alias("role"),
            text.alias("text"),
        )

    def extract_loss_text(span: Column) -> Column:
        length = span["end"] - span["start"]
        return template.unescape(F.substr("formatted", span["start"] + 1, length))

    segments = F.array_remove(F.split("formatted", rf"\Q{template.end}\E\n"), "")
    parsed_df = chats_df.select(
        "conv_id",
        "part",
        "whole",
        F.transform(segments, parse_turn).alias("turns"),
        F.transform("loss_spans", extract_loss_text).alias("loss_texts"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "turns", "loss_texts")))
    reassembled_df = (
        parsed_df.filter("NOT whole")
        .groupBy("conv_id")
        .agg(
            *(
                F.flatten(sorted_parts[name]).alias(name)
                for name in ("turns", "loss_texts")
            ),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    return parsed_df.filter("whole").drop("part", "whole").unionByName(reassembled_df)


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("head"), F.asc("body")]


def _render_turns(
    turns_df: DataFrame, template: ChatTemplate, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Concatenate turns into one row per chat, or per chat and `group_cols` if given."""
    suffix = f"{template.end}\n"
    running_window = Window.partitionBy("chat", *group_cols).orderBy(*_turn_order())
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = F.sum(F.length("head") + F.length("body") + len(suffix)).over(
        running_window
    ) - len(suffix)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    segment = F.struct(
        "end",
        F.concat("head", "body", F.lit(suffix)).alias("text"),
        F.when(F.col("trained"), span).alias("span"),
    )
    return (
        turns_df.withColumn("end", end_offset.cast("int"))
        .groupBy("chat", *group_cols)
        .agg(F.sort_array(F.collect_list(segment)).alias("pieces"))
        .select(
            "chat.conv_id",
            F.array_join("pieces.text", "").alias("formatted"),
            F.array_compact("pieces.span").alias("loss_spans"),
            *group_cols,
        )
    )
