"""Format preference pairs as a shared prompt, two completions and their loss masks.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

# Conversations are split into parts spanning this many turn numbers to bound the row size.
TURNS_PER_PART = 1024
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``begin``, role, newline, text, ``end``, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._render_turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the rendered spans to train on: each trained role's text and end marker."""

        def measure_turn(turn: Column) -> Column:
            return struct(
                (len(self.begin) + length(turn.role) + 1).alias("head"),
                (length(turn.text) + len(self.end)).alias("body"),
                turn.role.isin(*self.trained_roles).alias("trained"),
            )

        def accumulate_spans(acc: Column, size: Column) -> Column:
            start = acc.position + size.head
            span = struct(start.alias("start"), (start + size.body).alias("end"))
            spans = when(size.trained, array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return struct(
                (start + size.body + 1).alias("position"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start:int,end:int>>")
        initial_state = struct(lit(0).alias("position"), empty_spans.alias("spans"))
        return aggregate(
            transform(turns, measure_turn), initial_state, accumulate_spans
        ).spans

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def _render_turn(self, turn: Column) -> Column:
        header = concat(lit(self.begin), turn.role, lit("\n"))
        return concat(header, turn.text, lit(f"{self.end}\n"))


CHATML = ChatTemplate()


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Split chosen and rejected conversations into their common prompt and two completions.

    ``turns`` has ``conv_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``. Other columns and rows with any other side are ignored. The sides are aligned by turn
    number, and the prompt ends before the first turn that differs or is missing from one side.

    Returns one row per conversation with ``conv_id``, ``part``, ``prompt``, ``n_prompt_turns`` and,
    for each side, its completion, ``n_<side>_turns`` and ``<side>_mask``: the code-point spans of
    the completion that contribute to the loss. ``trainable`` is true if both masks are non-empty.
    Long conversations get one row per range of ``turns_per_part`` turn numbers. Concatenate the
    parts in order to recover the full prompt and completions.

    Identical sides produce empty completions, and a missing side produces an empty prompt. Null
    text is treated as empty, a null role becomes ``unknown``, a null turn sorts first in part 0,
    and rows with a null id form one conversation. Multiple rows for the same turn and side are
    deduplicated by keeping the minimum by role and text.
    """
    aligned = _align_sides(turns, template, turns_per_part)
    turn_pair = struct("turn", "agreed", *SIDES)
    parts = aligned.groupBy("key").agg(
        sort_array(collect_list(turn_pair)).alias("steps")
    )

    first_diff = array_position(col("steps.agreed"), False)
    n_shared = (
        when(col("forked"), 0)
        .when(first_diff > 0, first_diff - 1)
        .otherwise(F.size("steps"))
    )
    with_prompt_length = parts.join(
        _find_parts_after_divergence(aligned), "key", "left"
    ).select("key.*", "steps", n_shared.cast("int").alias("n_prompt_turns"))

    def get_completion(side: str) -> Column:
        messages = transform(
            "steps", lambda s: when(s.agreed, s.chosen).otherwise(s[side])
        )
        completion_turns = F.slice(messages, col("n_prompt_turns") + 1, F.size("steps"))
        return array_compact(completion_turns).alias(side)

    prompt = template.render(F.slice("steps.chosen", 1, col("n_prompt_turns"))).alias(
        "prompt"
    )
    pairs = with_prompt_length.select(
        "conv_id", "part", prompt, "n_prompt_turns", *map(get_completion, SIDES)
    )
    rendered = pairs.select(
        "conv_id",
        "part",
        "prompt",
        *(template.render(col(side)).alias(side) for side in SIDES),
        *(template.loss_mask(col(side)).alias(f"{side}_mask") for side in SIDES),
        "n_prompt_turns",
        *(F.size(side).alias(f"n_{side}_turns") for side in SIDES),
    )
    is_trainable = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return rendered.withColumn("trainable", is_trainable)


def _align_sides(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Pivot to one row per turn with a column per side. Matching messages are stored once."""
    message = struct(
        template.defuse(coalesce("role", lit("unknown"))).alias("role"),
        template.defuse(coalesce("text", lit(""))).alias("text"),
    )
    side_aggs = (
        F.min(when(col("side") == side, col("message"))).alias(side) for side in SIDES
    )
    aligned = (
        turns.filter(col("side").isin(*SIDES))
        .select("conv_id", "turn", "side", message.alias("message"))
        .groupBy("conv_id", "turn")
        .agg(*side_aggs)
    )
    part = coalesce(floor(col("turn") / turns_per_part), lit(0))
    sides_match = col("chosen").eqNullSafe(col("rejected"))
    return aligned.select(
        struct("conv_id", part.alias("part")).alias("key"),
        "turn",
        sides_match.alias("agreed"),
        "chosen",
        when(~sides_match, col("rejected")).alias("rejected"),
    )


def _find_parts_after_divergence(aligned: DataFrame) -> DataFrame:
    """Return the parts of long conversations whose sides diverged in an earlier part."""
    preceding_parts = (
        Window.partitionBy("key.conv_id")
        .orderBy("key.part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = aligned.groupBy("key").agg(bool_and("agreed").alias("agreed"))
    return parts.select(
        "key", (~bool_and("agreed").over(preceding_parts)).alias("forked")
    ).filter("forked")
