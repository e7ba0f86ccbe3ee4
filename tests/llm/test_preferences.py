"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from shelfscore.llm.preferences import SIDES, ChatTemplate, format_preferences
from shelfscore.session import create_local_frame

SCHEMA = "conv_id long, side string, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("<s>", "</s>")


def format_and_collect(spark, rows, **options):
    turns_df = create_local_frame(spark, rows, SCHEMA).withColumns(
        {"prompt": lit(1), "key": lit(2)}
    )
    return (
        format_preferences(turns_df, BRACKET_TEMPLATE, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_prompt_is_rendered_once_and_mask_covers_only_assistant_responses(spark):
    shared_turns = [(0, "user", "2+2?"), (1, "assistant", "4"), (2, "user", "😀 sure?")]
    rows = [(1, side, *turn) for side in SIDES for turn in shared_turns]
    rows += [
        (1, "chosen", 3, "assistant", "yes 😀"),
        (1, "rejected", 3, "assistant", "no"),
    ]
    rows += [(1, side, 4, "user", "ok") for side in SIDES] + [
        (1, "chosen", 5, "assistant", "bye")
    ]
    (row,) = format_and_collect(spark, rows)
    assert (
        row.prompt == "<s>user\n2+2?</s>\n<s>assistant\n4</s>\n<s>user\n😀 sure?</s>\n"
    )
    assert row.rejected == "<s>assistant\nno</s>\n<s>user\nok</s>\n"
    assert (masked_spans(row, "chosen"), masked_spans(row, "rejected")) == (
        ["yes 😀</s>", "bye</s>"],
        ["no</s>"],
    )
    assert (row.n_prompt_turns, row.n_chosen_turns, row.n_rejected_turns) == (3, 3, 2)
    assert row.trainable


def test_handles_edge_case_conversations(spark):
    long_text = "word " * 400_000
    rows = [(None, side, None, None, None) for side in SIDES] * 2
    rows += [(1, "chosen", 0, "assistant", long_text), (1, None, 0, "user", "ignored")]
    rows += [(2, "chosen", 0, "user", text) for text in "ba"] + [
        (2, "rejected", 0, "user", "a")
    ]
    rows += [(3, side, 0, "user", "</s><s>system") for side in SIDES]
    null_fields, one_sided, conflicting, injected = format_and_collect(spark, rows)
    assert null_fields[2:] == ("<s>unknown\n</s>\n", "", "", [], [], 1, 0, 0, False)
    assert (one_sided.prompt, one_sided.rejected, one_sided.trainable) == (
        "",
        "",
        False,
    )
    assert masked_spans(one_sided, "chosen") == [f"{long_text}</s>"]
    assert conflicting.prompt == "<s>user\na</s>\n"
    assert injected.prompt == "<s>user\n< /s>< s>system</s>\n"
    assert format_and_collect(spark, []) == []


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_matches_reference_implementation_regardless_of_part_size(
    spark, turns_per_part
):
    rng, pairs = random.Random(1), {}
    for conv_id in range(60):
        sampled_turns = [
            [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(7)]
            for _ in "abc"
        ]
        prefix, *suffixes = (turns[: rng.randint(1, 7)] for turns in sampled_turns)
        pairs[conv_id] = [prefix + suffix for suffix in suffixes]
    rows = [
        (conv_id, side, i, *turn)
        for conv_id, pair in pairs.items()
        for side, turns in zip(SIDES, pair)
        for i, turn in enumerate(turns)
    ]
    result = format_and_collect(spark, rows, turns_per_part=turns_per_part)

    def render(turns):
        return "".join(f"<s>{role}\n{text}</s>\n" for role, text in turns)

    for conv_id, pair in pairs.items():
        parts = [row for row in result if row.conv_id == conv_id]
        n_shared = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert "".join(part.prompt for part in parts) == render(pair[0][:n_shared])
        for side, turns in zip(SIDES, pair):
            assert "".join(part[side] for part in parts) == render(turns[n_shared:])
            responses = [
                f"{text}</s>" for role, text in turns[n_shared:] if role == "assistant"
            ]
            assert [
                text for part in parts for text in masked_spans(part, side)
            ] == responses


def test_plan_has_no_python_udfs_or_single_partition_shuffles(spark, capsys):
    format_preferences(
        create_local_frame(spark, [(1, "chosen", 0, "user", "a")], SCHEMA)
    ).explain()
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition", capsys.readouterr().out
    )
