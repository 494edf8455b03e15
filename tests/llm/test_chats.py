"""Tests for chat layout normalisation and lossless format/parse round trips on synthetic turns."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.llm import queries
from scripflow.llm.chat_format import ChatTemplate, format_chats, parse_chats
from scripflow.llm.chat_layouts import (
    ChatLayout,
    TurnSpec,
    normalise_turns,
    profile_layouts,
    find_unmapped_records,
)
from tests.llm.support import CONFLICTING_COLUMNS, LONG_TEXT
from tests.support import make_df, group_rows, to_records, read_input_rows

ROWS = "conv_id long, turn long, role string, text string"
ASKED = {"role": "user", "content": "Q"}
ANSWERED = {"role": "assistant", "content": "A"}
EXCHANGE = [("user", "Q"), ("assistant", "A")]
# Test cases: (input record, expected layout, expected turns).
RECORDS = [
    ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
    ({"prompt": "Q", "completion": "A", "rating": 5}, "prompt_completion", EXCHANGE),
    (
        {"prompt": "Q", "completion": "A", "response": "B"},
        "prompt_completion",
        EXCHANGE,
    ),
    ({"prompt": "Q", "response": "A", "system": ""}, "prompt_response", EXCHANGE),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), ("assistant", "A")],
    ),
    ({"question": "Q", "answer": "A"}, "question_answer", EXCHANGE),
    (
        {"system": "S", "messages": [ASKED, ANSWERED]},
        "messages",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"messages": [ASKED, {"role": "tool"}]},
        "messages",
        [("user", "Q"), ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"request": {"messages": [ASKED]}, "reply": {"message": ANSWERED}},
        "request_log",
        EXCHANGE,
    ),
    ({"prompt": "Q", "chosen": "A"}, None, []),
    ({"messages": []}, None, []),
]


def turns_by_chat(rows) -> dict:
    sorted_rows = sorted(
        to_records(rows),
        key=lambda r: (r["turn"] is None, r["turn"], r["role"] or "", r["text"] or ""),
    )
    chats = group_rows(sorted_rows, "conv_id").items()
    return {
        conv_id: [(r["role"] or "", r["text"] or "") for r in turns]
        for conv_id, turns in chats
    }


def assert_round_trip(
    chats_df, expected: dict, template: ChatTemplate = ChatTemplate()
) -> None:
    parsed_chats = to_records(parse_chats(chats_df, template))
    assert len(parsed_chats) == len(expected)
    for chat in parsed_chats:
        expected_turns = expected[chat["conv_id"]]
        assert [
            (turn["role"], turn["text"]) for turn in chat["turns"]
        ] == expected_turns
        assert chat["loss_texts"] == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_detects_layout_per_record_in_mixed_file(spark, tmp_path):
    lines = (
        json.dumps({"conv_id": i, **record}) for i, (record, *_) in enumerate(RECORDS)
    )
    (tmp_path / "mixed.json").write_text("\n".join(lines))
    mixed_df = spark.read.json(str(tmp_path))
    turns = to_records(normalise_turns(mixed_df))
    assert turns_by_chat(turns) == {
        i: expected for i, (*_, expected) in enumerate(RECORDS) if expected
    }
    assert all(turn["layout"] == RECORDS[turn["conv_id"]][1] for turn in turns)
    assert sorted(row.conv_id for row in find_unmapped_records(mixed_df).collect()) == [
        11,
        12,
    ]
    profile = {
        tuple(row["paths"]): row for row in to_records(profile_layouts(mixed_df))
    }
    assert profile["completion", "prompt"]["records"] == 2
    assert len({row["fingerprint"] for row in profile.values()}) == len(RECORDS) - 1


def test_normalises_multipart_content_and_custom_layouts(spark):
    schema = "conv_id int, messages array<struct<role string, content array<struct<text string>>>>"
    multipart_df = spark.createDataFrame(
        [(1, [("user", [("a",), (None,), ("b",)])])], schema
    )
    assert turns_by_chat(normalise_turns(multipart_df)) == {1: [("user", "a\n\nb")]}

    custom_df = spark.sql(
        "SELECT 1 AS conv_id, struct('Q' AS asked, 42 AS solved) AS riddle"
    )
    custom_layout = ChatLayout(
        "riddle",
        (TurnSpec("riddle.asked", "user"), TurnSpec("riddle.solved", "assistant")),
    )
    assert turns_by_chat(normalise_turns(custom_df, [custom_layout])) == {
        1: [EXCHANGE[0], ("assistant", "42")]
    }
    with pytest.raises(InputError, match="riddle.asked"):
        normalise_turns(custom_df)


def test_format_chats_returns_expected_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "🙂 <|im_end|>"), (1, 0, "user", "a\\b <|x|>")]
    (chat,) = to_records(format_chats(make_df(spark, rows, ROWS)))
    assert chat["formatted"] == (
        "<|im_start|>user\na\\b <|x|><|im_end|>\n<|im_start|>assistant\n🙂 <\\|im_end|><|im_end|>\n"
    )
    assert chat["loss_spans"] == [{"start": 59, "end": 72}]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "$END", ("[PAD]",))]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(3)
    partial_tokens = [
        part for control in template.controls for part in (control[0], control[1:])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        "\\",
        "\\\\",
        "\n",
        "\r",
        "assistant",
        "é",
        "%",
        "+",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (i // 5, i, rng.choice(["assistant", random_text()]), random_text())
        for i in range(2_000)
    ]
    chats_df = format_chats(make_df(spark, rows, ROWS), template)
    assert_round_trip(chats_df, turns_by_chat(make_df(spark, rows, ROWS)), template)
    counts = {
        tuple(map(chat["formatted"].count, template.controls))
        for chat in to_records(chats_df)
    }
    assert counts == {(5, 5, 0)}


def test_rejects_control_tokens_that_cannot_be_escaped():
    with pytest.raises(InputError, match="cannot be escaped"):
        ChatTemplate(start="<<turn>>")


def test_splits_long_conversation_into_bounded_parts_losslessly(spark):
    rows = [(1, i // 2, ("user", "assistant")[i % 2], f"t{i}") for i in range(300)]
    turns_df = make_df(
        spark, [*rows, *[rows[7]] * 200, (None, 0, "assistant", "short")], ROWS
    )
    chats_df = format_chats(turns_df, part_turns=40)
    assert_round_trip(chats_df, turns_by_chat(turns_df))
    parts = [
        row.formatted
        for row in chats_df.filter("conv_id = 1").orderBy("part").collect()
    ]
    assert max(part.count("<|im_start|>") for part in parts) == 40
    assert (
        "".join(parts) == format_chats(turns_df).filter("conv_id = 1").first().formatted
    )


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, corpus, capsys):
    chats_df = queries.training_chats(spark, corpus)
    parse_chats(chats_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert_round_trip(chats_df, turns_by_chat(read_input_rows(corpus, "conversations")))


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    rows = [
        *(
            (1, None, None, None),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
        ),
        *((2, 5, "assistant", None), (2, None, "assistant", ""), (2, -1, None, "x")),
        (None, 0, "assistant", LONG_TEXT),
    ]
    extra_cols = [
        *CONFLICTING_COLUMNS,
        *"record paths layout pos col chat head body part prompt".split(),
    ]
    edge_case_df = make_df(spark, rows, ROWS).select(
        "*", *(F.lit("mine").alias(name) for name in extra_cols)
    )
    assert_round_trip(
        format_chats(normalise_turns(edge_case_df)), turns_by_chat(edge_case_df)
    )
    assert_round_trip(format_chats(edge_case_df), turns_by_chat(edge_case_df))
    assert_round_trip(format_chats(normalise_turns(make_df(spark, [], ROWS))), {})
