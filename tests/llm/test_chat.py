"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import evaluate_expression, create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm.samples import add_conflicting_columns
from vacancymill.llm import chat_layouts
from vacancymill.llm.chat_layouts import (
    ForEach,
    Layout,
    TurnMapping,
    to_json_record,
    canonical_turns,
)
from vacancymill.llm.chat_template import ChatTemplate, format_conversations

TEMPLATE = ChatTemplate()
TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
CONTENT_PARTS = [
    {"type": "text", "text": "H"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]
RECORDS = {
    "messages": {
        "messages": [
            {"role": "user", "content": CONTENT_PARTS},
            {"role": "bot", "content": "Hello"},
        ]
    },
    "message_list": [{"role": role, "content": text} for role, text in EXCHANGE]
    + [None],
    "speaker_values": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "content_parts": {
        "contents": [
            {"role": "user", "parts": CONTENT_PARTS},
            {"role": "model", "parts": ["Hello"]},
        ]
    },
    "paired_history": {"history": [{"user": "Hi", "assistant": "Hello"}]},
    "instruction_output": {
        "instruction": "Hi",
        "input": None,
        "output": "Hello",
        "more": {"a": 1},
    },
    "prompt_completion": {"completion": "Hello", "prompt": "Hi", "system": ""},
    "question_answer": {"question": "Hi", "answer": "Hello"},
}


def converted(spark, records, layouts=chat_layouts.DEFAULT_LAYOUTS) -> list:
    return evaluate_expression(
        spark, chat_layouts.convert_record("r", layouts), "r string", zip(records)
    )


def formatted(spark, rows, **options) -> list:
    records_df = add_conflicting_columns(create_df_from_tuples(spark, TURNS_DDL, rows))
    records_df = records_df.withColumn("record", to_json_record("role", "text"))
    turns_df = add_conflicting_columns(canonical_turns(records_df, order_column="turn"))
    return (
        format_conversations(turns_df, **options)
        .orderBy("conv_id", "section", "part")
        .collect()
    )


def test_all_layouts_normalize_to_same_turns(spark):
    results = converted(spark, map(json.dumps, RECORDS.values()))
    assert [(row.layout, row.turns) for row in results] == [
        (name, EXCHANGE) for name in RECORDS
    ]


def test_fingerprint_depends_on_json_paths_not_values(spark):
    records = ['{"a": [{"b": 1}], "c": 2}', '{"c": null, "a": [{"b": "x"}, {}]}']
    records.append('{"a": {"b": 1}, "c": 2}')
    first, second, third = (row.fingerprint for row in converted(spark, records))
    assert first == second != third


def test_supports_optional_fields_and_custom_layouts(spark):
    custom_layout = Layout(
        "own", (ForEach("log.items[]", (TurnMapping(("body.text",), role_at="by"),)),)
    )
    records = [
        '{"system": "Be brief", "instruction": "Add", "input": 2, "output": "\\ud800"}',
        '{"log": {"items": [{"by": "tool", "body": {"text": null}}]}}',
    ]
    results = converted(spark, records, [*chat_layouts.DEFAULT_LAYOUTS, custom_layout])
    assert results[0].turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n2"),
        ("assistant", "?"),
    ]
    assert results[1].turns == [("tool", "")]


def test_reports_unmatched_records(spark):
    texts = [None, "", "{broken", "[" * 100_000, "7", '{"x": 1}', '{"x": 2}']
    records_df = create_df_from_tuples(
        spark, "conv_id int, record string", enumerate(texts)
    )
    assert canonical_turns(records_df).count() == 0
    report_df = chat_layouts.layout_report(records_df)
    report_df = report_df.selectExpr("isnull(fingerprint)", "layout", "count")
    assert_same_rows(report_df, [(True, None, 4), (False, None, 1), (False, None, 2)])


@given(
    st.lists(st.sampled_from([*TEMPLATE.control_strings, *"\\<[/s>]\n", "INST]"])).map(
        "".join
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_escaping_removes_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.control_strings)
    for role in ("user", "assistant", text):
        prefix, suffix = TEMPLATE.enclose(role)
        assert (
            list(TEMPLATE.read(f"<s>{prefix}{escaped}{suffix}" * 2))
            == [(role, text)] * 2
        )


@pytest.mark.parametrize("opening", ["[INST]", "[INST", "<", "<a[b>"])
def test_rejects_ambiguous_template(opening):
    with pytest.raises(ValueError):
        ChatTemplate(opening=opening)


def test_loss_mask_covers_only_assistant_text(spark):
    (row,) = formatted(
        spark, [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "[/INST]")]
    )
    assert row.text == r"<s>[INST][\/INST][/INST][ANS]😀<\/s></s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"😀<\/s>"]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    turns = [
        ("assistant", "b"),
        ("user", "a"),
        ("user", "a"),
        ("", ""),
        ("user", "x" * 3_000_000),
    ]
    rows = [
        (None, 0, *turns[0]),
        (None, 0, *turns[1]),
        (None, 0, *turns[2]),
        (None, 1, None, None),
    ]
    parts = formatted(spark, [(None, None, *turns[4]), *reversed(rows)])
    assert list(TEMPLATE.read("".join(part.text for part in parts))) == turns
    assert formatted(spark, []) == []


def test_splits_large_conversation_without_losing_turns(spark):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(1_000)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    parts = formatted(spark, rows, section_turns=100, part_chars=500)
    assert (
        len({part.section for part in parts}) == 10
        and max(len(p.text) for p in parts) < 530
    )
    assert [turn for part in parts for turn in TEMPLATE.read(part.text)] == turns
