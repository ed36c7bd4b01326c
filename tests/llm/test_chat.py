"""Tests for chat format normalization and lossless template round trips. All conversations are synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest

from overpaint.llm import chat, queries
from tests.llm import plain
from tests.support import collect_by_key, read_rows

SAMPLE_TURNS = [(0, "user", "Q"), (1, "assistant", "A")]
RECORDS = {
    "messages": {
        "messages": [
            {"content": "Q", "role": "user"},
            {"content": "A", "role": "assistant"},
        ],
        "by": {"n": 1},
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Q"},
            {"from": "gpt", "value": "A"},
        ],
        "prompt": "stray",
    },
    "instruction_output": {"instruction": "Q", "input": "", "output": "A"},
    "prompt_completion": {"completion": "A", "prompt": "Q"},
    "question_answer": {"question": "Q", "answer": "A"},
    "request_log": {
        "request": {"messages": [{"role": "user", "content": "Q"}]},
        "reply": {"content": "A"},
    },
}


def group_turns_by_format(turns):
    turns_by_format = defaultdict(list)
    for row in turns.collect():
        turns_by_format[row.layout].append((row.turn, row.role, row.text))
    return turns_by_format


def test_detects_format_per_json_record(spark):
    records = [
        *map(json.dumps, RECORDS.values()),
        None,
        "{not json",
        '{"prompt": "alone"}',
        '{"messages": "no list"}',
    ]
    turns = chat.normalize_json_turns(
        spark.createDataFrame(enumerate(records), "conv_id long, record string")
    )
    assert group_turns_by_format(turns) == dict.fromkeys(RECORDS, SAMPLE_TURNS) | {
        None: [(None, None, None)] * 4
    }


@pytest.mark.parametrize("layout", RECORDS)
def test_detects_format_from_table_schema(spark, layout):
    text = json.dumps(RECORDS[layout])
    df = spark.sql(
        "select 1 as conv_id, inline(array(from_json(:text, schema_of_json(:text))))",
        {"text": text},
    )
    assert group_turns_by_format(chat.normalize_turns(df)) == {layout: SAMPLE_TURNS}


def test_handles_optional_fields_and_nulls_and_rejects_unknown_schemas(spark):
    schema = (
        "conv_id long, system string, instruction string, input string, output string"
    )
    df = spark.createDataFrame([(1, "S", "Q", "more", None)], schema)
    expected = [(0, "system", "S"), (1, "user", "Q\n\nmore"), (2, "assistant", "")]
    assert group_turns_by_format(chat.normalize_turns(df)) == {
        "instruction_output": expected
    }
    with pytest.raises(ValueError, match="No layout"):
        chat.normalize_turns(df.drop("output"))


def test_control_tokens_are_escaped_and_round_trip(spark):
    template = chat.ChatTemplate()
    rng = random.Random(0)
    control_tokens = [
        template.start,
        template.divider,
        template.end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        "\\",
        "\\\\",
        "<",
        "<\\|end|>",
        "|end|>",
        "$1",
        "\n",
        "😀",
        "a",
    ]
    messages = [
        ("".join(rng.choices(fragments, k=2)), "".join(rng.choices(fragments, k=i % 7)))
        for i in range(300)
    ]
    messages = [
        ("assistant" if index % 2 else role, text)
        for index, (role, text) in enumerate(messages)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(messages)]
    turns = spark.createDataFrame(rows, ["conv_id", "turn", "role", "text"])
    formatted = chat.format_conversations(turns.repartition(5), turns_per_part=64)
    parts = (
        formatted.withColumn("turns", chat.parse_turns("text"))
        .orderBy("part")
        .collect()
    )

    assert [len(part.turns) for part in parts] == [64, 64, 64, 64, 44]
    assert [tuple(turn) for part in parts for turn in part.turns] == messages
    full_text = "".join(part.text for part in parts)
    assert [full_text.count(token) for token in control_tokens] == [300] * 3 + [
        0
    ] * len(template.reserved)
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert [re.sub(r"(?s)\\(.)", r"\1", text) for text in loss_texts] == [
        text for _, text in messages[1::2]
    ]


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        chat.ChatTemplate(end="###")


def test_long_conversation_is_formatted_by_part_and_merged_for_digest(spark):
    messages = [
        (("user", "assistant")[turn % 2], f"made-up turn {turn}")
        for turn in range(3000)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    digests = queries.compute_conversation_digests(
        spark.createDataFrame(rows, ["conv_id", "turn", "role", "text"])
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [
        ["conv_id"],
        ["conv_id", "part"],
    ]
    assert (
        plain.conversation_digest(messages).items()
        <= collect_by_key(digests, "conv_id")[1].items()
    )


def test_corpus_digests_match_reference_without_python_udfs(spark, any_corpus):
    conversations = defaultdict(list)
    for row in read_rows(any_corpus, "conversations"):
        sort_key = (row["turn"] is None, row["turn"] or 0)
        conversations[row["conv_id"]].append(
            (*sort_key, row["role"] or "", row["text"] or "")
        )
    turns = chat.normalize_turns(
        queries.read_corpus_table(spark, any_corpus, "conversations")
    )
    digests = queries.compute_conversation_digests(turns)
    rows = collect_by_key(digests, "conv_id")
    assert rows.keys() == conversations.keys()
    for conv_id, messages in conversations.items():
        assert (
            plain.conversation_digest([turn[2:] for turn in sorted(messages)]).items()
            <= rows[conv_id].items()
        )
    assert not plain.plan_uses_python(digests)
