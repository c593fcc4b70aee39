"""Chat layouts, the reversible format and its loss mask. All chats here are made up for the tests."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from dwell.llm.chat_format import CONTROL, chat_report, escape, format_chats, format_turn, parse_turns, read_turns, turns_of, unescape


@pytest.mark.parametrize("record, layout, turns", [
    ({"messages": [{"role": "system", "content": "Be kind."}, {"content": "Hi", "role": "user"}]}, "messages", [("system", "Be kind."), ("user", "Hi")]),
    ({"id": 7, "meta": {"tags": ["x"]}, "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": None}]}, "conversations", [("user", "Hi"), ("assistant", "")]),
    ({"prompt": "Hi", "completion": "Hello"}, "prompt", [("user", "Hi"), ("assistant", "Hello")]),
    ({"completion": "Hello"}, "prompt", [("assistant", "Hello")]),
    ({"instruction": "Add", "input": "1 2", "output": "3"}, "instruction", [("user", "Add\n1 2"), ("assistant", "3")]),
    ({"instruction": "Add", "input": "", "output": ""}, "instruction", [("user", "Add"), ("assistant", "")]),
])
def test_layouts_are_found_by_their_fields(record, layout, turns):
    assert turns_of(json.dumps(record)) == (layout, turns)


@pytest.mark.parametrize("record", [None, "", "{", "[]", "3", '{"question": "Why?"}', '{"messages": []}', '{"prompt": "a", "instruction": "b"}', '{"messages": "x"}', "[" * 100_000])
def test_other_records_stay_whole(record):
    assert turns_of(record) == (None, [("unmapped", record or "")])


def test_control_strings_are_escaped_and_restored():
    rng = random.Random(4)
    pieces = [*CONTROL, "\\", "<", "[", "<\\", "|im_end|>", "/s>", "INST]", "\n", "é", "a"]
    for _ in range(2000):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(4)]
        assert not any(mark in escape(text) for text in texts for mark in CONTROL)
        assert [unescape(escape(text)) for text in texts] == texts
        turns = list(zip(texts[:2], texts[2:]))
        assert list(parse_turns("".join(format_turn(*turn)[0] for turn in turns))) == turns


@pytest.mark.parametrize("part_chars", [1, 200, 1 << 20])
def test_chats_read_back_as_written(spark, part_chars):
    rng = random.Random(5)
    records, want = [], {}
    for conv in [None, *range(30)]:
        turns = [(rng.choice(["system", "user", "assistant"]), rng.choice(["", "Hi", "</s>[INST] ok [/INST]", "日本\n", "<|im_end|>\n" * 3, "long " * 900])) for _ in range(rng.randrange(1, 9))]
        for place, (role, text) in enumerate(turns):
            layouts = [{"messages": [{"role": role, "content": text}]}]
            if role == "assistant":
                layouts += [{"completion": text}, {"output": text}, {"conversations": [{"from": "gpt", "value": text}]}]
            records.append((conv, place, json.dumps(rng.choice(layouts))))
        learned = "".join(text for role, text in turns if role == "assistant")
        want[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    rng.shuffle(records)
    records = spark.createDataFrame(records, "conv_id long, place int, record string").withColumn("text", F.lit("clash")).withColumn("turn", F.lit(0))
    chats = format_chats(read_turns(records), part_chars=part_chars)
    got = {row.conv_id: row for row in chat_report(chats).collect()}
    assert {conv: tuple(row)[1:5] for conv, row in got.items()} == want
    assert chats.agg(F.sum(F.length("text"))).first()[0] == sum(row.formatted_chars for row in got.values())
    assert (chats.count() > len(want)) == (part_chars < 1 << 20)


def test_empty_table(spark):
    assert chat_report(format_chats(read_turns(spark.createDataFrame([], "conv_id long, place int, record string")))).collect() == []
