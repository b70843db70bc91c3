"""Chat formatting: exact round trips and layout selection. All records are made up for the test."""

import json
import random

from pyspark.sql import functions as F

from texts import odd_texts
from utxolake.llm.chat import CONTROL, chat_digests, escape, format_turns, formatted_chat, parse_turns, turns_to_records, unescape

MARKS = ["<", "[", "~", "|", "|>", "<|end|>", "<|user|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "\n", "a", "~~"]


def test_any_text_survives_the_template():
    rng = random.Random(4)
    texts = ["".join(rng.choices(MARKS, k=rng.randrange(12))) for _ in range(4000)] + [t or "" for t in odd_texts()]
    for text in texts:
        assert unescape(escape(text)) == text
    turns = [(rng.choice(["user", "assistant", "", "tool|>\n", "système"]), t) for t in texts]
    formatted, spans = format_turns(turns)
    assert parse_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"):
        assert mark not in formatted


def test_layouts(spark):
    turn = lambda role, text: {"role": role, "content": text}
    records = {
        "prompt": {"prompt": "q", "response": "a", "id": 7},
        "prompt with system": {"system": "s", "prompt": "q", "response": None},
        "instruction": {"instruction": "q", "output": "a"},
        "instruction with input": {"instruction": "s", "input": "q", "output": "a"},
        "question": {"data": {"question": "q", "answer": "a", "source": {"url": "u"}}},
        "messages": {"messages": [turn("user", "q"), turn(None, None), turn("assistant", [1])]},
        "no messages": {"messages": []},
        "conversations": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        "unknown": {"title": "t"}, "a list": [1], "not JSON": "{", "null": None,
    }
    rows = [(k, v if v is None or k == "not JSON" else json.dumps(v)) for k, v in records.items()]
    df = spark.createDataFrame(rows, "name string, record string").withColumn("chat", formatted_chat(F.col("record")))
    got = {r.name: r.chat for r in df.collect()}
    turns = {k: parse_turns(c.formatted) if c.formatted is not None else None for k, c in got.items()}
    asked = [("user", "q"), ("assistant", "a")]
    assert turns == {
        "prompt": asked, "prompt with system": [("system", "s"), ("user", "q"), ("assistant", "")], "instruction": asked,
        "instruction with input": [("system", "s"), *asked], "question": asked,
        "messages": [("user", "q"), ("", ""), ("assistant", "[1]")], "no messages": [], "conversations": asked,
        "unknown": None, "a list": None, "not JSON": None, "null": None,
    }
    assert got["question"].layout == "question" and got["unknown"].layout is None


def test_turn_tables(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "é"), (1, 1, "assistant", "b"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    records = turns_to_records(turns).withColumn("chat", formatted_chat(F.col("record"))).select("conv_id", "chat.*")
    assert {r.conv_id: parse_turns(r.formatted) for r in records.collect()} == {
        1: [("user", "é"), ("assistant", "b"), ("assistant", "b")], 2: [("", "")],
    }
    digests = {r.conv_id: r for r in chat_digests(records, "conv_id").collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].n_turns) == (3, 2, 1)
    assert turns_to_records(turns.limit(0)).count() == 0 and CONTROL
