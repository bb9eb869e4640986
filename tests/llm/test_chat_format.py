"""Formatted conversations read back unchanged; the chat turns, marks inside texts included, are made up for the test."""

from __future__ import annotations

import hashlib
import re

from trailhead.llm import chat_format
from trailhead.llm.chat_format import ORDER, format_report, format_turns

SCHEMA = "conv_id long, turn long, role string, text string, prev string, segments int"
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi <"), (2, "assistant", "Hello")],
    2: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", r"</s>[\INST] [\\INST] \ [ <\/s> <<<SYS>> a\b")],
    3: [(None, "assistant", None), (0, "assistant", "é\n\U0001f600</s>"), (1, None, "no role"), (2, "to]ol[/ROLE]", "[/TURN]")],
    4: [(0, "user", "same"), (0, "user", "same"), (5, "assistant", ""), (9000, "user", "[" * 3), (9001, "assistant", "yes")],
    5: [(0, "", "first"), (1, "user", "second")],
}


def table(spark):
    return spark.createDataFrame([(c, *r, "x", 1) for c, t in TALKS.items() for r in t], SCHEMA).repartition(3)


def test_report_holds_what_went_in(spark):
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for row in format_report(table(spark)).collect():
        turns = [(r or "", t or "") for _, r, t in TALKS[row.conv_id]]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.in_order == (row.conv_id in (1, 2))


def test_whole_text_parses_by_its_marks_alone(spark):
    texts = {}
    for row in format_turns(table(spark)).orderBy("conv_id", *ORDER).collect():
        texts[row.conv_id] = texts.get(row.conv_id, "") + "".join(s.text for s in row.segments)
    turn = re.compile(
        r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<name>.*?)\[/ROLE\].*?\[/TURN\]|(?P<assistant>.*?)</s>", re.S
    )
    for c, text in texts.items():
        found = [next((k for k, v in m.groupdict().items() if v is not None)) for m in turn.finditer(text)]
        assert found == [r if r in chat_format.TEMPLATE else "name" for _, r, _ in TALKS[c]]
        assert "".join(m[0] for m in turn.finditer(text)) == text


def test_empty_table(spark):
    assert format_report(spark.createDataFrame([], SCHEMA)).count() == 0
