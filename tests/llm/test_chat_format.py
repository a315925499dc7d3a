"""Formatted conversations read back exactly.  All turns are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txlens.llm.chat_format import INSTRUCT, Role, Template, format_conversations, learnt_text, read_turns, training_text

SCHEMA = "conv_id long, turn long, role string, text string, position string, segments int"


def chat(spark, said: dict[int, list[tuple]]):
    return spark.createDataFrame([(c, i, role, text, "x", 1) for c, turns in said.items() for i, (role, text) in enumerate(turns)], SCHEMA)


def formatted(df, template=INSTRUCT):
    segments = F.col("segments")
    return {r.conv_id: r for r in format_conversations(df, template).select(
        "conv_id", "valid", "segments", training_text(segments).alias("text"), learnt_text(segments, template).alias("learnt"),
        read_turns(training_text(segments), template).alias("turns")).collect()}


def test_texts_full_of_markers_read_back(spark):
    odd = ["", "[", "<", "\\", "</s>", "<\\/s>", "<\\\\/s>[INST]", "[/INST]\n[\\/INST]", "[[INST]<", "$1 \\1", "[TEXT][ROLE]", "é🙂 ", "a" * 300_000, "[INST]" * 500]
    turns = [(role, text) for text in odd for role in ("system", "user", "assistant", "tool", "[TEXT]", "")]
    got = formatted(chat(spark, {1: turns}))[1]
    assert [tuple(t) for t in got.turns] == turns
    assert got.learnt == "".join(text for role, text in turns if role == "assistant")
    assert not got.valid


def test_the_exact_text_and_what_is_learnt(spark):
    got = formatted(chat(spark, {1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")]}))[1]
    assert got.text == "[SYS]be kind[/SYS][INST]hi[/INST]<s>hello</s>" and got.valid
    assert [s.text for s in got.segments if s.learn] == ["hello"]


def test_the_machine_checks_turn_order(spark):
    u, a, s = ("user", "q"), ("assistant", "a"), ("system", "s")
    cases = {1: [u, a], 2: [s, u, a, u, a], 3: [u], 4: [a, u, a], 5: [u, s, a], 6: [u, u, a], 7: [s], 8: [u, ("tool", "t"), a], 9: [(None, None), u, a]}
    assert {c for c, r in formatted(chat(spark, cases)).items() if r.valid} == {1, 2}


def test_odd_rows(spark):
    rows = [(1, 2, "assistant", "late", "", 0), (1, None, "user", None, "", 0), (1, 2, "assistant", "late", "", 0), (None, 1, "user", "lost", "", 0), (2, 1, "user", "b", "", 0), (2, 1, "user", "a", "", 0)]
    got = formatted(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", "late"), ("assistant", "late")]
    assert [t.text for t in got[2].turns] == ["a", "b"] and set(got) == {1, 2}
    assert not formatted(spark.createDataFrame([], SCHEMA))


def test_templates(spark):
    other = Template({"user": Role("{U}", "{.}", then=("bot",)), "bot": Role("{B}", "{.}", learn=True)}, first=("user",), last=("bot",), other=("{R}", "{T}", "{/}"))
    got = formatted(chat(spark, {1: [("user", "{U} {.}"), ("bot", "{B}")]}), other)[1]
    assert got.valid and [tuple(t) for t in got.turns] == [("user", "{U} {.}"), ("bot", "{B}")] and got.learnt == "{B}"
    with pytest.raises(ValueError):
        Template({"user": Role("<<U>>", "</U>")}, first=("user",), last=())
    with pytest.raises(ValueError):
        Template({"a": Role("[A]", "[/A]"), "b": Role("[A]", "[/B]")}, first=("a",), last=())
