import re

import pytest
from pyspark.sql import functions as F

from adlens.llm import chat
from adlens.llm.chat import PART, conversation_digests, escape, format_turns, parse_segment, text_part, unescape

# Texts and turns here are made up for the tests.
ODD = [
    "", "\\", "<|end|>\n", "<\\|end|>", "\\\\<|turn|>", "a</s>b<s>", "[INST] hi [/INST]", "<<SYS>>x<</SYS>>", "<|image|>", "\n\\n$1",
    "é🙂<|text|>", "<|", "<<|turn|>", "\\<s>\\",
]
CONTROL = re.compile(r"<\||</?s>|\[/?INST\]|<</?SYS>>")


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = [(a + b,) for a in ODD for b in ODD]
    found = spark.createDataFrame(rows, "t string").select("t", escape(F.col("t")).alias("e")).collect()
    assert all(unescape(r.e) == r.t for r in found)
    assert not [r.e for r in found if CONTROL.search(r.e)]


def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, ref, width, height, seconds, pages)


def test_parts_become_placeholders_in_order(spark):
    parts = [
        part("text", "Look <|image|> "), part("image", ref="a.png", width=57, height=28), part("text", "and"),
        part("audio", ref="b.wav", seconds=1.5), part("document", ref="c.pdf", pages=2), part("image"),
    ]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [part("text", "é")])], f"conv_id long, turn int, role string, parts array<{PART}>")
    (row,) = format_turns(turns).collect()
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", None, 1)]
    assert all(row.text[a.at :].startswith(f"<|{a.kind}|>") for a in row.attachments)
    assert row.text.count("<|image|>") == 2
    assert [row.text[s.start : s.start + s.length] for s in row.loss] == ["é"]
    assert parse_segment(row.text)[1] == ("assistant", "é")


def test_unknown_parts_fail(spark):
    turns = spark.createDataFrame([(1, 0, "user", [part("video")])], f"conv_id long, turn int, role string, parts array<{PART}>")
    with pytest.raises(Exception, match="unknown kind of content part: video"):
        format_turns(turns).collect()


def test_odd_turns_and_segments(spark, monkeypatch):
    rows = [(1, 2, "assistant", "b", 1), (1, None, None, None, 1), (1, 2, "assistant", "b", 1), (None, 0, "us<|text|>er", "x", 1), (1, 1, "user", "a", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segment int").withColumn("parts", text_part(F.col("text")))
    whole = format_turns(turns).orderBy("segment").collect()
    said = {c: [t for r in whole if r.conv_id == c for t in parse_segment(r.text)] for c in (None, 1)}
    assert said == {None: [("us<|text|>er", "x")], 1: [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")]}
    assert format_turns(turns.limit(0)).count() == 0
    digests = sorted(str(r[:5]) for r in conversation_digests(format_turns(turns)).collect())
    assert len(digests) == 2
    # Segments of single turns give the same checksums as whole conversations.
    monkeypatch.setattr(chat, "SEGMENT_CHARS", 1)
    monkeypatch.setattr(chat, "TURNS_TOGETHER", 1)
    assert format_turns(turns).count() == 5
    assert sorted(str(r[:5]) for r in conversation_digests(format_turns(turns)).collect()) == digests
